SELECT DISTINCT act_no, cpu_date,
    coalesce(sum(amount) FILTER (inflow) OVER week, 0)::BIGINT AS in_7d,
    coalesce(sum(amount) FILTER (inflow) OVER half_year, 0)::BIGINT AS in_180d,
    coalesce(sum(amount) FILTER (atm) OVER week, 0)::BIGINT AS atm_7d,
    coalesce(sum(amount) FILTER (atm) OVER half_year, 0)::BIGINT AS atm_180d,
    coalesce(sum(amount) FILTER (dr_flg IN ('0', '1')) OVER week, 0)::BIGINT AS all_7d,
    coalesce(sum(amount) FILTER (dr_flg IN ('0', '1')) OVER half_year, 0)::BIGINT AS all_180d,
    coalesce(in_7d / nullif(in_180d, 0), 0) AS in_share,
    coalesce(atm_7d / nullif(atm_180d, 0), 0) AS atm_share,
    coalesce(all_7d / nullif(all_180d, 0), 0) AS all_share
FROM full_net
WHERE act_no <> '' AND cpu_date IS NOT NULL
WINDOW week AS (PARTITION BY act_no ORDER BY cpu_date RANGE INTERVAL 6 DAYS PRECEDING),
    half_year AS (PARTITION BY act_no ORDER BY cpu_date RANGE INTERVAL 179 DAYS PRECEDING)

-- Each owned account on each run date d.
SELECT a.d, a.act_no, a.id, a.id_dup_no, a.brh_no, c.ocup_code, c.nation_code,
    CASE WHEN regexp_full_match(birth_date, '[0-9]{8}') THEN (year(a.d) - birth_date[1:4]::INT)::INT END AS age,
    age - (strftime(a.d, '%m%d') < birth_date[5:8])::INT AS exact_age,
    coalesce(ocup_code = '73' OR ocup_code = '50' AND nation_code <> '' AND upper(nation_code) <> 'TW', false) AS is_foreign,
    id_type IS NULL OR id_type = '1' AND (nation_code IS NULL OR upper(nation_code) IN ('', 'TW')) AS is_domestic,
    coalesce(pba_int_code IN ('3', '4', '6', '8'), false) AS is_payroll,
    w.status
FROM accounts_at a
LEFT JOIN customers_at c ON c.d = a.d AND c.id = a.id AND c.id_dup_no = a.id_dup_no
LEFT JOIN warning_status w ON w.table_date = a.d AND w.act_no = a.act_no
WHERE a.id <> ''

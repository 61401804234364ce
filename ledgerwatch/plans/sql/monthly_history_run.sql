WITH copies AS (
    SELECT 'customer_master' AS master, table_date, [id, id_dup_no] AS key,
        [id_type, name, birth_date, ocup_code, nation_code, hand_tel, email, adr_fuzzy] AS tracked
    FROM corrected_customers
    UNION ALL
    SELECT 'account_master', table_date, [act_no], [id, id_dup_no, status_pba_code, pba_int_code, brh_no] FROM corrected_accounts
), batches AS (
    SELECT *, lag(table_date) OVER (PARTITION BY master ORDER BY table_date) AS earlier
    FROM (SELECT 'customer_master' AS master, table_date FROM customer_master
          UNION SELECT 'account_master', table_date FROM account_master)
), compared AS (
    SELECT b.master, b.table_date, bool_or(c.table_date = b.table_date) AS is_in, bool_or(c.table_date < b.table_date) AS was_in,
        count(DISTINCT tracked) > 1 AS differs
    FROM batches b LEFT JOIN copies c ON c.master = b.master AND c.table_date IN (b.table_date, b.earlier)
    GROUP BY b.master, b.table_date, key
)
SELECT master, table_date, count(*) FILTER (NOT was_in) AS opened, count(*) FILTER (differs) AS changed,
    count(*) FILTER (is_in AND was_in AND NOT differs) AS unchanged, count(*) FILTER (NOT is_in) AS closed,
    count(*) FILTER (is_in) AS open_after
FROM compared GROUP BY ALL

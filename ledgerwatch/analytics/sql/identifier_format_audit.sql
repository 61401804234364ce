WITH checked AS (
    SELECT 'ledger' AS table_name, 'act_no' AS column_name, table_date, act_no AS value FROM ledger_rows
    UNION ALL SELECT 'account_master', 'act_no', table_date, act_no FROM account_master_rows
    UNION ALL SELECT 'account_master', 'id', table_date, id FROM account_master_rows
    UNION ALL SELECT 'customer_master', 'id', table_date, id FROM customer_master_rows
    UNION ALL SELECT 'customer_master', 'birth_date', table_date, birth_date FROM customer_master_rows
), tested AS (
    SELECT *, CASE column_name WHEN 'act_no' THEN regexp_full_match(value, '[0-9]{12}')
                               WHEN 'id' THEN regexp_full_match(value, '[A-Z][0-9]{9}|[A-Z]{2}[0-9]{8}')
                               ELSE regexp_full_match(value, '[0-9]{8}') END AS well_formed
    FROM checked
)
SELECT table_name, column_name, table_date, count(*) AS row_count, count(*) FILTER (coalesce(value, '') = '') AS missing_count,
    count(*) FILTER (value <> '' AND NOT well_formed) AS malformed_count, count(*) FILTER (well_formed) AS valid_count
FROM tested GROUP BY ALL

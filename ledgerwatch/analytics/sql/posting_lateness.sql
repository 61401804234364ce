SELECT table_date, count(*) AS row_count, count(*) - count(cpu_date) AS undated_count,
    count(*) FILTER (cpu_date > table_date) AS postdated_count, count(*) FILTER (cpu_date < table_date - 1) AS late_count,
    count(*) FILTER (cpu_date < table_date - 4) AS beyond_netting_count, (table_date - min(cpu_date))::INT AS longest_delay_days
FROM ledger GROUP BY table_date

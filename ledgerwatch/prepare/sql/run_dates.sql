-- The study period.
SELECT DATE '2025-11-01' + i::INT AS d FROM range(114) AS days(i)

-- The files that count at the poll, and which of them is the chosen copy of its piece.
WITH expected (feed, extension, pieces) AS (
    VALUES ('ledger', '.zip', ['']), ('early_ledger', '.zip', ['']), ('warning_flags', '.csv', ['']),
        ('account_master', '.zip', string_split('A B C D E F G H', ' ')),
        ('customer_master', '.zip', string_split('1 2 3 4 5 6 7 8 9 10 11 12 13 14 15', ' '))
), named AS (
    SELECT site, feed, path, file_name, modified_at, content, pieces,
        try_strptime(CASE WHEN len(pieces) > 1 THEN regexp_extract(file_name, '[0-9]{6}') || '01'
                          ELSE regexp_extract(file_name, '[0-9]{8}') END, '%Y%m%d')::DATE AS batch_date,
        CASE WHEN len(pieces) = 1 THEN '' WHEN file_name GLOB '*_*_*' THEN string_split(file_name, '_')[-2] END AS piece
    FROM landing_files_rows JOIN expected USING (feed)
    WHERE ends_with(file_name, extension) AND modified_at <= TIMESTAMP '2026-03-03 05:59:00'
)
SELECT *, row_number() OVER (PARTITION BY site, feed, batch_date, piece ORDER BY modified_at, path) = 1 AS chosen
FROM named WHERE year(batch_date) > 0 AND list_contains(pieces, piece)

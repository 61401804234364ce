WITH batches AS (
    SELECT site, feed, batch_date, pieces, count(*) AS file_count, list(piece) AS arrived,
        string_agg(file_name, ',' ORDER BY file_name) FILTER (chosen) AS chosen_files
    FROM counting_files GROUP BY ALL
)
SELECT site, feed, batch_date, file_count, chosen_files,
    coalesce(array_to_string([p FOR p IN pieces IF NOT list_contains(arrived, p)], ','), '') AS missing_pieces,
    list_has_all(arrived, pieces) AS is_ready
FROM batches

SELECT site, feed, batch_date, piece, later.path, later.modified_at, taken.path AS chosen_path
FROM counting_files later JOIN counting_files taken USING (site, feed, batch_date, piece)
WHERE taken.chosen AND later.content <> taken.content

-- Both feeds netted. pos numbers the postings by time, unknown times first, and then by seq_id.
SELECT p.*, row_number() OVER (ORDER BY ts NULLS FIRST, seq_id) AS pos
FROM postings p
WHERE NOT reversal
  AND NOT EXISTS (SELECT 1 FROM originals o WHERE o.feed = p.feed AND o.original_seq_id = p.seq_id AND o.same_batch)

-- How each file moves the totals when files are imported from the latest to the earliest.
WITH files AS (
  SELECT file_name, row_number() OVER (ORDER BY min(file_time) DESC, file_name) AS import_no FROM feed_lines GROUP BY file_name
),
{{trade_lines parsed feed_lines}},
added AS (
  SELECT file_name, key, count(*) AS records, sum(transactionAmount) AS added FROM parsed WHERE reason IS NULL GROUP BY file_name, key
)
SELECT file_name, key, import_no, records, added, sum(added) OVER (PARTITION BY key ORDER BY import_no) AS total_after
FROM added JOIN files USING (file_name)

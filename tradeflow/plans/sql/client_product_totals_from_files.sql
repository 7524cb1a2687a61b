-- Net quantity per client number and product group over valid lines of the text files.
WITH lines AS (SELECT file_name, line_number, file_time AS "timestamp", value FROM feed_lines),
{{trade_lines parsed lines}}
SELECT key, sum(transactionAmount) AS total FROM parsed WHERE reason IS NULL GROUP BY key

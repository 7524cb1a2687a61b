-- Net quantity per client and product group with the corrected parser.
WITH topic AS (SELECT partition, "offset", "timestamp", decode(value) AS value FROM feed_messages),
{{trade_lines_corrected parsed topic}}
SELECT key, sum(transactionAmount) AS total FROM parsed WHERE reason IS NULL GROUP BY key

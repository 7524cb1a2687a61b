-- Net quantity per client number and product group over all valid trade messages.
WITH topic AS (SELECT partition, "offset", "timestamp", decode(value) AS value FROM feed_messages),
{{trade_lines parsed topic}}
SELECT key, sum(transactionAmount) AS total FROM parsed WHERE reason IS NULL GROUP BY key

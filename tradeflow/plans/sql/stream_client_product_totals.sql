-- The streamed totals view after the whole topic: net quantity per client and product group.
WITH topic AS (SELECT partition, "offset", "timestamp", decode(value) AS value FROM feed_messages),
{{trade_lines parsed topic}}
SELECT key, sum(transactionAmount) AS total FROM parsed WHERE reason IS NULL GROUP BY key

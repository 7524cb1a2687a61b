-- Long and short quantity of valid messages and their 32-bit difference.
WITH topic AS (SELECT partition, "offset", "timestamp", decode(value) AS value FROM feed_messages),
{{trade_lines parsed topic}}
SELECT partition, "offset", CAST(n_long AS INTEGER) AS quantity_long, CAST(n_short AS INTEGER) AS quantity_short, transactionAmount
FROM parsed WHERE reason IS NULL

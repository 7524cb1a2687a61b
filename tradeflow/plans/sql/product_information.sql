-- The product struct of every valid message (original parser).
WITH topic AS (SELECT partition, "offset", "timestamp", decode(value) AS value FROM feed_messages),
{{trade_lines parsed topic}}
SELECT partition, "offset", productInformation FROM parsed WHERE reason IS NULL

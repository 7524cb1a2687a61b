-- The client struct of every valid message.
WITH topic AS (SELECT partition, "offset", "timestamp", decode(value) AS value FROM feed_messages),
{{trade_lines parsed topic}}
SELECT partition, "offset", clientInformation FROM parsed WHERE reason IS NULL

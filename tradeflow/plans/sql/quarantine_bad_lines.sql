-- Every invalid message with its first reason.
WITH topic AS (SELECT partition, "offset", "timestamp", decode(value) AS value FROM feed_messages),
{{trade_lines parsed topic}}
SELECT partition, "offset", "timestamp", value, reason FROM parsed WHERE reason IS NOT NULL

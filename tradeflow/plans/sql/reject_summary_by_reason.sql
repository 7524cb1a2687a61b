-- Rejected messages per UTC day of message time and first reason.
WITH topic AS (SELECT partition, "offset", "timestamp", decode(value) AS value FROM feed_messages),
{{trade_lines parsed topic}}
SELECT CAST(to_timestamp(floor(epoch("timestamp") / 86400) * 86400) AT TIME ZONE 'UTC' AS DATE) AS day, reason, count(*) AS rejects
FROM parsed WHERE reason IS NOT NULL GROUP BY 1, 2

-- Valid messages per client and UTC day of message time.
WITH topic AS (SELECT partition, "offset", "timestamp", decode(value) AS value FROM feed_messages),
{{trade_lines parsed topic}}
SELECT client_key, to_timestamp(floor(epoch("timestamp") / 86400) * 86400) AS window_start,
       to_timestamp(floor(epoch("timestamp") / 86400) * 86400 + 86400) AS window_end, count(*) AS txn_count
FROM parsed WHERE reason IS NULL GROUP BY 1, 2, 3

-- Each valid message with its day and whether stream time had passed the day's end when it arrived.
WITH topic AS (SELECT partition, "offset", "timestamp", decode(value) AS value FROM feed_messages),
{{trade_lines parsed topic}},
flagged AS (
  SELECT partition, "offset", "timestamp", client_key,
         to_timestamp(floor(epoch("timestamp") / 86400) * 86400) AS window_start,
         to_timestamp(floor(epoch("timestamp") / 86400) * 86400 + 86400) AS window_end,
         max("timestamp") OVER (PARTITION BY partition ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_time
  FROM parsed WHERE reason IS NULL
)
SELECT partition, "offset", "timestamp", client_key, window_start, window_end, coalesce(stream_time >= window_end, false) AS late
FROM flagged

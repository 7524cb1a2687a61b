-- Per UTC day: messages counted, dropped as late, and the worst lateness in seconds.
WITH topic AS (SELECT partition, "offset", "timestamp", decode(value) AS value FROM feed_messages),
{{trade_lines parsed topic}},
flagged AS (
  SELECT partition, "offset", "timestamp", client_key,
         to_timestamp(floor(epoch("timestamp") / 86400) * 86400) AS window_start,
         to_timestamp(floor(epoch("timestamp") / 86400) * 86400 + 86400) AS window_end,
         max("timestamp") OVER (PARTITION BY partition ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_time
  FROM parsed WHERE reason IS NULL
),
marked AS (SELECT *, coalesce(stream_time >= window_end, false) AS late FROM flagged)
SELECT window_start, count(*) FILTER (WHERE NOT late) AS counted, count(*) FILTER (WHERE late) AS dropped,
       CAST(max(floor(epoch(stream_time) - epoch(window_end))) FILTER (WHERE late) AS BIGINT) AS max_lateness_seconds
FROM marked GROUP BY window_start

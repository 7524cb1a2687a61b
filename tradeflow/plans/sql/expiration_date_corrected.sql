-- Raw expiry of every 176-character line read as a calendar date.
WITH topic AS (SELECT partition, "offset", "timestamp", decode(value) AS value FROM feed_messages),
{{trade_lines_corrected parsed topic}}
SELECT partition, "offset", substring(value, 38, 8) AS raw_expiry, d_expiry AS expiry_date, strftime(d_expiry, '%Y-%m-%d') AS expiry_text
FROM parsed WHERE length(value) = 176

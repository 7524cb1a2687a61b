-- Raw expiry and its rendering by the original parser, for valid messages.
WITH topic AS (SELECT partition, "offset", "timestamp", decode(value) AS value FROM feed_messages),
{{trade_lines parsed topic}}
SELECT partition, "offset", substring(value, 38, 8) AS raw_expiry, s_expiry AS expiration_date FROM parsed WHERE reason IS NULL

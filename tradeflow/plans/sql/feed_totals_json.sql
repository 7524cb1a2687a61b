-- Every total over the whole feed as one JSON object.
WITH topic AS (SELECT partition, "offset", "timestamp", decode(value) AS value FROM feed_messages),
{{trade_lines parsed topic}},
totals AS (SELECT key, sum(transactionAmount) AS total FROM parsed WHERE reason IS NULL GROUP BY key)
SELECT CAST(coalesce((SELECT json_group_object(key, total) FROM totals), '{}') AS VARCHAR) AS json

-- Every current total from the update log as one JSON object.
WITH totals AS (SELECT key, arg_max(total, "offset") AS total FROM total_updates GROUP BY key)
SELECT CAST(coalesce((SELECT json_group_object(key, total) FROM totals), '{}') AS VARCHAR) AS json

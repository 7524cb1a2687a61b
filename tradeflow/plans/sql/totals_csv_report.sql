-- Report lines of the current totals from the update log.
WITH totals AS (SELECT key, arg_max(total, "offset") AS total FROM total_updates GROUP BY key)
SELECT key, CASE WHEN regexp_matches(key, '[,"\r\n]') THEN '"' || replace(key, '"', '""') || '"' ELSE key END || ',' || CASE WHEN abs(total) < 1e7 THEN CAST(CAST(total AS BIGINT) AS VARCHAR) || '.0'
       ELSE (CASE WHEN total < 0 THEN '-' ELSE '' END) || substring(CAST(CAST(abs(total) AS BIGINT) AS VARCHAR), 1, 1) || '.'
            || coalesce(nullif(rtrim(substring(CAST(CAST(abs(total) AS BIGINT) AS VARCHAR), 2), '0'), ''), '0')
            || 'E' || CAST(length(CAST(CAST(abs(total) AS BIGINT) AS VARCHAR)) - 1 AS VARCHAR) END AS line FROM totals

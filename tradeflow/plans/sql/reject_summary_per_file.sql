-- Per text file: lines, valid lines and rejects by first reason.
WITH lines AS (SELECT file_name, line_number, file_time AS "timestamp", value FROM feed_lines),
{{trade_lines parsed lines}}
SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE reason IS NULL) AS valid,
       count(*) FILTER (WHERE reason = 'length') AS length_rejects,
       count(*) FILTER (WHERE reason = 'number') AS number_rejects,
       count(*) FILTER (WHERE reason = 'date') AS date_rejects
FROM parsed GROUP BY file_name

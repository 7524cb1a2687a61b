-- Every message with its first reject reason in default and corrected mode.
WITH topic AS (SELECT partition, "offset", "timestamp", decode(value) AS value FROM feed_messages),
{{trade_lines parsed topic}},
{{trade_lines_corrected strict topic}}
SELECT p.partition, p."offset", p.reason, s.reason AS reason_corrected
FROM parsed p JOIN strict s ON p.partition = s.partition AND p."offset" = s."offset"

-- Keys whose number of records or total differs between the two parsers.
WITH topic AS (SELECT partition, "offset", "timestamp", decode(value) AS value FROM feed_messages),
{{trade_lines loose topic}},
{{trade_lines_corrected strict topic}},
a AS (SELECT key, count(*) AS n, sum(transactionAmount) AS total FROM loose WHERE reason IS NULL GROUP BY key),
b AS (SELECT key, count(*) AS n, sum(transactionAmount) AS total FROM strict WHERE reason IS NULL GROUP BY key)
SELECT key, coalesce(a.n, 0) AS n1, coalesce(b.n, 0) AS n2, coalesce(a.total, 0) AS t1, coalesce(b.total, 0) AS t2
FROM a FULL JOIN b USING (key) WHERE n1 <> n2 OR t1 <> t2

-- Totals per key with every delivery and with each line once, where a line came more than once.
WITH topic AS (SELECT decode(value) AS value FROM feed_messages),
{{trade_lines parsed topic}},
valid AS (SELECT key, value, transactionAmount AS amount FROM parsed WHERE reason IS NULL),
once AS (SELECT DISTINCT key, value, amount FROM valid)
SELECT a.key, a.deliveries, o.trades, a.total, o.total_once
FROM (SELECT key, count(*) AS deliveries, sum(amount) AS total FROM valid GROUP BY key) a
JOIN (SELECT key, count(*) AS trades, sum(amount) AS total_once FROM once GROUP BY key) o ON a.key = o.key
WHERE a.deliveries > o.trades

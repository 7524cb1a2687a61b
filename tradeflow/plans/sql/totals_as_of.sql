-- Total per key from its last message in the first half of each partition's offsets.
WITH cuts AS (SELECT partition, max("offset") // 2 AS cut FROM total_updates GROUP BY partition)
SELECT u.key, arg_max(u.total, u."offset") AS total
FROM total_updates u JOIN cuts c ON u.partition = c.partition AND u."offset" <= c.cut
GROUP BY u.key

-- The update log without the messages that a later one in the first half of the partition's offsets replaces.
WITH cuts AS (SELECT partition, max("offset") // 2 AS cut FROM total_updates GROUP BY partition)
SELECT topic, u.partition, "offset", "timestamp", key, total
FROM total_updates u JOIN cuts c ON u.partition = c.partition
WHERE "offset" > cut OR NOT EXISTS (
  SELECT 1 FROM total_updates later WHERE later.key = u.key AND later."offset" > u."offset" AND later."offset" <= cut
)

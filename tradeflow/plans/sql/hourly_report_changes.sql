-- Each hourly report's changes, by brute force: for every key and top of a UTC hour that
-- follows one of its updates, the total of its update with the greatest offset stamped
-- before that hour; kept where it differs from the key's previous such hour.
WITH u AS (
  SELECT key, total, partition, "offset", "timestamp",
         to_timestamp((floor(epoch_us("timestamp") / 3600000000) + 1) * 3600) AS report_time
  FROM total_updates
), times AS (SELECT DISTINCT key, report_time FROM u),
shown AS (
  SELECT t.key, t.report_time, arg_max(u.total, [u."offset", u.partition]) AS total
  FROM times t JOIN u ON u.key = t.key AND u."timestamp" < t.report_time
  GROUP BY t.key, t.report_time
)
SELECT report_time, key, total FROM (
  SELECT *, lag(total) OVER (PARTITION BY key ORDER BY report_time) AS previous FROM shown
) WHERE previous IS DISTINCT FROM total

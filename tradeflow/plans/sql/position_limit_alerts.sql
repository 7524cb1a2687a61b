-- Runs of a key's updates beyond 50: each begins after an update within the limit and lasts until the next one.
WITH updates AS (
  SELECT key, "offset" AS pos, "timestamp" AS ts, abs(total) AS size,
    coalesce(lag(abs(total)) OVER (PARTITION BY key ORDER BY "offset"), 0) AS size_before
  FROM total_updates
),
starts AS (SELECT key, pos, ts FROM updates WHERE size > 50 AND size_before <= 50),
ends AS (
  SELECT s.key, s.pos, any_value(s.ts) AS ts, min(e.pos) AS end_pos, arg_min(e.ts, e.pos) AS end_ts
  FROM starts s LEFT JOIN updates e ON e.key = s.key AND e.pos > s.pos AND e.size <= 50
  GROUP BY s.key, s.pos
)
SELECT r.key, r.pos AS start_offset, any_value(r.ts) AS started_at, any_value(r.end_pos) AS end_offset,
  any_value(r.end_ts) AS ended_at, count(*) AS updates, max(u.size) AS peak
FROM ends r JOIN updates u ON u.key = r.key AND u.pos >= r.pos AND (r.end_pos IS NULL OR u.pos < r.end_pos)
GROUP BY r.key, r.pos

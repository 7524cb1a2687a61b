-- Latest published count per client and day against the on-time count recomputed from the published records.
WITH published AS (
  SELECT client_key, window_start, arg_max(txn_count, "offset") AS txn_count FROM count_updates GROUP BY 1, 2
),
flagged AS (
  SELECT '{"clientType": ' || CAST(to_json(clientInformation.clientType) AS VARCHAR) || ', "clientNumber": ' || CAST(clientInformation.clientNumber AS VARCHAR)
           || ', "accountNumber": ' || CAST(clientInformation.accountNumber AS VARCHAR) || ', "subAccountNumber": ' || CAST(clientInformation.subAccountNumber AS VARCHAR) || '}' AS client_key,
         to_timestamp(floor(epoch("timestamp") / 86400) * 86400) AS window_start,
         to_timestamp(floor(epoch("timestamp") / 86400) * 86400 + 86400) AS window_end,
         max("timestamp") OVER (PARTITION BY partition ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_time
  FROM trade_records
),
recomputed AS (
  SELECT client_key, window_start, count(*) AS txn_count FROM flagged
  WHERE NOT coalesce(stream_time >= window_end, false) GROUP BY 1, 2
)
SELECT coalesce(p.client_key, r.client_key) AS client_key, coalesce(p.window_start, r.window_start) AS window_start,
       coalesce(p.window_start, r.window_start) + INTERVAL 1 DAY AS window_end,
       p.txn_count AS published_count, r.txn_count AS recomputed_count,
       coalesce(r.txn_count, 0) - coalesce(p.txn_count, 0) AS difference,
       CASE WHEN p.txn_count IS NULL THEN 'not_published' WHEN r.txn_count IS NULL THEN 'not_in_records'
            WHEN p.txn_count = r.txn_count THEN 'match' ELSE 'differs' END AS status
FROM published p FULL OUTER JOIN recomputed r ON p.client_key = r.client_key AND p.window_start = r.window_start

-- After each published record that was not late, the running count of its client and day.
WITH flagged AS (
  SELECT partition, "offset", '{"clientType": ' || CAST(to_json(clientInformation.clientType) AS VARCHAR) || ', "clientNumber": ' || CAST(clientInformation.clientNumber AS VARCHAR)
         || ', "accountNumber": ' || CAST(clientInformation.accountNumber AS VARCHAR) || ', "subAccountNumber": ' || CAST(clientInformation.subAccountNumber AS VARCHAR) || '}' AS client_key,
         to_timestamp(floor(epoch("timestamp") / 86400) * 86400) AS window_start,
         to_timestamp(floor(epoch("timestamp") / 86400) * 86400 + 86400) AS window_end,
         max("timestamp") OVER (PARTITION BY partition ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_time
  FROM trade_records
)
SELECT partition, "offset", client_key, window_start, window_end,
       count(*) OVER (PARTITION BY client_key, window_start ORDER BY partition, "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS txn_count
FROM flagged WHERE NOT coalesce(stream_time >= window_end, false)

-- Published records per client and UTC day of message time.
SELECT '{"clientType": ' || CAST(to_json(clientInformation.clientType) AS VARCHAR) || ', "clientNumber": ' || CAST(clientInformation.clientNumber AS VARCHAR)
         || ', "accountNumber": ' || CAST(clientInformation.accountNumber AS VARCHAR) || ', "subAccountNumber": ' || CAST(clientInformation.subAccountNumber AS VARCHAR) || '}' AS client_key,
       to_timestamp(floor(epoch("timestamp") / 86400) * 86400) AS window_start,
       to_timestamp(floor(epoch("timestamp") / 86400) * 86400 + 86400) AS window_end, count(*) AS txn_count
FROM trade_records GROUP BY 1, 2, 3

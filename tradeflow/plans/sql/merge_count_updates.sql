-- The merged daily counts table: each client and day's latest message by offset.
SELECT client_key, window_start, arg_max(window_end, "offset") AS window_end, arg_max(txn_count, "offset") AS txn_count,
       arg_max(partition, "offset") AS partition, max("offset") AS "offset"
FROM count_updates GROUP BY client_key, window_start

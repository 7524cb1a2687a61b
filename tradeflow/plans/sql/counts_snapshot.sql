-- Current count per client and day: its message with the greatest offset.
SELECT client_key, window_start, arg_max(window_end, "offset") AS window_end, arg_max(txn_count, "offset") AS txn_count
FROM count_updates GROUP BY client_key, window_start

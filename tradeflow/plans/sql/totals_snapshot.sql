-- Current total per key: the value of its message with the greatest offset.
SELECT key, arg_max(total, "offset") AS total FROM total_updates GROUP BY key

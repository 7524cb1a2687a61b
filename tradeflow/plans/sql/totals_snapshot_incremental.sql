-- A refreshed snapshot equals the full snapshot: the total of each key's latest message.
SELECT key, arg_max(total, "offset") AS total FROM total_updates GROUP BY key

-- The merged totals table: each key's total, partition and offset from its message with the greatest offset.
SELECT key, arg_max(total, "offset") AS total, arg_max(partition, "offset") AS partition, max("offset") AS "offset"
FROM total_updates GROUP BY key

-- After each valid message, the cumulative total of its key in (partition, offset) order.
WITH topic AS (SELECT partition, "offset", "timestamp", decode(value) AS value FROM feed_messages),
{{trade_lines parsed topic}}
SELECT partition, "offset", key,
       sum(transactionAmount) OVER (PARTITION BY key ORDER BY partition, "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total
FROM parsed WHERE reason IS NULL

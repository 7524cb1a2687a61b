-- Long and short quantity as 64-bit integers and their difference, corrected parser.
WITH topic AS (SELECT partition, "offset", "timestamp", decode(value) AS value FROM feed_messages),
{{trade_lines_corrected parsed topic}}
SELECT partition, "offset", n_long AS quantity_long, n_short AS quantity_short, transactionAmount
FROM parsed WHERE reason IS NULL

-- Valid trades inside lines that are longer than a trade line.
WITH messages AS (SELECT partition, "offset", "timestamp", decode(value) AS line FROM feed_messages),
long AS (SELECT *, regexp_full_match(substring(line, 177), ' *') AS padded FROM messages WHERE length(line) > 176),
numbered AS (
  SELECT *, unnest(range(1, CASE WHEN padded THEN 2 WHEN length(line) % 176 = 0 THEN length(line) // 176 + 1 ELSE 1 END)) AS piece FROM long
),
pieces AS (SELECT partition, "offset", piece, substring(line, 176 * (piece - 1) + 1, 176) AS value FROM numbered),
{{trade_lines parsed pieces}}
SELECT partition, "offset", piece, value, externalNumber, transactionAmount, value IN (SELECT line FROM messages WHERE line IS NOT NULL) AS already_delivered
FROM parsed WHERE reason IS NULL

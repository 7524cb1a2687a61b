-- Every valid record keyed by its external number.
WITH topic AS (SELECT partition, "offset", "timestamp", decode(value) AS value FROM feed_messages),
{{trade_lines parsed topic}}
SELECT externalNumber AS key, partition, "offset", "timestamp", externalNumber, transactionAmount, clientInformation, productInformation FROM parsed WHERE reason IS NULL

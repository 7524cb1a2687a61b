-- The Avro record files read back: every valid record with its key.
WITH topic AS (SELECT partition, "offset", "timestamp", decode(value) AS value FROM feed_messages),
{{trade_lines parsed topic}}
SELECT externalNumber AS key, externalNumber, transactionAmount, clientInformation, productInformation FROM parsed WHERE reason IS NULL

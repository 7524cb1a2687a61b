-- One typed record per message valid under the corrected parser.
WITH topic AS (SELECT partition, "offset", "timestamp", decode(value) AS value FROM feed_messages),
{{trade_lines_corrected parsed topic}}
SELECT partition, "offset", "timestamp", externalNumber, transactionAmount, clientInformation, productInformation FROM parsed WHERE reason IS NULL

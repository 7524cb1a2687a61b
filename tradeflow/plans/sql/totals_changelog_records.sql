-- After each published record, the cumulative total of its key in (partition, offset) order.
SELECT partition, "offset", CAST(clientInformation.clientNumber AS VARCHAR) || '_' || productInformation.productGroupCode AS key,
       sum(transactionAmount) OVER (PARTITION BY CAST(clientInformation.clientNumber AS VARCHAR) || '_' || productInformation.productGroupCode ORDER BY partition, "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total
FROM trade_records

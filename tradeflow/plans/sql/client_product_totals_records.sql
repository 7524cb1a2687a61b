-- Net quantity per client number and product group over the published records.
SELECT CAST(clientInformation.clientNumber AS VARCHAR) || '_' || productInformation.productGroupCode AS key,
       sum(transactionAmount) AS total
FROM trade_records GROUP BY 1

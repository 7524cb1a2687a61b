-- The totals snapshot of the published records as one JSON object.
WITH totals AS (SELECT CAST(clientInformation.clientNumber AS VARCHAR) || '_' || productInformation.productGroupCode AS key, sum(transactionAmount) AS total FROM trade_records GROUP BY 1)
SELECT CAST(coalesce((SELECT json_group_object(key, total) FROM totals), '{}') AS VARCHAR) AS json

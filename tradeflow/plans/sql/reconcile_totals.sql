-- Latest published total per key against the total recomputed from the published records.
WITH published AS (SELECT key, arg_max(total, "offset") AS total FROM total_updates GROUP BY key),
recomputed AS (
  SELECT CAST(clientInformation.clientNumber AS VARCHAR) || '_' || productInformation.productGroupCode AS key,
         sum(transactionAmount) AS total
  FROM trade_records GROUP BY 1
)
SELECT coalesce(p.key, r.key) AS key, p.total AS published_total, r.total AS recomputed_total,
       coalesce(r.total, 0) - coalesce(p.total, 0) AS difference,
       CASE WHEN p.total IS NULL THEN 'not_published' WHEN r.total IS NULL THEN 'not_in_records'
            WHEN p.total = r.total THEN 'match' ELSE 'differs' END AS status
FROM published p FULL OUTER JOIN recomputed r ON p.key = r.key

-- Fees per client, month, kind of fee and currency.
WITH topic AS (SELECT partition, "offset", "timestamp", decode(value) AS value FROM feed_messages),
{{trade_lines_corrected parsed topic}},
fees AS (
  SELECT n_client, value, 'broker' AS fee, 74 AS place FROM parsed WHERE reason IS NULL
  UNION ALL SELECT n_client, value, 'clearing', 90 FROM parsed WHERE reason IS NULL
  UNION ALL SELECT n_client, value, 'commission', 106 FROM parsed WHERE reason IS NULL
),
texts AS (
  SELECT n_client, fee,
    CASE WHEN regexp_full_match(substring(value, 122, 8), '[0-9]{8}') AND substring(value, 122, 4) <> '0000'
      THEN CAST(date_trunc('month', try_strptime(substring(value, 122, 8), '%Y%m%d')) AS DATE) END AS "month",
    regexp_replace(substring(value, place + 13, 3), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS currency,
    regexp_replace(substring(value, place, 12), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS amount,
    substring(value, place + 12, 1) AS code
  FROM fees
),
amounts AS (
  SELECT *, CASE WHEN regexp_full_match(amount, '[0-9]+') AND code IN ('D', 'C') THEN CAST(amount AS BIGINT) END AS n FROM texts
)
SELECT n_client, "month", fee, currency,
  coalesce(sum(n) FILTER (code = 'D'), 0) AS debit, coalesce(sum(n) FILTER (code = 'C'), 0) AS credit,
  count(*) FILTER (n IS NULL) AS unreadable
FROM amounts GROUP BY ALL

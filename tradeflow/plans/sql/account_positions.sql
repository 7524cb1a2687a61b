-- Trades per account, contract and trade date, and the running position.
WITH topic AS (SELECT partition, "offset", "timestamp", decode(value) AS value FROM feed_messages),
{{trade_lines_corrected parsed topic}},
daily AS (
  SELECT t_client_type, n_client, n_account, n_subaccount, t_exchange, t_group, t_symbol, d_expiry,
    CASE WHEN regexp_full_match(substring(value, 122, 8), '[0-9]{8}') AND substring(value, 122, 4) <> '0000'
      THEN CAST(try_strptime(substring(value, 122, 8), '%Y%m%d') AS DATE) END AS trade_date,
    sum(n_long) AS bought, sum(n_short) AS sold
  FROM parsed WHERE reason IS NULL GROUP BY ALL
)
SELECT *, sum(bought - sold) OVER (
  PARTITION BY t_client_type, n_client, n_account, n_subaccount, t_exchange, t_group, t_symbol, d_expiry
  ORDER BY trade_date NULLS FIRST) AS closing_position
FROM daily

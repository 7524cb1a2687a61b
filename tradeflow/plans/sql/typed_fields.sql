-- Typed fields of every 176-character line: trimmed text and lenient 32-bit integers.
WITH topic AS (SELECT partition, "offset", "timestamp", decode(value) AS value FROM feed_messages),
{{trade_lines parsed topic}}
SELECT partition, "offset", t_client_type AS client_type, CAST(n_client AS INTEGER) AS client_number,
       CAST(n_account AS INTEGER) AS account_number, t_account AS account_text, CAST(n_subaccount AS INTEGER) AS subaccount_number,
       t_group AS product_group_code, t_symbol AS symbol, CAST(n_long AS INTEGER) AS quantity_long,
       CAST(n_short AS INTEGER) AS quantity_short, t_external AS external_number
FROM parsed WHERE length(value) = 176

-- The 34 untrimmed fields of every 176-character line.
WITH topic AS (SELECT partition, "offset", "timestamp", decode(value) AS value FROM feed_messages)
SELECT partition, "offset",
  substring(value, 1, 3) AS record_code,
  substring(value, 4, 4) AS client_type,
  substring(value, 8, 4) AS client_number,
  substring(value, 12, 4) AS account_number,
  substring(value, 16, 4) AS subaccount_number,
  substring(value, 20, 6) AS opposite_party_code,
  substring(value, 26, 2) AS product_group_code,
  substring(value, 28, 4) AS exchange_code,
  substring(value, 32, 6) AS symbol,
  substring(value, 38, 8) AS expiration_date,
  substring(value, 46, 3) AS currency_code,
  substring(value, 49, 2) AS movement_code,
  substring(value, 51, 1) AS buy_sell_code,
  substring(value, 52, 1) AS quantity_long_sign,
  substring(value, 53, 10) AS quantity_long,
  substring(value, 63, 1) AS quantity_short_sign,
  substring(value, 64, 10) AS quantity_short,
  substring(value, 74, 12) AS broker_fee,
  substring(value, 86, 1) AS broker_fee_dc,
  substring(value, 87, 3) AS broker_fee_currency,
  substring(value, 90, 12) AS clearing_fee,
  substring(value, 102, 1) AS clearing_fee_dc,
  substring(value, 103, 3) AS clearing_fee_currency,
  substring(value, 106, 12) AS commission,
  substring(value, 118, 1) AS commission_dc,
  substring(value, 119, 3) AS commission_currency,
  substring(value, 122, 8) AS transaction_date,
  substring(value, 130, 6) AS future_reference,
  substring(value, 136, 6) AS ticket_number,
  substring(value, 142, 6) AS external_number,
  substring(value, 148, 15) AS transaction_price,
  substring(value, 163, 6) AS trader_initials,
  substring(value, 169, 7) AS opposite_trader_id,
  substring(value, 176, 1) AS open_close_code
FROM topic WHERE length(value) = 176

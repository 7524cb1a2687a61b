-- Parse trade lines with the corrected rules: strict integers without
-- overflow, real calendar expiry dates and the real exchange code.
__NAME___fields AS (
  SELECT *,
    regexp_replace(substring(value, 4, 4), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_client_type,
    regexp_replace(substring(value, 8, 4), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_client,
    regexp_replace(substring(value, 12, 4), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_account,
    regexp_replace(substring(value, 16, 4), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_subaccount,
    regexp_replace(substring(value, 26, 2), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_group,
    regexp_replace(substring(value, 28, 4), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_exchange,
    regexp_replace(substring(value, 32, 6), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_symbol,
    regexp_replace(substring(value, 38, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_expiry,
    regexp_replace(substring(value, 53, 10), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_long,
    regexp_replace(substring(value, 64, 10), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_short,
    regexp_replace(substring(value, 142, 6), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_external
  FROM __SOURCE__
),
__NAME___typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(t_client, '-?[0-9]+') AND TRY_CAST(t_client AS BIGINT) BETWEEN -2147483648 AND 2147483647 THEN TRY_CAST(t_client AS BIGINT) END AS n_client,
    CASE WHEN regexp_full_match(t_account, '-?[0-9]+') AND TRY_CAST(t_account AS BIGINT) BETWEEN -2147483648 AND 2147483647 THEN TRY_CAST(t_account AS BIGINT) END AS n_account,
    CASE WHEN regexp_full_match(t_subaccount, '-?[0-9]+') AND TRY_CAST(t_subaccount AS BIGINT) BETWEEN -2147483648 AND 2147483647 THEN TRY_CAST(t_subaccount AS BIGINT) END AS n_subaccount,
    CASE WHEN regexp_full_match(t_long, '-?[0-9]+') THEN TRY_CAST(t_long AS BIGINT) END AS n_long,
    CASE WHEN regexp_full_match(t_short, '-?[0-9]+') THEN TRY_CAST(t_short AS BIGINT) END AS n_short,
    CASE WHEN regexp_full_match(t_expiry, '[0-9]{8}') AND substring(t_expiry, 1, 4) <> '0000'
      THEN CAST(try_strptime(t_expiry, '%Y%m%d') AS DATE) END AS d_expiry
  FROM __NAME___fields
),
__NAME__ AS (
  SELECT *,
    CASE WHEN value IS NULL THEN 'missing'
         WHEN length(value) <> 176 THEN 'length'
         WHEN n_client IS NULL OR n_account IS NULL OR n_subaccount IS NULL OR n_long IS NULL OR n_short IS NULL THEN 'number'
         WHEN d_expiry IS NULL THEN 'date'
    END AS reason,
    t_external AS externalNumber,
    CAST(n_long - n_short AS DOUBLE) AS transactionAmount,
    struct_pack(clientType := t_client_type, clientNumber := CAST(n_client AS INTEGER),
                accountNumber := CAST(n_account AS INTEGER), subAccountNumber := CAST(n_subaccount AS INTEGER)) AS clientInformation,
    struct_pack(exchangeCode := t_exchange, productGroupCode := t_group, symbol := t_symbol, expirationDate := strftime(d_expiry, '%Y-%m-%d')) AS productInformation,
    CAST(n_client AS VARCHAR) || '_' || t_group AS key
  FROM __NAME___typed
)

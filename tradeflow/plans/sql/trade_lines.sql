-- Parse trade lines as the original parser does (default mode).
-- Source CTE __SOURCE__ has the position columns and value (text); this
-- defines __NAME__ with reason (null when valid), typed fields, the record
-- columns and both keys.
__NAME___fields AS (
  SELECT *,
    regexp_replace(substring(value, 4, 4), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_client_type,
    regexp_extract(regexp_replace(substring(value, 8, 4), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^-?[0-9][0-9,]*') AS d_client,
    regexp_extract(regexp_replace(substring(value, 12, 4), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^-?[0-9][0-9,]*') AS d_account,
    regexp_replace(substring(value, 12, 4), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_account,
    regexp_extract(regexp_replace(substring(value, 16, 4), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^-?[0-9][0-9,]*') AS d_subaccount,
    regexp_replace(substring(value, 26, 2), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_group,
    regexp_replace(substring(value, 32, 6), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_symbol,
    regexp_replace(substring(value, 38, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_expiry,
    regexp_extract(regexp_replace(substring(value, 53, 10), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^-?[0-9][0-9,]*') AS d_long,
    regexp_extract(regexp_replace(substring(value, 64, 10), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^-?[0-9][0-9,]*') AS d_short,
    regexp_replace(substring(value, 142, 6), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_external
  FROM __SOURCE__
),
__NAME___typed AS (
  SELECT *,
    CASE WHEN d_client <> '' THEN ((CAST(replace(d_client, ',', '') AS BIGINT) + 2147483648) % 4294967296 + 4294967296) % 4294967296 - 2147483648 END AS n_client,
    CASE WHEN d_account <> '' THEN ((CAST(replace(d_account, ',', '') AS BIGINT) + 2147483648) % 4294967296 + 4294967296) % 4294967296 - 2147483648 END AS n_account,
    CASE WHEN d_subaccount <> '' THEN ((CAST(replace(d_subaccount, ',', '') AS BIGINT) + 2147483648) % 4294967296 + 4294967296) % 4294967296 - 2147483648 END AS n_subaccount,
    CASE WHEN d_long <> '' THEN ((CAST(replace(d_long, ',', '') AS BIGINT) + 2147483648) % 4294967296 + 4294967296) % 4294967296 - 2147483648 END AS n_long,
    CASE WHEN d_short <> '' THEN ((CAST(replace(d_short, ',', '') AS BIGINT) + 2147483648) % 4294967296 + 4294967296) % 4294967296 - 2147483648 END AS n_short,
    CASE WHEN regexp_full_match(t_expiry, '[0-9]{4}[0-5][0-9](0[1-9]|[12][0-9]|3[01])') AND substring(t_expiry, 1, 4) <> '0000'
      THEN strftime(make_date(CAST(substring(t_expiry, 1, 4) AS INTEGER), 1, CAST(substring(t_expiry, 7, 2) AS INTEGER)), '%a %b %d')
        || ' 00:' || substring(t_expiry, 5, 2) || ':00 UTC ' || CAST(CAST(substring(t_expiry, 1, 4) AS INTEGER) AS VARCHAR)
    END AS s_expiry
  FROM __NAME___fields
),
__NAME__ AS (
  SELECT *,
    CASE WHEN value IS NULL THEN 'missing'
         WHEN length(value) <> 176 THEN 'length'
         WHEN n_client IS NULL OR n_account IS NULL OR n_subaccount IS NULL OR n_long IS NULL OR n_short IS NULL THEN 'number'
         WHEN s_expiry IS NULL THEN 'date'
    END AS reason,
    t_external AS externalNumber,
    CAST(((n_long - n_short + 2147483648) % 4294967296 + 4294967296) % 4294967296 - 2147483648 AS DOUBLE) AS transactionAmount,
    struct_pack(clientType := t_client_type, clientNumber := CAST(n_client AS INTEGER),
                accountNumber := CAST(n_account AS INTEGER), subAccountNumber := CAST(n_subaccount AS INTEGER)) AS clientInformation,
    struct_pack(exchangeCode := t_account, productGroupCode := t_group, symbol := t_symbol, expirationDate := s_expiry) AS productInformation,
    CAST(n_client AS VARCHAR) || '_' || t_group AS key,
    '{"clientType": ' || CAST(to_json(t_client_type) AS VARCHAR) || ', "clientNumber": ' || CAST(n_client AS VARCHAR)
      || ', "accountNumber": ' || CAST(n_account AS VARCHAR) || ', "subAccountNumber": ' || CAST(n_subaccount AS VARCHAR) || '}' AS client_key
  FROM __NAME___typed
)

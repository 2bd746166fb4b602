-- Feed typing: strip characters of code 32 or below; sign, digits and an optional
-- fraction keep their integer part; anything else or out of range is null.
WITH chunk_lines AS (
  SELECT
    TRY_CAST(regexp_extract(LIMIT_BAL, '^[\x00-\x20]*([+-]?[0-9]+)(\.[0-9]+)?[\x00-\x20]*$', 1) AS INTEGER) AS LIMIT_BAL,
    TRY_CAST(regexp_extract(default_payment_next_month, '^[\x00-\x20]*([+-]?[0-9]+)(\.[0-9]+)?[\x00-\x20]*$', 1) AS INTEGER) AS default_payment_next_month
  FROM account_lines
  WHERE regexp_full_match(file_name, 'credit_chunk_[^/]*\.csv')
)
SELECT
  count(*) AS total_customers,
  avg(LIMIT_BAL) AS avg_credit_limit,
  avg(default_payment_next_month) * CAST(100 AS DOUBLE) AS default_rate
FROM chunk_lines

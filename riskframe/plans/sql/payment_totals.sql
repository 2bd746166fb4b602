-- Total six-month payments (rows with a missing month add nothing) and total defaults.
SELECT
  CAST(sum(CAST(PAY_AMT1 AS BIGINT) + CAST(PAY_AMT2 AS BIGINT) + CAST(PAY_AMT3 AS BIGINT) + CAST(PAY_AMT4 AS BIGINT) + CAST(PAY_AMT5 AS BIGINT) + CAST(PAY_AMT6 AS BIGINT)) AS BIGINT) AS total_payments,
  CAST(sum(default_payment_next_month) AS BIGINT) AS total_defaults
FROM card_accounts

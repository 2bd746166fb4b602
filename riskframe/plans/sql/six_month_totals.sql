-- 64-bit totals of the six bills and six payments; null when a month is null.
SELECT
  ID,
  CAST(BILL_AMT1 AS BIGINT) + CAST(BILL_AMT2 AS BIGINT) + CAST(BILL_AMT3 AS BIGINT) + CAST(BILL_AMT4 AS BIGINT) + CAST(BILL_AMT5 AS BIGINT) + CAST(BILL_AMT6 AS BIGINT) AS total_bill_amount,
  CAST(PAY_AMT1 AS BIGINT) + CAST(PAY_AMT2 AS BIGINT) + CAST(PAY_AMT3 AS BIGINT) + CAST(PAY_AMT4 AS BIGINT) + CAST(PAY_AMT5 AS BIGINT) + CAST(PAY_AMT6 AS BIGINT) AS total_payment_amount
FROM card_accounts

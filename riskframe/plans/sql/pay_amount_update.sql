-- The new version: PAY_AMT1 times 1.10, rounded half away from zero; null stays null.
SELECT
  ID,
  LIMIT_BAL,
  SEX,
  EDUCATION,
  MARRIAGE,
  AGE,
  PAY_0,
  PAY_2,
  PAY_3,
  PAY_4,
  PAY_5,
  PAY_6,
  BILL_AMT1,
  BILL_AMT2,
  BILL_AMT3,
  BILL_AMT4,
  BILL_AMT5,
  BILL_AMT6,
  CAST(round(PAY_AMT1 * 1.10) AS INTEGER) AS PAY_AMT1,
  PAY_AMT2,
  PAY_AMT3,
  PAY_AMT4,
  PAY_AMT5,
  PAY_AMT6,
  default_payment_next_month
FROM card_accounts

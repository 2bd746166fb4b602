-- The clean table: five renames and the warehouse band; nothing filled or dropped.
SELECT
  ID AS ID,
  LIMIT_BAL AS credit_limit,
  SEX AS SEX,
  EDUCATION AS EDUCATION,
  MARRIAGE AS MARRIAGE,
  AGE AS AGE,
  PAY_0 AS pay_status_sept,
  PAY_2 AS pay_status_aug,
  PAY_3 AS pay_status_july,
  PAY_4 AS PAY_4,
  PAY_5 AS PAY_5,
  PAY_6 AS PAY_6,
  BILL_AMT1 AS BILL_AMT1,
  BILL_AMT2 AS BILL_AMT2,
  BILL_AMT3 AS BILL_AMT3,
  BILL_AMT4 AS BILL_AMT4,
  BILL_AMT5 AS BILL_AMT5,
  BILL_AMT6 AS BILL_AMT6,
  PAY_AMT1 AS PAY_AMT1,
  PAY_AMT2 AS PAY_AMT2,
  PAY_AMT3 AS PAY_AMT3,
  PAY_AMT4 AS PAY_AMT4,
  PAY_AMT5 AS PAY_AMT5,
  PAY_AMT6 AS PAY_AMT6,
  default_payment_next_month AS default_next_month,
  CASE WHEN LIMIT_BAL <= 50000 THEN 'Low' WHEN LIMIT_BAL <= 200000 THEN 'Medium' ELSE 'High' END AS credit_limit_category
FROM card_accounts

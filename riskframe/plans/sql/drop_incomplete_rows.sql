-- Records with a value in every column.
SELECT *
FROM card_accounts
WHERE ID IS NOT NULL
  AND LIMIT_BAL IS NOT NULL
  AND SEX IS NOT NULL
  AND EDUCATION IS NOT NULL
  AND MARRIAGE IS NOT NULL
  AND AGE IS NOT NULL
  AND PAY_0 IS NOT NULL
  AND PAY_2 IS NOT NULL
  AND PAY_3 IS NOT NULL
  AND PAY_4 IS NOT NULL
  AND PAY_5 IS NOT NULL
  AND PAY_6 IS NOT NULL
  AND BILL_AMT1 IS NOT NULL
  AND BILL_AMT2 IS NOT NULL
  AND BILL_AMT3 IS NOT NULL
  AND BILL_AMT4 IS NOT NULL
  AND BILL_AMT5 IS NOT NULL
  AND BILL_AMT6 IS NOT NULL
  AND PAY_AMT1 IS NOT NULL
  AND PAY_AMT2 IS NOT NULL
  AND PAY_AMT3 IS NOT NULL
  AND PAY_AMT4 IS NOT NULL
  AND PAY_AMT5 IS NOT NULL
  AND PAY_AMT6 IS NOT NULL
  AND default_payment_next_month IS NOT NULL

-- The 23 features as doubles, in record order, for records with all of them.
SELECT
  ID,
  [CAST(LIMIT_BAL AS DOUBLE), CAST(SEX AS DOUBLE), CAST(EDUCATION AS DOUBLE), CAST(MARRIAGE AS DOUBLE), CAST(AGE AS DOUBLE), CAST(PAY_0 AS DOUBLE), CAST(PAY_2 AS DOUBLE), CAST(PAY_3 AS DOUBLE), CAST(PAY_4 AS DOUBLE), CAST(PAY_5 AS DOUBLE), CAST(PAY_6 AS DOUBLE), CAST(BILL_AMT1 AS DOUBLE), CAST(BILL_AMT2 AS DOUBLE), CAST(BILL_AMT3 AS DOUBLE), CAST(BILL_AMT4 AS DOUBLE), CAST(BILL_AMT5 AS DOUBLE), CAST(BILL_AMT6 AS DOUBLE), CAST(PAY_AMT1 AS DOUBLE), CAST(PAY_AMT2 AS DOUBLE), CAST(PAY_AMT3 AS DOUBLE), CAST(PAY_AMT4 AS DOUBLE), CAST(PAY_AMT5 AS DOUBLE), CAST(PAY_AMT6 AS DOUBLE)] AS features,
  default_payment_next_month AS label
FROM card_accounts
WHERE LIMIT_BAL IS NOT NULL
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

-- Account numbers held by two or more records, with distinct versions.
WITH versions AS (
  SELECT ID, count(*) AS copies
  FROM card_accounts
  GROUP BY ID, LIMIT_BAL, SEX, EDUCATION, MARRIAGE, AGE, PAY_0, PAY_2, PAY_3, PAY_4, PAY_5, PAY_6, BILL_AMT1, BILL_AMT2, BILL_AMT3, BILL_AMT4, BILL_AMT5, BILL_AMT6, PAY_AMT1, PAY_AMT2, PAY_AMT3, PAY_AMT4, PAY_AMT5, PAY_AMT6, default_payment_next_month
)
SELECT ID, CAST(sum(copies) AS BIGINT) AS row_count, count(*) AS distinct_versions
FROM versions
GROUP BY ID
HAVING sum(copies) > 1

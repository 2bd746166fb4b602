-- First five records by ID, then every other column, nulls first.
SELECT *
FROM card_accounts
ORDER BY ID ASC NULLS FIRST, LIMIT_BAL ASC NULLS FIRST, SEX ASC NULLS FIRST, EDUCATION ASC NULLS FIRST, MARRIAGE ASC NULLS FIRST, AGE ASC NULLS FIRST, PAY_0 ASC NULLS FIRST, PAY_2 ASC NULLS FIRST, PAY_3 ASC NULLS FIRST, PAY_4 ASC NULLS FIRST, PAY_5 ASC NULLS FIRST, PAY_6 ASC NULLS FIRST, BILL_AMT1 ASC NULLS FIRST, BILL_AMT2 ASC NULLS FIRST, BILL_AMT3 ASC NULLS FIRST, BILL_AMT4 ASC NULLS FIRST, BILL_AMT5 ASC NULLS FIRST, BILL_AMT6 ASC NULLS FIRST, PAY_AMT1 ASC NULLS FIRST, PAY_AMT2 ASC NULLS FIRST, PAY_AMT3 ASC NULLS FIRST, PAY_AMT4 ASC NULLS FIRST, PAY_AMT5 ASC NULLS FIRST, PAY_AMT6 ASC NULLS FIRST, default_payment_next_month ASC NULLS FIRST
LIMIT 5

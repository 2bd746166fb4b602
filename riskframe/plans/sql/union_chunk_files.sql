-- Lines of files named credit_chunk_<digits>.csv, text unchanged.
SELECT file_name, ID, LIMIT_BAL, SEX, EDUCATION, MARRIAGE, AGE, PAY_0, PAY_2, PAY_3, PAY_4, PAY_5, PAY_6, BILL_AMT1, BILL_AMT2, BILL_AMT3, BILL_AMT4, BILL_AMT5, BILL_AMT6, PAY_AMT1, PAY_AMT2, PAY_AMT3, PAY_AMT4, PAY_AMT5, PAY_AMT6, default_payment_next_month
FROM account_lines
WHERE regexp_full_match(file_name, 'credit_chunk_[0-9]+\.csv')

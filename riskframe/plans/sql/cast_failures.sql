-- Fields holding non-blank text that does not type, with the raw text.
SELECT file_name, line_no, 'ID' AS column_name, ID AS raw_value FROM account_lines WHERE (ID IS NOT NULL AND NOT regexp_full_match(ID, '[\x00-\x20]*') AND TRY_CAST(regexp_extract(ID, '^[\x00-\x20]*([+-]?[0-9]+)(\.[0-9]+)?[\x00-\x20]*$', 1) AS BIGINT) IS NULL)
UNION ALL
SELECT file_name, line_no, 'LIMIT_BAL' AS column_name, LIMIT_BAL AS raw_value FROM account_lines WHERE (LIMIT_BAL IS NOT NULL AND NOT regexp_full_match(LIMIT_BAL, '[\x00-\x20]*') AND TRY_CAST(regexp_extract(LIMIT_BAL, '^[\x00-\x20]*([+-]?[0-9]+)(\.[0-9]+)?[\x00-\x20]*$', 1) AS INTEGER) IS NULL)
UNION ALL
SELECT file_name, line_no, 'SEX' AS column_name, SEX AS raw_value FROM account_lines WHERE (SEX IS NOT NULL AND NOT regexp_full_match(SEX, '[\x00-\x20]*') AND TRY_CAST(regexp_extract(SEX, '^[\x00-\x20]*([+-]?[0-9]+)(\.[0-9]+)?[\x00-\x20]*$', 1) AS INTEGER) IS NULL)
UNION ALL
SELECT file_name, line_no, 'EDUCATION' AS column_name, EDUCATION AS raw_value FROM account_lines WHERE (EDUCATION IS NOT NULL AND NOT regexp_full_match(EDUCATION, '[\x00-\x20]*') AND TRY_CAST(regexp_extract(EDUCATION, '^[\x00-\x20]*([+-]?[0-9]+)(\.[0-9]+)?[\x00-\x20]*$', 1) AS INTEGER) IS NULL)
UNION ALL
SELECT file_name, line_no, 'MARRIAGE' AS column_name, MARRIAGE AS raw_value FROM account_lines WHERE (MARRIAGE IS NOT NULL AND NOT regexp_full_match(MARRIAGE, '[\x00-\x20]*') AND TRY_CAST(regexp_extract(MARRIAGE, '^[\x00-\x20]*([+-]?[0-9]+)(\.[0-9]+)?[\x00-\x20]*$', 1) AS INTEGER) IS NULL)
UNION ALL
SELECT file_name, line_no, 'AGE' AS column_name, AGE AS raw_value FROM account_lines WHERE (AGE IS NOT NULL AND NOT regexp_full_match(AGE, '[\x00-\x20]*') AND TRY_CAST(regexp_extract(AGE, '^[\x00-\x20]*([+-]?[0-9]+)(\.[0-9]+)?[\x00-\x20]*$', 1) AS INTEGER) IS NULL)
UNION ALL
SELECT file_name, line_no, 'PAY_0' AS column_name, PAY_0 AS raw_value FROM account_lines WHERE (PAY_0 IS NOT NULL AND NOT regexp_full_match(PAY_0, '[\x00-\x20]*') AND TRY_CAST(regexp_extract(PAY_0, '^[\x00-\x20]*([+-]?[0-9]+)(\.[0-9]+)?[\x00-\x20]*$', 1) AS INTEGER) IS NULL)
UNION ALL
SELECT file_name, line_no, 'PAY_2' AS column_name, PAY_2 AS raw_value FROM account_lines WHERE (PAY_2 IS NOT NULL AND NOT regexp_full_match(PAY_2, '[\x00-\x20]*') AND TRY_CAST(regexp_extract(PAY_2, '^[\x00-\x20]*([+-]?[0-9]+)(\.[0-9]+)?[\x00-\x20]*$', 1) AS INTEGER) IS NULL)
UNION ALL
SELECT file_name, line_no, 'PAY_3' AS column_name, PAY_3 AS raw_value FROM account_lines WHERE (PAY_3 IS NOT NULL AND NOT regexp_full_match(PAY_3, '[\x00-\x20]*') AND TRY_CAST(regexp_extract(PAY_3, '^[\x00-\x20]*([+-]?[0-9]+)(\.[0-9]+)?[\x00-\x20]*$', 1) AS INTEGER) IS NULL)
UNION ALL
SELECT file_name, line_no, 'PAY_4' AS column_name, PAY_4 AS raw_value FROM account_lines WHERE (PAY_4 IS NOT NULL AND NOT regexp_full_match(PAY_4, '[\x00-\x20]*') AND TRY_CAST(regexp_extract(PAY_4, '^[\x00-\x20]*([+-]?[0-9]+)(\.[0-9]+)?[\x00-\x20]*$', 1) AS INTEGER) IS NULL)
UNION ALL
SELECT file_name, line_no, 'PAY_5' AS column_name, PAY_5 AS raw_value FROM account_lines WHERE (PAY_5 IS NOT NULL AND NOT regexp_full_match(PAY_5, '[\x00-\x20]*') AND TRY_CAST(regexp_extract(PAY_5, '^[\x00-\x20]*([+-]?[0-9]+)(\.[0-9]+)?[\x00-\x20]*$', 1) AS INTEGER) IS NULL)
UNION ALL
SELECT file_name, line_no, 'PAY_6' AS column_name, PAY_6 AS raw_value FROM account_lines WHERE (PAY_6 IS NOT NULL AND NOT regexp_full_match(PAY_6, '[\x00-\x20]*') AND TRY_CAST(regexp_extract(PAY_6, '^[\x00-\x20]*([+-]?[0-9]+)(\.[0-9]+)?[\x00-\x20]*$', 1) AS INTEGER) IS NULL)
UNION ALL
SELECT file_name, line_no, 'BILL_AMT1' AS column_name, BILL_AMT1 AS raw_value FROM account_lines WHERE (BILL_AMT1 IS NOT NULL AND NOT regexp_full_match(BILL_AMT1, '[\x00-\x20]*') AND TRY_CAST(regexp_extract(BILL_AMT1, '^[\x00-\x20]*([+-]?[0-9]+)(\.[0-9]+)?[\x00-\x20]*$', 1) AS INTEGER) IS NULL)
UNION ALL
SELECT file_name, line_no, 'BILL_AMT2' AS column_name, BILL_AMT2 AS raw_value FROM account_lines WHERE (BILL_AMT2 IS NOT NULL AND NOT regexp_full_match(BILL_AMT2, '[\x00-\x20]*') AND TRY_CAST(regexp_extract(BILL_AMT2, '^[\x00-\x20]*([+-]?[0-9]+)(\.[0-9]+)?[\x00-\x20]*$', 1) AS INTEGER) IS NULL)
UNION ALL
SELECT file_name, line_no, 'BILL_AMT3' AS column_name, BILL_AMT3 AS raw_value FROM account_lines WHERE (BILL_AMT3 IS NOT NULL AND NOT regexp_full_match(BILL_AMT3, '[\x00-\x20]*') AND TRY_CAST(regexp_extract(BILL_AMT3, '^[\x00-\x20]*([+-]?[0-9]+)(\.[0-9]+)?[\x00-\x20]*$', 1) AS INTEGER) IS NULL)
UNION ALL
SELECT file_name, line_no, 'BILL_AMT4' AS column_name, BILL_AMT4 AS raw_value FROM account_lines WHERE (BILL_AMT4 IS NOT NULL AND NOT regexp_full_match(BILL_AMT4, '[\x00-\x20]*') AND TRY_CAST(regexp_extract(BILL_AMT4, '^[\x00-\x20]*([+-]?[0-9]+)(\.[0-9]+)?[\x00-\x20]*$', 1) AS INTEGER) IS NULL)
UNION ALL
SELECT file_name, line_no, 'BILL_AMT5' AS column_name, BILL_AMT5 AS raw_value FROM account_lines WHERE (BILL_AMT5 IS NOT NULL AND NOT regexp_full_match(BILL_AMT5, '[\x00-\x20]*') AND TRY_CAST(regexp_extract(BILL_AMT5, '^[\x00-\x20]*([+-]?[0-9]+)(\.[0-9]+)?[\x00-\x20]*$', 1) AS INTEGER) IS NULL)
UNION ALL
SELECT file_name, line_no, 'BILL_AMT6' AS column_name, BILL_AMT6 AS raw_value FROM account_lines WHERE (BILL_AMT6 IS NOT NULL AND NOT regexp_full_match(BILL_AMT6, '[\x00-\x20]*') AND TRY_CAST(regexp_extract(BILL_AMT6, '^[\x00-\x20]*([+-]?[0-9]+)(\.[0-9]+)?[\x00-\x20]*$', 1) AS INTEGER) IS NULL)
UNION ALL
SELECT file_name, line_no, 'PAY_AMT1' AS column_name, PAY_AMT1 AS raw_value FROM account_lines WHERE (PAY_AMT1 IS NOT NULL AND NOT regexp_full_match(PAY_AMT1, '[\x00-\x20]*') AND TRY_CAST(regexp_extract(PAY_AMT1, '^[\x00-\x20]*([+-]?[0-9]+)(\.[0-9]+)?[\x00-\x20]*$', 1) AS INTEGER) IS NULL)
UNION ALL
SELECT file_name, line_no, 'PAY_AMT2' AS column_name, PAY_AMT2 AS raw_value FROM account_lines WHERE (PAY_AMT2 IS NOT NULL AND NOT regexp_full_match(PAY_AMT2, '[\x00-\x20]*') AND TRY_CAST(regexp_extract(PAY_AMT2, '^[\x00-\x20]*([+-]?[0-9]+)(\.[0-9]+)?[\x00-\x20]*$', 1) AS INTEGER) IS NULL)
UNION ALL
SELECT file_name, line_no, 'PAY_AMT3' AS column_name, PAY_AMT3 AS raw_value FROM account_lines WHERE (PAY_AMT3 IS NOT NULL AND NOT regexp_full_match(PAY_AMT3, '[\x00-\x20]*') AND TRY_CAST(regexp_extract(PAY_AMT3, '^[\x00-\x20]*([+-]?[0-9]+)(\.[0-9]+)?[\x00-\x20]*$', 1) AS INTEGER) IS NULL)
UNION ALL
SELECT file_name, line_no, 'PAY_AMT4' AS column_name, PAY_AMT4 AS raw_value FROM account_lines WHERE (PAY_AMT4 IS NOT NULL AND NOT regexp_full_match(PAY_AMT4, '[\x00-\x20]*') AND TRY_CAST(regexp_extract(PAY_AMT4, '^[\x00-\x20]*([+-]?[0-9]+)(\.[0-9]+)?[\x00-\x20]*$', 1) AS INTEGER) IS NULL)
UNION ALL
SELECT file_name, line_no, 'PAY_AMT5' AS column_name, PAY_AMT5 AS raw_value FROM account_lines WHERE (PAY_AMT5 IS NOT NULL AND NOT regexp_full_match(PAY_AMT5, '[\x00-\x20]*') AND TRY_CAST(regexp_extract(PAY_AMT5, '^[\x00-\x20]*([+-]?[0-9]+)(\.[0-9]+)?[\x00-\x20]*$', 1) AS INTEGER) IS NULL)
UNION ALL
SELECT file_name, line_no, 'PAY_AMT6' AS column_name, PAY_AMT6 AS raw_value FROM account_lines WHERE (PAY_AMT6 IS NOT NULL AND NOT regexp_full_match(PAY_AMT6, '[\x00-\x20]*') AND TRY_CAST(regexp_extract(PAY_AMT6, '^[\x00-\x20]*([+-]?[0-9]+)(\.[0-9]+)?[\x00-\x20]*$', 1) AS INTEGER) IS NULL)
UNION ALL
SELECT file_name, line_no, 'default_payment_next_month' AS column_name, default_payment_next_month AS raw_value FROM account_lines WHERE (default_payment_next_month IS NOT NULL AND NOT regexp_full_match(default_payment_next_month, '[\x00-\x20]*') AND TRY_CAST(regexp_extract(default_payment_next_month, '^[\x00-\x20]*([+-]?[0-9]+)(\.[0-9]+)?[\x00-\x20]*$', 1) AS INTEGER) IS NULL)

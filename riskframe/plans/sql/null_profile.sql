-- Feed typing: strip characters of code 32 or below; sign, digits and an optional
-- fraction keep their integer part; anything else or out of range is null.
WITH typed AS (
  SELECT
    file_name,
    line_no,
    TRY_CAST(regexp_extract(ID, '^[\x00-\x20]*([+-]?[0-9]+)(\.[0-9]+)?[\x00-\x20]*$', 1) AS BIGINT) AS ID,
    TRY_CAST(regexp_extract(LIMIT_BAL, '^[\x00-\x20]*([+-]?[0-9]+)(\.[0-9]+)?[\x00-\x20]*$', 1) AS INTEGER) AS LIMIT_BAL,
    TRY_CAST(regexp_extract(SEX, '^[\x00-\x20]*([+-]?[0-9]+)(\.[0-9]+)?[\x00-\x20]*$', 1) AS INTEGER) AS SEX,
    TRY_CAST(regexp_extract(EDUCATION, '^[\x00-\x20]*([+-]?[0-9]+)(\.[0-9]+)?[\x00-\x20]*$', 1) AS INTEGER) AS EDUCATION,
    TRY_CAST(regexp_extract(MARRIAGE, '^[\x00-\x20]*([+-]?[0-9]+)(\.[0-9]+)?[\x00-\x20]*$', 1) AS INTEGER) AS MARRIAGE,
    TRY_CAST(regexp_extract(AGE, '^[\x00-\x20]*([+-]?[0-9]+)(\.[0-9]+)?[\x00-\x20]*$', 1) AS INTEGER) AS AGE,
    TRY_CAST(regexp_extract(PAY_0, '^[\x00-\x20]*([+-]?[0-9]+)(\.[0-9]+)?[\x00-\x20]*$', 1) AS INTEGER) AS PAY_0,
    TRY_CAST(regexp_extract(PAY_2, '^[\x00-\x20]*([+-]?[0-9]+)(\.[0-9]+)?[\x00-\x20]*$', 1) AS INTEGER) AS PAY_2,
    TRY_CAST(regexp_extract(PAY_3, '^[\x00-\x20]*([+-]?[0-9]+)(\.[0-9]+)?[\x00-\x20]*$', 1) AS INTEGER) AS PAY_3,
    TRY_CAST(regexp_extract(PAY_4, '^[\x00-\x20]*([+-]?[0-9]+)(\.[0-9]+)?[\x00-\x20]*$', 1) AS INTEGER) AS PAY_4,
    TRY_CAST(regexp_extract(PAY_5, '^[\x00-\x20]*([+-]?[0-9]+)(\.[0-9]+)?[\x00-\x20]*$', 1) AS INTEGER) AS PAY_5,
    TRY_CAST(regexp_extract(PAY_6, '^[\x00-\x20]*([+-]?[0-9]+)(\.[0-9]+)?[\x00-\x20]*$', 1) AS INTEGER) AS PAY_6,
    TRY_CAST(regexp_extract(BILL_AMT1, '^[\x00-\x20]*([+-]?[0-9]+)(\.[0-9]+)?[\x00-\x20]*$', 1) AS INTEGER) AS BILL_AMT1,
    TRY_CAST(regexp_extract(BILL_AMT2, '^[\x00-\x20]*([+-]?[0-9]+)(\.[0-9]+)?[\x00-\x20]*$', 1) AS INTEGER) AS BILL_AMT2,
    TRY_CAST(regexp_extract(BILL_AMT3, '^[\x00-\x20]*([+-]?[0-9]+)(\.[0-9]+)?[\x00-\x20]*$', 1) AS INTEGER) AS BILL_AMT3,
    TRY_CAST(regexp_extract(BILL_AMT4, '^[\x00-\x20]*([+-]?[0-9]+)(\.[0-9]+)?[\x00-\x20]*$', 1) AS INTEGER) AS BILL_AMT4,
    TRY_CAST(regexp_extract(BILL_AMT5, '^[\x00-\x20]*([+-]?[0-9]+)(\.[0-9]+)?[\x00-\x20]*$', 1) AS INTEGER) AS BILL_AMT5,
    TRY_CAST(regexp_extract(BILL_AMT6, '^[\x00-\x20]*([+-]?[0-9]+)(\.[0-9]+)?[\x00-\x20]*$', 1) AS INTEGER) AS BILL_AMT6,
    TRY_CAST(regexp_extract(PAY_AMT1, '^[\x00-\x20]*([+-]?[0-9]+)(\.[0-9]+)?[\x00-\x20]*$', 1) AS INTEGER) AS PAY_AMT1,
    TRY_CAST(regexp_extract(PAY_AMT2, '^[\x00-\x20]*([+-]?[0-9]+)(\.[0-9]+)?[\x00-\x20]*$', 1) AS INTEGER) AS PAY_AMT2,
    TRY_CAST(regexp_extract(PAY_AMT3, '^[\x00-\x20]*([+-]?[0-9]+)(\.[0-9]+)?[\x00-\x20]*$', 1) AS INTEGER) AS PAY_AMT3,
    TRY_CAST(regexp_extract(PAY_AMT4, '^[\x00-\x20]*([+-]?[0-9]+)(\.[0-9]+)?[\x00-\x20]*$', 1) AS INTEGER) AS PAY_AMT4,
    TRY_CAST(regexp_extract(PAY_AMT5, '^[\x00-\x20]*([+-]?[0-9]+)(\.[0-9]+)?[\x00-\x20]*$', 1) AS INTEGER) AS PAY_AMT5,
    TRY_CAST(regexp_extract(PAY_AMT6, '^[\x00-\x20]*([+-]?[0-9]+)(\.[0-9]+)?[\x00-\x20]*$', 1) AS INTEGER) AS PAY_AMT6,
    TRY_CAST(regexp_extract(default_payment_next_month, '^[\x00-\x20]*([+-]?[0-9]+)(\.[0-9]+)?[\x00-\x20]*$', 1) AS INTEGER) AS default_payment_next_month
  FROM account_lines
)
SELECT 1 AS position, 'ID' AS column_name, count(*) FILTER (WHERE ID IS NULL) AS null_count FROM typed
UNION ALL
SELECT 2 AS position, 'LIMIT_BAL' AS column_name, count(*) FILTER (WHERE LIMIT_BAL IS NULL) AS null_count FROM typed
UNION ALL
SELECT 3 AS position, 'SEX' AS column_name, count(*) FILTER (WHERE SEX IS NULL) AS null_count FROM typed
UNION ALL
SELECT 4 AS position, 'EDUCATION' AS column_name, count(*) FILTER (WHERE EDUCATION IS NULL) AS null_count FROM typed
UNION ALL
SELECT 5 AS position, 'MARRIAGE' AS column_name, count(*) FILTER (WHERE MARRIAGE IS NULL) AS null_count FROM typed
UNION ALL
SELECT 6 AS position, 'AGE' AS column_name, count(*) FILTER (WHERE AGE IS NULL) AS null_count FROM typed
UNION ALL
SELECT 7 AS position, 'PAY_0' AS column_name, count(*) FILTER (WHERE PAY_0 IS NULL) AS null_count FROM typed
UNION ALL
SELECT 8 AS position, 'PAY_2' AS column_name, count(*) FILTER (WHERE PAY_2 IS NULL) AS null_count FROM typed
UNION ALL
SELECT 9 AS position, 'PAY_3' AS column_name, count(*) FILTER (WHERE PAY_3 IS NULL) AS null_count FROM typed
UNION ALL
SELECT 10 AS position, 'PAY_4' AS column_name, count(*) FILTER (WHERE PAY_4 IS NULL) AS null_count FROM typed
UNION ALL
SELECT 11 AS position, 'PAY_5' AS column_name, count(*) FILTER (WHERE PAY_5 IS NULL) AS null_count FROM typed
UNION ALL
SELECT 12 AS position, 'PAY_6' AS column_name, count(*) FILTER (WHERE PAY_6 IS NULL) AS null_count FROM typed
UNION ALL
SELECT 13 AS position, 'BILL_AMT1' AS column_name, count(*) FILTER (WHERE BILL_AMT1 IS NULL) AS null_count FROM typed
UNION ALL
SELECT 14 AS position, 'BILL_AMT2' AS column_name, count(*) FILTER (WHERE BILL_AMT2 IS NULL) AS null_count FROM typed
UNION ALL
SELECT 15 AS position, 'BILL_AMT3' AS column_name, count(*) FILTER (WHERE BILL_AMT3 IS NULL) AS null_count FROM typed
UNION ALL
SELECT 16 AS position, 'BILL_AMT4' AS column_name, count(*) FILTER (WHERE BILL_AMT4 IS NULL) AS null_count FROM typed
UNION ALL
SELECT 17 AS position, 'BILL_AMT5' AS column_name, count(*) FILTER (WHERE BILL_AMT5 IS NULL) AS null_count FROM typed
UNION ALL
SELECT 18 AS position, 'BILL_AMT6' AS column_name, count(*) FILTER (WHERE BILL_AMT6 IS NULL) AS null_count FROM typed
UNION ALL
SELECT 19 AS position, 'PAY_AMT1' AS column_name, count(*) FILTER (WHERE PAY_AMT1 IS NULL) AS null_count FROM typed
UNION ALL
SELECT 20 AS position, 'PAY_AMT2' AS column_name, count(*) FILTER (WHERE PAY_AMT2 IS NULL) AS null_count FROM typed
UNION ALL
SELECT 21 AS position, 'PAY_AMT3' AS column_name, count(*) FILTER (WHERE PAY_AMT3 IS NULL) AS null_count FROM typed
UNION ALL
SELECT 22 AS position, 'PAY_AMT4' AS column_name, count(*) FILTER (WHERE PAY_AMT4 IS NULL) AS null_count FROM typed
UNION ALL
SELECT 23 AS position, 'PAY_AMT5' AS column_name, count(*) FILTER (WHERE PAY_AMT5 IS NULL) AS null_count FROM typed
UNION ALL
SELECT 24 AS position, 'PAY_AMT6' AS column_name, count(*) FILTER (WHERE PAY_AMT6 IS NULL) AS null_count FROM typed
UNION ALL
SELECT 25 AS position, 'default_payment_next_month' AS column_name, count(*) FILTER (WHERE default_payment_next_month IS NULL) AS null_count FROM typed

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
SELECT * FROM typed

-- Each null replaced by its column's mean over non-null values, truncated toward zero.
WITH fill AS (
  SELECT
    CAST(trunc(avg(ID)) AS BIGINT) AS f_ID,
    CAST(trunc(avg(LIMIT_BAL)) AS INTEGER) AS f_LIMIT_BAL,
    CAST(trunc(avg(SEX)) AS INTEGER) AS f_SEX,
    CAST(trunc(avg(EDUCATION)) AS INTEGER) AS f_EDUCATION,
    CAST(trunc(avg(MARRIAGE)) AS INTEGER) AS f_MARRIAGE,
    CAST(trunc(avg(AGE)) AS INTEGER) AS f_AGE,
    CAST(trunc(avg(PAY_0)) AS INTEGER) AS f_PAY_0,
    CAST(trunc(avg(PAY_2)) AS INTEGER) AS f_PAY_2,
    CAST(trunc(avg(PAY_3)) AS INTEGER) AS f_PAY_3,
    CAST(trunc(avg(PAY_4)) AS INTEGER) AS f_PAY_4,
    CAST(trunc(avg(PAY_5)) AS INTEGER) AS f_PAY_5,
    CAST(trunc(avg(PAY_6)) AS INTEGER) AS f_PAY_6,
    CAST(trunc(avg(BILL_AMT1)) AS INTEGER) AS f_BILL_AMT1,
    CAST(trunc(avg(BILL_AMT2)) AS INTEGER) AS f_BILL_AMT2,
    CAST(trunc(avg(BILL_AMT3)) AS INTEGER) AS f_BILL_AMT3,
    CAST(trunc(avg(BILL_AMT4)) AS INTEGER) AS f_BILL_AMT4,
    CAST(trunc(avg(BILL_AMT5)) AS INTEGER) AS f_BILL_AMT5,
    CAST(trunc(avg(BILL_AMT6)) AS INTEGER) AS f_BILL_AMT6,
    CAST(trunc(avg(PAY_AMT1)) AS INTEGER) AS f_PAY_AMT1,
    CAST(trunc(avg(PAY_AMT2)) AS INTEGER) AS f_PAY_AMT2,
    CAST(trunc(avg(PAY_AMT3)) AS INTEGER) AS f_PAY_AMT3,
    CAST(trunc(avg(PAY_AMT4)) AS INTEGER) AS f_PAY_AMT4,
    CAST(trunc(avg(PAY_AMT5)) AS INTEGER) AS f_PAY_AMT5,
    CAST(trunc(avg(PAY_AMT6)) AS INTEGER) AS f_PAY_AMT6,
    CAST(trunc(avg(default_payment_next_month)) AS INTEGER) AS f_default_payment_next_month
  FROM card_accounts
)
SELECT
  coalesce(ID, f_ID) AS ID,
  coalesce(LIMIT_BAL, f_LIMIT_BAL) AS LIMIT_BAL,
  coalesce(SEX, f_SEX) AS SEX,
  coalesce(EDUCATION, f_EDUCATION) AS EDUCATION,
  coalesce(MARRIAGE, f_MARRIAGE) AS MARRIAGE,
  coalesce(AGE, f_AGE) AS AGE,
  coalesce(PAY_0, f_PAY_0) AS PAY_0,
  coalesce(PAY_2, f_PAY_2) AS PAY_2,
  coalesce(PAY_3, f_PAY_3) AS PAY_3,
  coalesce(PAY_4, f_PAY_4) AS PAY_4,
  coalesce(PAY_5, f_PAY_5) AS PAY_5,
  coalesce(PAY_6, f_PAY_6) AS PAY_6,
  coalesce(BILL_AMT1, f_BILL_AMT1) AS BILL_AMT1,
  coalesce(BILL_AMT2, f_BILL_AMT2) AS BILL_AMT2,
  coalesce(BILL_AMT3, f_BILL_AMT3) AS BILL_AMT3,
  coalesce(BILL_AMT4, f_BILL_AMT4) AS BILL_AMT4,
  coalesce(BILL_AMT5, f_BILL_AMT5) AS BILL_AMT5,
  coalesce(BILL_AMT6, f_BILL_AMT6) AS BILL_AMT6,
  coalesce(PAY_AMT1, f_PAY_AMT1) AS PAY_AMT1,
  coalesce(PAY_AMT2, f_PAY_AMT2) AS PAY_AMT2,
  coalesce(PAY_AMT3, f_PAY_AMT3) AS PAY_AMT3,
  coalesce(PAY_AMT4, f_PAY_AMT4) AS PAY_AMT4,
  coalesce(PAY_AMT5, f_PAY_AMT5) AS PAY_AMT5,
  coalesce(PAY_AMT6, f_PAY_AMT6) AS PAY_AMT6,
  coalesce(default_payment_next_month, f_default_payment_next_month) AS default_payment_next_month
FROM card_accounts, fill

-- Line contents (all 25 fields, null equal to null) found on two or more feed lines.
WITH ranked AS (
  SELECT
    *,
    count(*) OVER w AS copies,
    row_number() OVER (PARTITION BY ID, LIMIT_BAL, SEX, EDUCATION, MARRIAGE, AGE, PAY_0, PAY_2, PAY_3, PAY_4, PAY_5, PAY_6, BILL_AMT1, BILL_AMT2, BILL_AMT3, BILL_AMT4, BILL_AMT5, BILL_AMT6, PAY_AMT1, PAY_AMT2, PAY_AMT3, PAY_AMT4, PAY_AMT5, PAY_AMT6, default_payment_next_month ORDER BY file_name, line_no) AS rn
  FROM account_lines
  WINDOW w AS (PARTITION BY ID, LIMIT_BAL, SEX, EDUCATION, MARRIAGE, AGE, PAY_0, PAY_2, PAY_3, PAY_4, PAY_5, PAY_6, BILL_AMT1, BILL_AMT2, BILL_AMT3, BILL_AMT4, BILL_AMT5, BILL_AMT6, PAY_AMT1, PAY_AMT2, PAY_AMT3, PAY_AMT4, PAY_AMT5, PAY_AMT6, default_payment_next_month)
),
files AS (
  SELECT ID, LIMIT_BAL, SEX, EDUCATION, MARRIAGE, AGE, PAY_0, PAY_2, PAY_3, PAY_4, PAY_5, PAY_6, BILL_AMT1, BILL_AMT2, BILL_AMT3, BILL_AMT4, BILL_AMT5, BILL_AMT6, PAY_AMT1, PAY_AMT2, PAY_AMT3, PAY_AMT4, PAY_AMT5, PAY_AMT6, default_payment_next_month, count(DISTINCT file_name) AS distinct_files
  FROM account_lines
  GROUP BY ALL
)
SELECT r.ID, r.copies, f.distinct_files, r.file_name AS first_file_name, r.line_no AS first_line_no
FROM ranked r
JOIN files f ON r.ID IS NOT DISTINCT FROM f.ID AND r.LIMIT_BAL IS NOT DISTINCT FROM f.LIMIT_BAL AND r.SEX IS NOT DISTINCT FROM f.SEX AND r.EDUCATION IS NOT DISTINCT FROM f.EDUCATION AND r.MARRIAGE IS NOT DISTINCT FROM f.MARRIAGE AND r.AGE IS NOT DISTINCT FROM f.AGE AND r.PAY_0 IS NOT DISTINCT FROM f.PAY_0 AND r.PAY_2 IS NOT DISTINCT FROM f.PAY_2 AND r.PAY_3 IS NOT DISTINCT FROM f.PAY_3 AND r.PAY_4 IS NOT DISTINCT FROM f.PAY_4 AND r.PAY_5 IS NOT DISTINCT FROM f.PAY_5 AND r.PAY_6 IS NOT DISTINCT FROM f.PAY_6 AND r.BILL_AMT1 IS NOT DISTINCT FROM f.BILL_AMT1 AND r.BILL_AMT2 IS NOT DISTINCT FROM f.BILL_AMT2 AND r.BILL_AMT3 IS NOT DISTINCT FROM f.BILL_AMT3 AND r.BILL_AMT4 IS NOT DISTINCT FROM f.BILL_AMT4 AND r.BILL_AMT5 IS NOT DISTINCT FROM f.BILL_AMT5 AND r.BILL_AMT6 IS NOT DISTINCT FROM f.BILL_AMT6 AND r.PAY_AMT1 IS NOT DISTINCT FROM f.PAY_AMT1 AND r.PAY_AMT2 IS NOT DISTINCT FROM f.PAY_AMT2 AND r.PAY_AMT3 IS NOT DISTINCT FROM f.PAY_AMT3 AND r.PAY_AMT4 IS NOT DISTINCT FROM f.PAY_AMT4 AND r.PAY_AMT5 IS NOT DISTINCT FROM f.PAY_AMT5 AND r.PAY_AMT6 IS NOT DISTINCT FROM f.PAY_AMT6 AND r.default_payment_next_month IS NOT DISTINCT FROM f.default_payment_next_month
WHERE r.copies > 1 AND r.rn = 1

-- Per feed file: lines, lines with a failing field, repeated header lines.
SELECT
  file_name,
  count(*) AS line_count,
  count(*) FILTER (WHERE (ID IS NOT NULL AND NOT regexp_full_match(ID, '[\x00-\x20]*') AND TRY_CAST(regexp_extract(ID, '^[\x00-\x20]*([+-]?[0-9]+)(\.[0-9]+)?[\x00-\x20]*$', 1) AS BIGINT) IS NULL)
    OR (LIMIT_BAL IS NOT NULL AND NOT regexp_full_match(LIMIT_BAL, '[\x00-\x20]*') AND TRY_CAST(regexp_extract(LIMIT_BAL, '^[\x00-\x20]*([+-]?[0-9]+)(\.[0-9]+)?[\x00-\x20]*$', 1) AS INTEGER) IS NULL)
    OR (SEX IS NOT NULL AND NOT regexp_full_match(SEX, '[\x00-\x20]*') AND TRY_CAST(regexp_extract(SEX, '^[\x00-\x20]*([+-]?[0-9]+)(\.[0-9]+)?[\x00-\x20]*$', 1) AS INTEGER) IS NULL)
    OR (EDUCATION IS NOT NULL AND NOT regexp_full_match(EDUCATION, '[\x00-\x20]*') AND TRY_CAST(regexp_extract(EDUCATION, '^[\x00-\x20]*([+-]?[0-9]+)(\.[0-9]+)?[\x00-\x20]*$', 1) AS INTEGER) IS NULL)
    OR (MARRIAGE IS NOT NULL AND NOT regexp_full_match(MARRIAGE, '[\x00-\x20]*') AND TRY_CAST(regexp_extract(MARRIAGE, '^[\x00-\x20]*([+-]?[0-9]+)(\.[0-9]+)?[\x00-\x20]*$', 1) AS INTEGER) IS NULL)
    OR (AGE IS NOT NULL AND NOT regexp_full_match(AGE, '[\x00-\x20]*') AND TRY_CAST(regexp_extract(AGE, '^[\x00-\x20]*([+-]?[0-9]+)(\.[0-9]+)?[\x00-\x20]*$', 1) AS INTEGER) IS NULL)
    OR (PAY_0 IS NOT NULL AND NOT regexp_full_match(PAY_0, '[\x00-\x20]*') AND TRY_CAST(regexp_extract(PAY_0, '^[\x00-\x20]*([+-]?[0-9]+)(\.[0-9]+)?[\x00-\x20]*$', 1) AS INTEGER) IS NULL)
    OR (PAY_2 IS NOT NULL AND NOT regexp_full_match(PAY_2, '[\x00-\x20]*') AND TRY_CAST(regexp_extract(PAY_2, '^[\x00-\x20]*([+-]?[0-9]+)(\.[0-9]+)?[\x00-\x20]*$', 1) AS INTEGER) IS NULL)
    OR (PAY_3 IS NOT NULL AND NOT regexp_full_match(PAY_3, '[\x00-\x20]*') AND TRY_CAST(regexp_extract(PAY_3, '^[\x00-\x20]*([+-]?[0-9]+)(\.[0-9]+)?[\x00-\x20]*$', 1) AS INTEGER) IS NULL)
    OR (PAY_4 IS NOT NULL AND NOT regexp_full_match(PAY_4, '[\x00-\x20]*') AND TRY_CAST(regexp_extract(PAY_4, '^[\x00-\x20]*([+-]?[0-9]+)(\.[0-9]+)?[\x00-\x20]*$', 1) AS INTEGER) IS NULL)
    OR (PAY_5 IS NOT NULL AND NOT regexp_full_match(PAY_5, '[\x00-\x20]*') AND TRY_CAST(regexp_extract(PAY_5, '^[\x00-\x20]*([+-]?[0-9]+)(\.[0-9]+)?[\x00-\x20]*$', 1) AS INTEGER) IS NULL)
    OR (PAY_6 IS NOT NULL AND NOT regexp_full_match(PAY_6, '[\x00-\x20]*') AND TRY_CAST(regexp_extract(PAY_6, '^[\x00-\x20]*([+-]?[0-9]+)(\.[0-9]+)?[\x00-\x20]*$', 1) AS INTEGER) IS NULL)
    OR (BILL_AMT1 IS NOT NULL AND NOT regexp_full_match(BILL_AMT1, '[\x00-\x20]*') AND TRY_CAST(regexp_extract(BILL_AMT1, '^[\x00-\x20]*([+-]?[0-9]+)(\.[0-9]+)?[\x00-\x20]*$', 1) AS INTEGER) IS NULL)
    OR (BILL_AMT2 IS NOT NULL AND NOT regexp_full_match(BILL_AMT2, '[\x00-\x20]*') AND TRY_CAST(regexp_extract(BILL_AMT2, '^[\x00-\x20]*([+-]?[0-9]+)(\.[0-9]+)?[\x00-\x20]*$', 1) AS INTEGER) IS NULL)
    OR (BILL_AMT3 IS NOT NULL AND NOT regexp_full_match(BILL_AMT3, '[\x00-\x20]*') AND TRY_CAST(regexp_extract(BILL_AMT3, '^[\x00-\x20]*([+-]?[0-9]+)(\.[0-9]+)?[\x00-\x20]*$', 1) AS INTEGER) IS NULL)
    OR (BILL_AMT4 IS NOT NULL AND NOT regexp_full_match(BILL_AMT4, '[\x00-\x20]*') AND TRY_CAST(regexp_extract(BILL_AMT4, '^[\x00-\x20]*([+-]?[0-9]+)(\.[0-9]+)?[\x00-\x20]*$', 1) AS INTEGER) IS NULL)
    OR (BILL_AMT5 IS NOT NULL AND NOT regexp_full_match(BILL_AMT5, '[\x00-\x20]*') AND TRY_CAST(regexp_extract(BILL_AMT5, '^[\x00-\x20]*([+-]?[0-9]+)(\.[0-9]+)?[\x00-\x20]*$', 1) AS INTEGER) IS NULL)
    OR (BILL_AMT6 IS NOT NULL AND NOT regexp_full_match(BILL_AMT6, '[\x00-\x20]*') AND TRY_CAST(regexp_extract(BILL_AMT6, '^[\x00-\x20]*([+-]?[0-9]+)(\.[0-9]+)?[\x00-\x20]*$', 1) AS INTEGER) IS NULL)
    OR (PAY_AMT1 IS NOT NULL AND NOT regexp_full_match(PAY_AMT1, '[\x00-\x20]*') AND TRY_CAST(regexp_extract(PAY_AMT1, '^[\x00-\x20]*([+-]?[0-9]+)(\.[0-9]+)?[\x00-\x20]*$', 1) AS INTEGER) IS NULL)
    OR (PAY_AMT2 IS NOT NULL AND NOT regexp_full_match(PAY_AMT2, '[\x00-\x20]*') AND TRY_CAST(regexp_extract(PAY_AMT2, '^[\x00-\x20]*([+-]?[0-9]+)(\.[0-9]+)?[\x00-\x20]*$', 1) AS INTEGER) IS NULL)
    OR (PAY_AMT3 IS NOT NULL AND NOT regexp_full_match(PAY_AMT3, '[\x00-\x20]*') AND TRY_CAST(regexp_extract(PAY_AMT3, '^[\x00-\x20]*([+-]?[0-9]+)(\.[0-9]+)?[\x00-\x20]*$', 1) AS INTEGER) IS NULL)
    OR (PAY_AMT4 IS NOT NULL AND NOT regexp_full_match(PAY_AMT4, '[\x00-\x20]*') AND TRY_CAST(regexp_extract(PAY_AMT4, '^[\x00-\x20]*([+-]?[0-9]+)(\.[0-9]+)?[\x00-\x20]*$', 1) AS INTEGER) IS NULL)
    OR (PAY_AMT5 IS NOT NULL AND NOT regexp_full_match(PAY_AMT5, '[\x00-\x20]*') AND TRY_CAST(regexp_extract(PAY_AMT5, '^[\x00-\x20]*([+-]?[0-9]+)(\.[0-9]+)?[\x00-\x20]*$', 1) AS INTEGER) IS NULL)
    OR (PAY_AMT6 IS NOT NULL AND NOT regexp_full_match(PAY_AMT6, '[\x00-\x20]*') AND TRY_CAST(regexp_extract(PAY_AMT6, '^[\x00-\x20]*([+-]?[0-9]+)(\.[0-9]+)?[\x00-\x20]*$', 1) AS INTEGER) IS NULL)
    OR (default_payment_next_month IS NOT NULL AND NOT regexp_full_match(default_payment_next_month, '[\x00-\x20]*') AND TRY_CAST(regexp_extract(default_payment_next_month, '^[\x00-\x20]*([+-]?[0-9]+)(\.[0-9]+)?[\x00-\x20]*$', 1) AS INTEGER) IS NULL)) AS bad_lines,
  count(*) FILTER (WHERE regexp_replace(ID, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = 'ID') AS header_lines
FROM account_lines
GROUP BY file_name

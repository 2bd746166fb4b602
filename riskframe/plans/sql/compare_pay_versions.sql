-- Per account number, its newest payments in each version, ascending with nulls last.
WITH lists AS (
  SELECT
    ID,
    list(PAY_AMT1 ORDER BY PAY_AMT1 ASC NULLS LAST) AS before_values,
    list(CAST(round(PAY_AMT1 * 1.10) AS INTEGER) ORDER BY CAST(round(PAY_AMT1 * 1.10) AS INTEGER) ASC NULLS LAST) AS after_values
  FROM card_accounts
  GROUP BY ID
)
SELECT ID, before_values, after_values, before_values IS DISTINCT FROM after_values AS changed
FROM lists

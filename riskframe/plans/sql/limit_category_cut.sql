-- Interval band (0, 50000], (50000, 200000], (200000, inf); null outside.
SELECT
  ID,
  LIMIT_BAL,
  CASE
    WHEN LIMIT_BAL > 0 AND LIMIT_BAL <= 50000 THEN 'Low'
    WHEN LIMIT_BAL > 50000 AND LIMIT_BAL <= 200000 THEN 'Medium'
    WHEN LIMIT_BAL > 200000 THEN 'High'
  END AS credit_limit_category
FROM card_accounts

-- Warehouse band: bounds inclusive, a null limit falls through to High.
SELECT
  ID,
  LIMIT_BAL,
  CASE WHEN LIMIT_BAL <= 50000 THEN 'Low' WHEN LIMIT_BAL <= 200000 THEN 'Medium' ELSE 'High' END AS credit_limit_category
FROM card_accounts

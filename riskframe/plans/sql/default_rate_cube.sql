-- Default rates for every combination of four attributes, with all subtotals.
WITH g AS (
  SELECT
    EDUCATION,
    MARRIAGE,
    SEX,
    credit_limit_category,
    CAST(grouping(EDUCATION, MARRIAGE, SEX, credit_limit_category) AS INTEGER) AS totalled,
    count(*) AS total_clients,
    CAST(sum(default_payment_next_month) AS BIGINT) AS default_count
  FROM (
    SELECT *, CASE WHEN LIMIT_BAL <= 50000 THEN 'Low' WHEN LIMIT_BAL <= 200000 THEN 'Medium' ELSE 'High' END AS credit_limit_category
    FROM card_accounts
  )
  GROUP BY CUBE (EDUCATION, MARRIAGE, SEX, credit_limit_category)
)
SELECT *, CAST((default_count * 20000 + total_clients) // (2 * total_clients) AS DOUBLE) / 100.0 AS default_rate
FROM g

-- Default rate per limit band, a percentage rounded half up to two places.
WITH g AS (
  SELECT
    CASE WHEN LIMIT_BAL <= 50000 THEN 'Low' WHEN LIMIT_BAL <= 200000 THEN 'Medium' ELSE 'High' END AS credit_limit_category,
    count(*) AS total_clients,
    CAST(sum(default_payment_next_month) AS BIGINT) AS default_count
  FROM card_accounts
  GROUP BY 1
)
SELECT
  credit_limit_category,
  total_clients,
  default_count,
  CAST((default_count * 20000 + total_clients) // (2 * total_clients) AS DOUBLE) / 100.0 AS default_rate
FROM g
ORDER BY default_rate DESC NULLS LAST, credit_limit_category ASC NULLS LAST

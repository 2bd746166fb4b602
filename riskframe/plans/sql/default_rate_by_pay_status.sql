-- Default rate per newest repayment status code, a percentage rounded half up to two places.
WITH g AS (
  SELECT
    PAY_0 AS PAY_0,
    count(*) AS total_clients,
    CAST(sum(default_payment_next_month) AS BIGINT) AS default_count
  FROM card_accounts
  GROUP BY 1
)
SELECT
  PAY_0,
  total_clients,
  default_count,
  CAST((default_count * 20000 + total_clients) // (2 * total_clients) AS DOUBLE) / 100.0 AS default_rate
FROM g
ORDER BY default_rate DESC NULLS LAST, PAY_0 ASC NULLS LAST

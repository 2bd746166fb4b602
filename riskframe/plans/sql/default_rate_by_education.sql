-- Default rate per education code, a percentage rounded half up to two places.
WITH g AS (
  SELECT
    EDUCATION AS EDUCATION,
    count(*) AS total_clients,
    CAST(sum(default_payment_next_month) AS BIGINT) AS default_count
  FROM card_accounts
  GROUP BY 1
)
SELECT
  EDUCATION,
  total_clients,
  default_count,
  CAST((default_count * 20000 + total_clients) // (2 * total_clients) AS DOUBLE) / 100.0 AS default_rate
FROM g
ORDER BY default_rate DESC NULLS LAST, EDUCATION ASC NULLS LAST

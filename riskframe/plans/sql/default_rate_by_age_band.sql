-- Default rate per ten-year age band, a percentage rounded half up to two places.
WITH g AS (
  SELECT
    CAST(floor(AGE / 10) * 10 AS INTEGER) AS age_band,
    count(*) AS total_clients,
    CAST(sum(default_payment_next_month) AS BIGINT) AS default_count
  FROM card_accounts
  GROUP BY 1
)
SELECT
  age_band,
  total_clients,
  default_count,
  CAST((default_count * 20000 + total_clients) // (2 * total_clients) AS DOUBLE) / 100.0 AS default_rate
FROM g
ORDER BY default_rate DESC NULLS LAST, age_band ASC NULLS LAST

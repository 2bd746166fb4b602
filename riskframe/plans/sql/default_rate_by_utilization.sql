-- Default rate per band of newest bill against limit; records without both, or a limit at or below 0, in a null band.
WITH g AS (
  SELECT
    CASE
      WHEN BILL_AMT1 IS NULL OR LIMIT_BAL IS NULL OR LIMIT_BAL <= 0 THEN NULL
      WHEN CAST(BILL_AMT1 AS BIGINT) <= 0 THEN 'credit_or_zero'
      WHEN CAST(BILL_AMT1 AS BIGINT) * 10 <= CAST(LIMIT_BAL AS BIGINT) * 3 THEN 'up_to_30pct'
      WHEN CAST(BILL_AMT1 AS BIGINT) * 10 <= CAST(LIMIT_BAL AS BIGINT) * 6 THEN 'up_to_60pct'
      WHEN CAST(BILL_AMT1 AS BIGINT) * 10 <= CAST(LIMIT_BAL AS BIGINT) * 9 THEN 'up_to_90pct'
      WHEN CAST(BILL_AMT1 AS BIGINT) <= CAST(LIMIT_BAL AS BIGINT) THEN 'up_to_100pct'
      ELSE 'over_limit'
    END AS utilization_band,
    count(*) AS total_clients,
    CAST(sum(default_payment_next_month) AS BIGINT) AS default_count
  FROM card_accounts
  GROUP BY 1
)
SELECT
  utilization_band,
  total_clients,
  default_count,
  CAST((default_count * 20000 + total_clients) // (2 * total_clients) AS DOUBLE) / 100.0 AS default_rate
FROM g
ORDER BY default_rate DESC NULLS LAST, utilization_band ASC NULLS LAST

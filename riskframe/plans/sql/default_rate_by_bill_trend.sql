-- Default rate by the sign of the least-squares slope of the six monthly bills.
WITH s AS (
  SELECT
    5 * BILL_AMT1::BIGINT + 3 * BILL_AMT2::BIGINT + BILL_AMT3::BIGINT
      - BILL_AMT4::BIGINT - 3 * BILL_AMT5::BIGINT - 5 * BILL_AMT6::BIGINT AS slope,
    default_payment_next_month AS label
  FROM card_accounts
), g AS (
  SELECT
    CASE WHEN slope > 0 THEN 'rising' WHEN slope < 0 THEN 'falling' WHEN slope = 0 THEN 'flat' END AS bill_trend,
    count(*) AS total_clients,
    CAST(sum(label) AS BIGINT) AS default_count
  FROM s
  GROUP BY 1
)
SELECT
  bill_trend,
  total_clients,
  default_count,
  CAST((default_count * 20000 + total_clients) // (2 * total_clients) AS DOUBLE) / 100.0 AS default_rate
FROM g

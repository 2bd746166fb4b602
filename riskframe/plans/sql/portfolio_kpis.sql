-- Records, mean limit and the default percentage of non-null labels.
SELECT
  count(*) AS total_customers,
  avg(LIMIT_BAL) AS avg_credit_limit,
  avg(default_payment_next_month) * CAST(100 AS DOUBLE) AS default_rate
FROM card_accounts

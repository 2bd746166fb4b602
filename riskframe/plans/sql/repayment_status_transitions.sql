-- Moves between consecutive months' statuses, older to newer, counted per label.
WITH moves AS (
  SELECT PAY_2 AS from_status, PAY_0 AS to_status, default_payment_next_month FROM card_accounts
UNION ALL
  SELECT PAY_3 AS from_status, PAY_2 AS to_status, default_payment_next_month FROM card_accounts
UNION ALL
  SELECT PAY_4 AS from_status, PAY_3 AS to_status, default_payment_next_month FROM card_accounts
UNION ALL
  SELECT PAY_5 AS from_status, PAY_4 AS to_status, default_payment_next_month FROM card_accounts
UNION ALL
  SELECT PAY_6 AS from_status, PAY_5 AS to_status, default_payment_next_month FROM card_accounts
)
SELECT from_status, to_status, default_payment_next_month, count(*) AS transition_count
FROM moves
WHERE from_status IS NOT NULL AND to_status IS NOT NULL
GROUP BY from_status, to_status, default_payment_next_month

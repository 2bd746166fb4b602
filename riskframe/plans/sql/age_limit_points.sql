-- Distinct (age, limit, label) points with counts; a null label is its own value.
SELECT AGE, LIMIT_BAL, default_payment_next_month, count(*) AS point_count
FROM card_accounts
WHERE AGE IS NOT NULL AND LIMIT_BAL IS NOT NULL
GROUP BY AGE, LIMIT_BAL, default_payment_next_month

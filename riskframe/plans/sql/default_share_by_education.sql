-- Mean label per non-null education code, in code order.
SELECT EDUCATION, avg(default_payment_next_month) AS default_share
FROM card_accounts
WHERE EDUCATION IS NOT NULL
GROUP BY EDUCATION
ORDER BY EDUCATION

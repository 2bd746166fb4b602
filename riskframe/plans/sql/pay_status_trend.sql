-- Mean of each status column, newest month first.
SELECT 1 AS position, 'PAY_0' AS period, avg(PAY_0) AS avg_status FROM card_accounts
UNION ALL
SELECT 2 AS position, 'PAY_2' AS period, avg(PAY_2) AS avg_status FROM card_accounts
UNION ALL
SELECT 3 AS position, 'PAY_3' AS period, avg(PAY_3) AS avg_status FROM card_accounts
UNION ALL
SELECT 4 AS position, 'PAY_4' AS period, avg(PAY_4) AS avg_status FROM card_accounts
UNION ALL
SELECT 5 AS position, 'PAY_5' AS period, avg(PAY_5) AS avg_status FROM card_accounts
UNION ALL
SELECT 6 AS position, 'PAY_6' AS period, avg(PAY_6) AS avg_status FROM card_accounts

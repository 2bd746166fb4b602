-- The strict load gives the staged table back row for row.
SELECT *
FROM card_accounts

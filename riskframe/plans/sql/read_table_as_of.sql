-- At T + 55 s only version 0 was committed: the table as it was.
SELECT *
FROM card_accounts

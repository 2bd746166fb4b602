-- Number of records.
SELECT count(*) AS row_count
FROM card_accounts

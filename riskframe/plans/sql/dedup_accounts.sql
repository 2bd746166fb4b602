-- One record per distinct row; DISTINCT treats nulls as equal.
SELECT DISTINCT *
FROM card_accounts

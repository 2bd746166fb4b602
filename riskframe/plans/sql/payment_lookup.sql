-- Newest payment of accounts numbered up to 5.
SELECT ID, PAY_AMT1
FROM card_accounts
WHERE ID <= 5

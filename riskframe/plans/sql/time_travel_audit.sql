-- Each row's newest payment before and after the 10% raise.
SELECT ID, PAY_AMT1 AS pay_amt1_before, CAST(round(PAY_AMT1 * 1.10) AS INTEGER) AS pay_amt1_after
FROM card_accounts

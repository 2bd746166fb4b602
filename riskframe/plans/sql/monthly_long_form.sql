-- Six rows per record, one per month, newest first.
SELECT ID, 1 AS month_index, PAY_0 AS pay_status, BILL_AMT1 AS bill_amount, PAY_AMT1 AS paid_amount FROM card_accounts
UNION ALL
SELECT ID, 2 AS month_index, PAY_2 AS pay_status, BILL_AMT2 AS bill_amount, PAY_AMT2 AS paid_amount FROM card_accounts
UNION ALL
SELECT ID, 3 AS month_index, PAY_3 AS pay_status, BILL_AMT3 AS bill_amount, PAY_AMT3 AS paid_amount FROM card_accounts
UNION ALL
SELECT ID, 4 AS month_index, PAY_4 AS pay_status, BILL_AMT4 AS bill_amount, PAY_AMT4 AS paid_amount FROM card_accounts
UNION ALL
SELECT ID, 5 AS month_index, PAY_5 AS pay_status, BILL_AMT5 AS bill_amount, PAY_AMT5 AS paid_amount FROM card_accounts
UNION ALL
SELECT ID, 6 AS month_index, PAY_6 AS pay_status, BILL_AMT6 AS bill_amount, PAY_AMT6 AS paid_amount FROM card_accounts

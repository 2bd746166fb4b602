-- Mean September, August and July bills, each over its own non-null values.
SELECT
  avg(BILL_AMT1) AS avg_bill_sept,
  avg(BILL_AMT2) AS avg_bill_aug,
  avg(BILL_AMT3) AS avg_bill_july
FROM card_accounts

-- Mean six-month total bill per limit band, highest first.
SELECT
  CASE WHEN LIMIT_BAL <= 50000 THEN 'Low' WHEN LIMIT_BAL <= 200000 THEN 'Medium' ELSE 'High' END AS credit_limit_category,
  avg(CAST(BILL_AMT1 AS BIGINT) + CAST(BILL_AMT2 AS BIGINT) + CAST(BILL_AMT3 AS BIGINT) + CAST(BILL_AMT4 AS BIGINT) + CAST(BILL_AMT5 AS BIGINT) + CAST(BILL_AMT6 AS BIGINT)) AS avg_total_bill
FROM card_accounts
GROUP BY 1
ORDER BY avg_total_bill DESC NULLS LAST, credit_limit_category

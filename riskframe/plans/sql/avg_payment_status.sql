-- Mean of the six status codes; null when any is null.
SELECT
  ID,
  CAST(CAST(PAY_0 AS BIGINT) + CAST(PAY_2 AS BIGINT) + CAST(PAY_3 AS BIGINT) + CAST(PAY_4 AS BIGINT) + CAST(PAY_5 AS BIGINT) + CAST(PAY_6 AS BIGINT) AS DOUBLE) / CAST(6 AS DOUBLE) AS avg_payment_status
FROM card_accounts

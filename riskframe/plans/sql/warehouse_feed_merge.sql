-- Feed typing: strip characters of code 32 or below; sign, digits and an optional
-- fraction keep their integer part; anything else or out of range is null.
WITH delivered AS (
  SELECT
    file_name,
    line_no,
    first_arrived_at,
    TRY_CAST(regexp_extract(ID, '^[\x00-\x20]*([+-]?[0-9]+)(\.[0-9]+)?[\x00-\x20]*$', 1) AS BIGINT) AS ID,
    TRY_CAST(regexp_extract(COLUMNS(* EXCLUDE (file_name, line_no, first_arrived_at, ID)), '^[\x00-\x20]*([+-]?[0-9]+)(\.[0-9]+)?[\x00-\x20]*$', 1) AS INTEGER)
  FROM account_lines
  JOIN (SELECT file_name, min(arrived_at) AS first_arrived_at FROM file_arrivals GROUP BY file_name) USING (file_name)
),
latest AS (
  SELECT * EXCLUDE (file_name, line_no, first_arrived_at)
  FROM delivered
  WHERE ID IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ID ORDER BY first_arrived_at DESC, file_name DESC, line_no DESC) = 1
),
merged AS (
  SELECT * FROM card_accounts WHERE ID NOT IN (SELECT ID FROM latest)
  UNION ALL BY NAME
  SELECT * FROM latest
)
SELECT
  * RENAME (
    LIMIT_BAL AS credit_limit,
    PAY_0 AS pay_status_sept,
    PAY_2 AS pay_status_aug,
    PAY_3 AS pay_status_july,
    default_payment_next_month AS default_next_month
  ),
  CASE WHEN LIMIT_BAL <= 50000 THEN 'Low' WHEN LIMIT_BAL <= 200000 THEN 'Medium' ELSE 'High' END AS credit_limit_category
FROM merged

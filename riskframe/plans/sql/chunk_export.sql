-- Rows in ID order, 1,000 per chunk; first and last ID and size of each chunk.
WITH positioned AS (
  SELECT ID, row_number() OVER (ORDER BY ID) - 1 AS position
  FROM card_accounts
)
SELECT
  CAST(position // 1000 AS INTEGER) AS chunk,
  min(ID) AS first_id,
  max(ID) AS last_id,
  CAST(count(*) AS INTEGER) AS row_count
FROM positioned
GROUP BY 1

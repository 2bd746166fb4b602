-- Per delivered file: first and last arrival, deliveries, and lines held.
WITH d AS (
  SELECT
    file_name,
    CAST(min(arrived_at) AS TIMESTAMP) AS first_arrived_at,
    CAST(max(arrived_at) AS TIMESTAMP) AS last_arrived_at,
    count(*) AS deliveries
  FROM file_arrivals
  GROUP BY file_name
),
l AS (
  SELECT file_name, count(*) AS line_count FROM account_lines GROUP BY file_name
)
SELECT d.file_name, first_arrived_at, last_arrived_at, deliveries, coalesce(l.line_count, 0) AS line_count
FROM d LEFT JOIN l ON d.file_name = l.file_name

-- Chunk files first delivered after a higher-numbered chunk file, in order of first arrival.
WITH first_arrival AS (
  SELECT file_name, min(arrived_at) AS first_arrived_at
  FROM file_arrivals
  WHERE regexp_full_match(file_name, 'credit_chunk_[0-9]+\.csv')
  GROUP BY file_name
),
numbered AS (
  SELECT *, TRY_CAST(regexp_extract(file_name, '^credit_chunk_([0-9]+)\.csv$', 1) AS BIGINT) AS chunk_number
  FROM first_arrival
),
ranked AS (
  SELECT
    *,
    max(chunk_number) OVER (ORDER BY first_arrived_at, chunk_number ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS max_chunk
  FROM numbered
  WHERE chunk_number IS NOT NULL
)
SELECT file_name, chunk_number, CAST(first_arrived_at AS TIMESTAMP) AS first_arrived_at, max_chunk AS max_earlier_chunk
FROM ranked
WHERE max_chunk > chunk_number

WITH labelled AS (
  SELECT * EXCLUDE (ID, default_payment_next_month), default_payment_next_month AS label
  FROM card_accounts
  WHERE default_payment_next_month IN (0, 1)
),
cells AS (
  FROM labelled UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (label))))
),
ranked AS (
  SELECT
    column_name,
    value,
    row_number() OVER (PARTITION BY column_name ORDER BY value) AS position,
    count(*) OVER (PARTITION BY column_name) AS n
  FROM cells
  WHERE value IS NOT NULL
),
cuts AS (
  SELECT DISTINCT column_name, value AS cut
  FROM ranked, range(1, 10) AS deciles(k)
  WHERE position = (k * n + 9) // 10
),
cell_values AS (
  SELECT column_name, value, count_if(label = 0) AS good, count_if(label = 1) AS bad
  FROM cells
  GROUP BY ALL
),
binned AS (
  SELECT v.column_name, v.value, v.good, v.bad, if(v.value IS NULL, 0, 1 + count(c.cut)) AS bin
  FROM cell_values v
  LEFT JOIN cuts c ON c.column_name = v.column_name AND c.cut < v.value
  GROUP BY v.column_name, v.value, v.good, v.bad
),
bins AS (
  SELECT
    column_name,
    CAST(bin AS INTEGER) AS bin,
    min(value) AS low,
    max(value) AS high,
    CAST(sum(good) AS BIGINT) AS good_count,
    CAST(sum(bad) AS BIGINT) AS bad_count
  FROM binned
  GROUP BY ALL
),
shares AS (
  SELECT
    *,
    (good_count + 0.5::DOUBLE) / nullif(sum(good_count) OVER (PARTITION BY column_name), 0) AS g,
    (bad_count + 0.5::DOUBLE) / nullif(sum(bad_count) OVER (PARTITION BY column_name), 0) AS b
  FROM bins
)
SELECT
  * EXCLUDE (g, b),
  ln(g / b) AS woe,
  sum((g - b) * ln(g / b)) OVER (PARTITION BY column_name) AS information_value
FROM shares

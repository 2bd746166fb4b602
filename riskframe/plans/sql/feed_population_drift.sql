-- Feed typing: strip characters of code 32 or below; sign, digits and an optional
-- fraction keep their integer part; anything else or out of range is null.
WITH base AS (
  FROM (SELECT * EXCLUDE (ID) FROM card_accounts)
  UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
),
feed AS (
  FROM (
    SELECT TRY_CAST(regexp_extract(COLUMNS(* EXCLUDE (file_name, line_no, ID)), '^[\x00-\x20]*([+-]?[0-9]+)(\.[0-9]+)?[\x00-\x20]*$', 1) AS INTEGER)
    FROM account_lines
  )
  UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
),
ranked AS (
  SELECT
    column_name,
    value,
    row_number() OVER (PARTITION BY column_name ORDER BY value) AS position,
    count(*) OVER (PARTITION BY column_name) AS n
  FROM base
  WHERE value IS NOT NULL
),
cuts AS (
  SELECT DISTINCT column_name, value AS cut
  FROM ranked, range(1, 10) AS deciles(k)
  WHERE position = (k * n + 9) // 10
),
cell_values AS (
  SELECT column_name, value, count_if(NOT is_new) AS base_rows, count_if(is_new) AS new_rows
  FROM (SELECT column_name, value, false AS is_new FROM base UNION ALL SELECT column_name, value, true FROM feed)
  GROUP BY ALL
),
binned AS (
  SELECT v.column_name, v.value, v.base_rows, v.new_rows, if(v.value IS NULL, -1, count(c.cut)) AS bin
  FROM cell_values v
  LEFT JOIN cuts c ON c.column_name = v.column_name AND c.cut < v.value
  GROUP BY v.column_name, v.value, v.base_rows, v.new_rows
),
shares AS (
  SELECT
    column_name,
    (sum(base_rows) + 0.5::DOUBLE) / (SELECT count(*) FROM card_accounts) AS p,
    (sum(new_rows) + 0.5::DOUBLE) / (SELECT count(*) FROM account_lines) AS q
  FROM binned
  GROUP BY column_name, bin
)
SELECT column_name, sum((q - p) * ln(q / p)) AS psi
FROM shares
GROUP BY column_name

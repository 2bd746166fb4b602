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
records AS (
  SELECT *, row(*COLUMNS(* EXCLUDE (file_name, line_no, first_arrived_at, ID))) AS record
  FROM delivered
  WHERE ID IS NOT NULL
),
changes AS (
  SELECT *
  FROM records
  WINDOW in_order AS (PARTITION BY ID ORDER BY first_arrived_at, file_name, line_no)
  QUALIFY row_number() OVER in_order = 1 OR record IS DISTINCT FROM lag(record) OVER in_order
)
SELECT
  ID,
  CAST(row_number() OVER in_order AS INTEGER) AS version,
  COLUMNS(* EXCLUDE (file_name, line_no, first_arrived_at, ID, record)),
  first_arrived_at AS valid_from,
  lead(first_arrived_at) OVER in_order AS valid_to
FROM changes
WINDOW in_order AS (PARTITION BY ID ORDER BY first_arrived_at, file_name, line_no)

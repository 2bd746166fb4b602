-- Feed typing: strip characters of code 32 or below; sign, digits and an optional
-- fraction keep their integer part; anything else or out of range is null.
WITH lines AS (
  SELECT
    file_name,
    line_no,
    arrived_at,
    TRY_CAST(regexp_extract(ID, '^[\x00-\x20]*([+-]?[0-9]+)(\.[0-9]+)?[\x00-\x20]*$', 1) AS BIGINT) AS ID,
    TRY_CAST(regexp_extract(COLUMNS(['PAY_AMT1', 'LIMIT_BAL', 'BILL_AMT1', 'PAY_0']), '^[\x00-\x20]*([+-]?[0-9]+)(\.[0-9]+)?[\x00-\x20]*$', 1) AS INTEGER)
  FROM account_lines
  JOIN (SELECT file_name, min(arrived_at) AS arrived_at FROM file_arrivals GROUP BY file_name) USING (file_name)
),
records AS (
  SELECT ID, arrived_at, max((file_name, line_no, LIMIT_BAL, BILL_AMT1, PAY_0)) AS record
  FROM lines
  WHERE ID IS NOT NULL
  GROUP BY ID, arrived_at
)
SELECT
  l.file_name,
  l.line_no,
  l.ID,
  l.PAY_AMT1,
  l.arrived_at,
  record[1] AS record_file,
  record[2] AS record_line,
  record[3] AS record_limit,
  record[4] AS record_bill,
  record[5] AS record_status
FROM lines l
ASOF LEFT JOIN records r ON l.ID = r.ID AND l.arrived_at > r.arrived_at
WHERE l.ID IS NOT NULL AND l.PAY_AMT1 > 50000

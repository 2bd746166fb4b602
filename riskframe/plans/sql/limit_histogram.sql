-- 50 equal-width bins over [min, max] of the non-null limits; empty bins omitted.
WITH e AS (
  SELECT min(LIMIT_BAL) AS lo, max(LIMIT_BAL) AS hi FROM card_accounts
),
b AS (
  SELECT
    CASE WHEN e.hi = e.lo THEN 1
         ELSE least(((CAST(LIMIT_BAL AS BIGINT) - e.lo) * 50) // (e.hi - e.lo) + 1, 50) END AS bin,
    e.lo,
    e.hi
  FROM card_accounts, e
  WHERE LIMIT_BAL IS NOT NULL
)
SELECT
  CAST(bin AS INTEGER) AS bin,
  CAST(lo AS DOUBLE) + CAST((bin - 1) * (hi - lo) AS DOUBLE) / 50.0 AS bin_low,
  CAST(lo AS DOUBLE) + CAST(bin * (hi - lo) AS DOUBLE) / 50.0 AS bin_high,
  count(*) AS account_count
FROM b
GROUP BY bin, lo, hi

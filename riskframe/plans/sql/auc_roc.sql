-- Fixed score z = -1.05 + 0.06 * EDUCATION + 1.00 * PAY_0 over labelled records with all
-- 23 features; prediction 1 when z > 0.
WITH scored AS (
  SELECT
    default_payment_next_month AS label,
    CAST(-1.05 AS DOUBLE) + CAST(0.06 AS DOUBLE) * EDUCATION + CAST(1.0 AS DOUBLE) * PAY_0 AS z
  FROM card_accounts
  WHERE default_payment_next_month IS NOT NULL
    AND LIMIT_BAL IS NOT NULL
    AND SEX IS NOT NULL
    AND EDUCATION IS NOT NULL
    AND MARRIAGE IS NOT NULL
    AND AGE IS NOT NULL
    AND PAY_0 IS NOT NULL
    AND PAY_2 IS NOT NULL
    AND PAY_3 IS NOT NULL
    AND PAY_4 IS NOT NULL
    AND PAY_5 IS NOT NULL
    AND PAY_6 IS NOT NULL
    AND BILL_AMT1 IS NOT NULL
    AND BILL_AMT2 IS NOT NULL
    AND BILL_AMT3 IS NOT NULL
    AND BILL_AMT4 IS NOT NULL
    AND BILL_AMT5 IS NOT NULL
    AND BILL_AMT6 IS NOT NULL
    AND PAY_AMT1 IS NOT NULL
    AND PAY_AMT2 IS NOT NULL
    AND PAY_AMT3 IS NOT NULL
    AND PAY_AMT4 IS NOT NULL
    AND PAY_AMT5 IS NOT NULL
    AND PAY_AMT6 IS NOT NULL
),
confusion AS (
  SELECT
    CAST(count(*) FILTER (WHERE label = 0 AND z <= 0) AS DOUBLE) AS tn,
    CAST(count(*) FILTER (WHERE label = 0 AND z > 0) AS DOUBLE) AS fp,
    CAST(count(*) FILTER (WHERE label = 1 AND z <= 0) AS DOUBLE) AS fn,
    CAST(count(*) FILTER (WHERE label = 1 AND z > 0) AS DOUBLE) AS tp,
    CAST(count(*) FILTER (WHERE label NOT IN (0, 1)) AS DOUBLE) AS other
  FROM scored
),
rates AS (
  SELECT
    tn, fp, fn, tp, other,
    tn + fp + fn + tp + other AS n,
    CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0.0 END AS p0,
    CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS p1,
    CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0.0 END AS r0,
    CASE WHEN fn + tp > 0 THEN tp / (fn + tp) ELSE 0.0 END AS r1
  FROM confusion
),
weights AS (
  SELECT
    *,
    (tn + fp) / n AS w0,
    (fn + tp) / n AS w1,
    CASE WHEN p0 + r0 > 0 THEN 2.0 * p0 * r0 / (p0 + r0) ELSE 0.0 END AS f0,
    CASE WHEN p1 + r1 > 0 THEN 2.0 * p1 * r1 / (p1 + r1) ELSE 0.0 END AS f1
  FROM rates
),
per_score AS (
  SELECT z, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM scored
  GROUP BY z
),
cumulative AS (
  SELECT pos, neg, sum(neg) OVER (ORDER BY z ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_neg
  FROM per_score
)
SELECT
  CASE WHEN sum(pos) > 0 AND sum(neg) > 0
       THEN CAST(sum(pos * (2 * (cum_neg - neg) + neg)) AS DOUBLE)
            / (2.0 * CAST(sum(pos) AS DOUBLE) * CAST(sum(neg) AS DOUBLE))
  END AS auc
FROM cumulative

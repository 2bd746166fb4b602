-- The longest pause between consecutive deliveries of each feeder host.
WITH d AS (
  SELECT feeder_host, arrived_at, lag(arrived_at) OVER (PARTITION BY feeder_host ORDER BY arrived_at) AS before
  FROM file_arrivals
), g AS (
  SELECT
    feeder_host,
    max(epoch_us(arrived_at) - epoch_us(before)) AS longest
  FROM d
  GROUP BY feeder_host
)
SELECT
  g.feeder_host,
  any_value(longest) / 1000000.0 AS longest_gap_s,
  min(before) AS gap_start,
  min(arrived_at) AS gap_end
FROM g
LEFT JOIN d ON d.feeder_host IS NOT DISTINCT FROM g.feeder_host AND epoch_us(arrived_at) - epoch_us(before) = longest
GROUP BY g.feeder_host

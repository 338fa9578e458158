-- Days whose approved volume at a site is more than three standard deviations off its last 28 days.
WITH cur AS (
  SELECT * FROM card_purchases
  QUALIFY row_number() OVER (PARTITION BY purchase_id ORDER BY updated_at DESC) = 1
), d AS (
  SELECT site, CAST(purchased_at AS DATE) AS day, sum(amount_usd) AS usd FROM cur
  WHERE op_type = 'purchase' AND status = 'approved' AND site IS NOT NULL
    AND CAST(purchased_at AS DATE) BETWEEN DATE '$start' - INTERVAL 28 DAY AND DATE '$end'
  GROUP BY 1, 2
), sites AS (
  SELECT DISTINCT site FROM d WHERE day >= DATE '$start'
), days AS (
  SELECT CAST(unnest(generate_series(DATE '$start' - INTERVAL 28 DAY, DATE '$end', INTERVAL 1 DAY)) AS DATE) AS day
), g AS (
  SELECT sites.site, days.day, CAST(coalesce(d.usd, 0) AS DOUBLE) AS v
  FROM sites CROSS JOIN days LEFT JOIN d ON d.site = sites.site AND d.day = days.day
), w AS (
  SELECT *, avg(v) OVER win AS m, stddev_pop(v) OVER win AS s FROM g
  WINDOW win AS (PARTITION BY site ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT day, site, v AS volume_usd, m AS baseline_mean, s AS baseline_std, (v - m) / s AS z
FROM w WHERE day >= DATE '$start' AND s > 0 AND abs(v - m) > 3 * s

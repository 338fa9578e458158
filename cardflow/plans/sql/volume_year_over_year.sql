-- Approved volume per site and period month against the same month a year earlier.
WITH cur AS (
  SELECT * FROM card_purchases
  QUALIFY row_number() OVER (PARTITION BY purchase_id ORDER BY updated_at DESC) = 1
), ok AS (
  SELECT site, CAST(date_trunc('month', purchased_at) AS DATE) AS m, amount_usd FROM cur
  WHERE op_type = 'purchase' AND status = 'approved' AND site IS NOT NULL
    AND purchased_at IS NOT NULL
), sites AS (
  SELECT DISTINCT site FROM ok WHERE m BETWEEN DATE '$start' AND DATE '$end'
), months AS (
  SELECT CAST(unnest(generate_series(DATE '$start', DATE '$end', INTERVAL 1 MONTH)) AS DATE) AS m
), v AS (
  SELECT site, m, sum(amount_usd) AS usd FROM ok GROUP BY 1, 2
), g AS (
  SELECT strftime(months.m, '%Y-%m') AS month, sites.site,
    CAST(coalesce(cur.usd, 0) AS DECIMAL(28,2)) AS volume_usd,
    CAST(coalesce(old.usd, 0) AS DECIMAL(28,2)) AS prior_year_usd
  FROM sites CROSS JOIN months
  LEFT JOIN v cur ON cur.site = sites.site AND cur.m = months.m
  LEFT JOIN v old ON old.site = sites.site AND old.m = months.m - INTERVAL 12 MONTH
), c AS (
  SELECT *, CAST((volume_usd - prior_year_usd) * 100 AS HUGEINT) AS nc,
            CAST(prior_year_usd * 100 AS HUGEINT) AS dc FROM g
)
SELECT month, site, volume_usd, prior_year_usd,
  CASE WHEN dc <> 0 THEN CAST(sign(nc) * sign(dc) * ((2 * abs(nc) * 10000 + abs(dc))
       // (2 * abs(dc))) AS DOUBLE) / 100 END AS yoy_pct
FROM c

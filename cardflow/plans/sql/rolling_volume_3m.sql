-- Monthly approved volume per site with the total of that month and the two before it.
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
)
SELECT strftime(months.m, '%Y-%m') AS month, sites.site,
  CAST(coalesce((SELECT usd FROM v WHERE v.site = sites.site AND v.m = months.m), 0)
       AS DECIMAL(28,2)) AS volume_usd,
  CAST(coalesce((SELECT sum(usd) FROM v WHERE v.site = sites.site AND v.m <= months.m
        AND v.m >= months.m - INTERVAL 2 MONTH), 0) AS DECIMAL(28,2)) AS rolling_3m_usd
FROM sites CROSS JOIN months

-- Monthly issuances per site with the previous month's count and the growth between them.
WITH a AS (
  SELECT site, CAST(date_trunc('month', created_at) AS DATE) AS m FROM card_accounts
  WHERE site IS NOT NULL AND created_at IS NOT NULL
), sites AS (
  SELECT DISTINCT site FROM a WHERE m BETWEEN DATE '$start' AND DATE '$end'
), months AS (
  SELECT CAST(unnest(generate_series(DATE '$start', DATE '$end', INTERVAL 1 MONTH)) AS DATE) AS m
), c AS (
  SELECT site, m, count(*) AS n FROM a GROUP BY 1, 2
), g AS (
  SELECT strftime(months.m, '%Y-%m') AS month, sites.site,
    CAST(coalesce(cur.n, 0) AS BIGINT) AS issuances, CAST(coalesce(prev.n, 0) AS BIGINT) AS prev_issuances
  FROM sites CROSS JOIN months
  LEFT JOIN c cur ON cur.site = sites.site AND cur.m = months.m
  LEFT JOIN c prev ON prev.site = sites.site AND prev.m = months.m - INTERVAL 1 MONTH
)
SELECT month, site, issuances, prev_issuances,
  CASE WHEN prev_issuances <> 0 THEN CAST(sign(issuances - prev_issuances) *
    ((2 * abs(CAST(issuances - prev_issuances AS HUGEINT)) * 10000 + prev_issuances)
     // (2 * prev_issuances)) AS DOUBLE) / 100 END AS growth_pct
FROM g

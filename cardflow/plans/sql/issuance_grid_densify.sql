-- Issuances per calendar month of the period and site on a complete grid.
WITH a AS (
  SELECT site, CAST(date_trunc('month', created_at) AS DATE) AS m FROM card_accounts
  WHERE site IS NOT NULL AND CAST(created_at AS DATE) BETWEEN DATE '$start' AND DATE '$end'
), sites AS (
  SELECT DISTINCT site FROM a
), months AS (
  SELECT CAST(unnest(generate_series(DATE '$start', DATE '$end', INTERVAL 1 MONTH)) AS DATE) AS m
)
SELECT strftime(months.m, '%Y-%m') AS month, sites.site,
  CAST((SELECT count(*) FROM a WHERE a.site = sites.site AND a.m = months.m) AS BIGINT) AS issuances
FROM sites CROSS JOIN months

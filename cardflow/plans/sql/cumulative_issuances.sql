-- Running total of issuances per site and product over the months of the period.
WITH a AS (
  SELECT site, product_id, CAST(date_trunc('month', created_at) AS DATE) AS m FROM card_accounts
  WHERE CAST(created_at AS DATE) BETWEEN DATE '$start' AND DATE '$end'
), grp AS (
  SELECT DISTINCT site, product_id FROM a
), months AS (
  SELECT CAST(unnest(generate_series(DATE '$start', DATE '$end', INTERVAL 1 MONTH)) AS DATE) AS m
), c AS (
  SELECT site, product_id, m, count(*) AS n FROM a GROUP BY 1, 2, 3
), g AS (
  SELECT grp.site, grp.product_id, months.m, coalesce(c.n, 0) AS n
  FROM grp CROSS JOIN months
  LEFT JOIN c ON c.site IS NOT DISTINCT FROM grp.site
    AND c.product_id IS NOT DISTINCT FROM grp.product_id AND c.m = months.m
)
SELECT strftime(m, '%Y-%m') AS month, site, product_id, CAST(n AS BIGINT) AS issuances,
  CAST(sum(n) OVER (PARTITION BY site, product_id ORDER BY m
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative
FROM g

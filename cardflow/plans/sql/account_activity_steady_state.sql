-- Stationary share of monthly activity states per site from month-to-month transitions.
WITH cur AS (
  SELECT * FROM card_purchases
  QUALIFY row_number() OVER (PARTITION BY purchase_id ORDER BY updated_at DESC) = 1
), ops AS (
  SELECT account_id, year(purchased_at) * 12 + month(purchased_at) - 1 AS m, count(*) AS n
  FROM cur WHERE op_type = 'purchase' AND status = 'approved' AND account_id IS NOT NULL
    AND CAST(purchased_at AS DATE) BETWEEN DATE '$start' AND DATE '$end'
  GROUP BY 1, 2
), acc AS (
  SELECT account_id, first(site ORDER BY created_at, site NULLS FIRST) AS site,
         min(created_at) AS first_at
  FROM card_accounts WHERE account_id IS NOT NULL AND created_at IS NOT NULL GROUP BY 1
), bounds AS (
  SELECT year(DATE '$start') * 12 + month(DATE '$start') - 1 AS lo,
         year(DATE '$end') * 12 + month(DATE '$end') - 1 AS hi
), months AS (
  SELECT a.account_id, a.site,
    unnest(generate_series(greatest(year(a.first_at) * 12 + month(a.first_at) - 1, b.lo), b.hi)) AS m
  FROM acc a, bounds b
  WHERE a.site IS NOT NULL AND year(a.first_at) * 12 + month(a.first_at) - 1 <= b.hi - 1
), st AS (
  SELECT months.account_id, months.site, months.m,
    CASE WHEN coalesce(ops.n, 0) = 0 THEN 0 WHEN ops.n <= 4 THEN 1 ELSE 2 END AS s
  FROM months LEFT JOIN ops ON ops.account_id = months.account_id AND ops.m = months.m
), tr AS (
  SELECT x.site, x.s AS a, y.s AS b, count(*) AS c
  FROM st x JOIN st y ON y.account_id = x.account_id AND y.m = x.m + 1
  GROUP BY 1, 2, 3
), tot AS (
  SELECT site, a, sum(c) AS t FROM tr GROUP BY 1, 2
), sites AS (
  SELECT DISTINCT site FROM tr
), grid AS (
  SELECT sites.site, a.a, b.b FROM sites, (SELECT unnest([0, 1, 2]) AS a) a,
    (SELECT unnest([0, 1, 2]) AS b) b
), p AS (
  SELECT g.site, g.a, g.b, CAST(coalesce(tr.c, 0) AS DOUBLE) / tot.t AS p
  FROM grid g LEFT JOIN tot ON tot.site = g.site AND tot.a = g.a
  LEFT JOIN tr ON tr.site = g.site AND tr.a = g.a AND tr.b = g.b
), m AS (
  SELECT site,
    max(p) FILTER (WHERE a = 0 AND b = 0) AS p00, max(p) FILTER (WHERE a = 0 AND b = 1) AS p01,
    max(p) FILTER (WHERE a = 0 AND b = 2) AS p02, max(p) FILTER (WHERE a = 1 AND b = 0) AS p10,
    max(p) FILTER (WHERE a = 1 AND b = 1) AS p11, max(p) FILTER (WHERE a = 1 AND b = 2) AS p12,
    max(p) FILTER (WHERE a = 2 AND b = 0) AS p20, max(p) FILTER (WHERE a = 2 AND b = 1) AS p21,
    max(p) FILTER (WHERE a = 2 AND b = 2) AS p22
  FROM p GROUP BY 1
), c AS (
  SELECT site,
    (1 - p11) * (1 - p22) - p12 * p21 AS c0,
    (1 - p00) * (1 - p22) - p02 * p20 AS c1,
    (1 - p00) * (1 - p11) - p01 * p10 AS c2
  FROM m
)
SELECT site, state, share FROM (
  SELECT site, 'inactive' AS state, c0 / (c0 + c1 + c2) AS share, c0 + c1 + c2 AS t FROM c
  UNION ALL SELECT site, 'light', c1 / (c0 + c1 + c2), c0 + c1 + c2 FROM c
  UNION ALL SELECT site, 'heavy', c2 / (c0 + c1 + c2), c0 + c1 + c2 FROM c
) WHERE t IS NOT NULL AND t > 1e-12

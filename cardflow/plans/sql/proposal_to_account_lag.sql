-- Days from a pair's first proposal to each of its accounts, per account month and site.
WITH acc AS (
  SELECT account_id, arg_min(customer_id, created_at) AS customer_id, arg_min(site, created_at) AS site,
         CAST(min(created_at) AS DATE) AS d
  FROM card_accounts
  WHERE account_id IS NOT NULL AND customer_id IS NOT NULL AND site IS NOT NULL
    AND created_at IS NOT NULL
  GROUP BY 1
), fs AS (
  SELECT customer_id, site, CAST(min(created_at) AS DATE) AS p FROM card_proposals
  WHERE created_at >= TIMESTAMP '$floor' AND customer_id IS NOT NULL AND site IS NOT NULL
  GROUP BY 1, 2
), l AS (
  SELECT strftime(a.d, '%Y-%m') AS month, a.site, datediff('day', fs.p, a.d) AS lag
  FROM acc a JOIN fs ON fs.customer_id = a.customer_id AND fs.site = a.site
  WHERE a.d BETWEEN DATE '$start' AND DATE '$end' AND fs.p <= a.d
), r AS (
  SELECT *, row_number() OVER (PARTITION BY month, site ORDER BY lag) AS rn,
         count(*) OVER (PARTITION BY month, site) AS n FROM l
)
SELECT month, site, CAST(max(n) AS BIGINT) AS accounts,
  CAST(min(lag) FILTER (WHERE rn >= (n + 1) // 2) AS INTEGER) AS median_lag_days,
  CAST(min(lag) FILTER (WHERE rn >= (9 * n + 9) // 10) AS INTEGER) AS p90_lag_days
FROM r GROUP BY 1, 2

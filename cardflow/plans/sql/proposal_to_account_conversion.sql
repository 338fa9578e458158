-- Share of first-time pairs of the period with an account at the site within 30 days.
WITH fs AS (
  SELECT customer_id, site, min(created_at) AS first_at FROM card_proposals
  WHERE created_at >= TIMESTAMP '$floor' AND customer_id IS NOT NULL AND site IS NOT NULL
  GROUP BY 1, 2
), cohort AS (
  SELECT customer_id, site, CAST(first_at AS DATE) AS d, strftime(first_at, '%Y-%m') AS month
  FROM fs WHERE CAST(date_trunc('month', first_at) AS DATE) BETWEEN DATE '$start' AND DATE '$end'
), conv AS (
  SELECT c.*, EXISTS (
    SELECT 1 FROM card_accounts a WHERE a.customer_id = c.customer_id AND a.site = c.site
      AND CAST(a.created_at AS DATE) BETWEEN c.d AND c.d + INTERVAL 30 DAY) AS converted
  FROM cohort c
), g AS (
  SELECT month, site, count(*) AS n, count(*) FILTER (WHERE converted) AS k FROM conv GROUP BY 1, 2
)
SELECT month, site, CAST(n AS BIGINT) AS new_customers, CAST(k AS BIGINT) AS converted,
  CAST((2 * CAST(k AS HUGEINT) * 10000 + n) // (2 * n) AS DOUBLE) / 100 AS conversion_pct
FROM g

-- Share of each issue-month cohort with an approved purchase k calendar months later.
WITH cur AS (
  SELECT * FROM card_purchases
  QUALIFY row_number() OVER (PARTITION BY purchase_id ORDER BY updated_at DESC) = 1
), acc AS (
  SELECT account_id, CAST(date_trunc('month', min(created_at)) AS DATE) AS cm FROM card_accounts
  WHERE account_id IS NOT NULL AND created_at IS NOT NULL GROUP BY 1
), cohort AS (
  SELECT * FROM acc WHERE cm BETWEEN DATE '$start' AND DATE '$end'
), act AS (
  SELECT DISTINCT account_id, CAST(date_trunc('month', purchased_at) AS DATE) AS m FROM cur
  WHERE op_type = 'purchase' AND status = 'approved' AND purchased_at IS NOT NULL
), sizes AS (
  SELECT cm, count(*) AS n FROM cohort GROUP BY 1
), grid AS (
  SELECT cm, n, unnest(generate_series(0, datediff('month', cm, DATE '$end'))) AS k FROM sizes
), hits AS (
  SELECT c.cm, datediff('month', c.cm, a.m) AS k, count(*) AS active
  FROM cohort c JOIN act a ON a.account_id = c.account_id
  WHERE a.m >= c.cm AND a.m <= DATE '$end' GROUP BY 1, 2
)
SELECT strftime(g.cm, '%Y-%m') AS cohort_month, CAST(g.k AS INTEGER) AS months_since,
  CAST(g.n AS BIGINT) AS cohort_accounts, CAST(coalesce(h.active, 0) AS BIGINT) AS active_accounts,
  CAST((2 * CAST(coalesce(h.active, 0) AS HUGEINT) * 10000 + g.n) // (2 * g.n) AS DOUBLE) / 100
    AS retention_pct
FROM grid g LEFT JOIN hits h ON h.cm = g.cm AND h.k = g.k

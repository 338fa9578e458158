-- Approved share of decided purchase attempts per month, site and card type.
WITH cur AS (
  SELECT * FROM card_purchases
  QUALIFY row_number() OVER (PARTITION BY purchase_id ORDER BY updated_at DESC) = 1
), g AS (
  SELECT strftime(purchased_at, '%Y-%m') AS month, site, card_type, count(*) AS n,
         count(*) FILTER (WHERE status = 'approved') AS k
  FROM cur WHERE op_type = 'purchase' AND status IN ('approved', 'rejected')
    AND CAST(purchased_at AS DATE) BETWEEN DATE '$start' AND DATE '$end'
  GROUP BY 1, 2, 3
)
SELECT month, site, card_type, CAST(n AS BIGINT) AS attempts, CAST(k AS BIGINT) AS approved,
  CAST((2 * CAST(k AS HUGEINT) * 10000 + n) // (2 * n) AS DOUBLE) / 100 AS approval_pct
FROM g

-- Approved refund volume as a percentage of approved purchase volume per month and site.
WITH cur AS (
  SELECT * FROM card_purchases
  QUALIFY row_number() OVER (PARTITION BY purchase_id ORDER BY updated_at DESC) = 1
), g AS (
  SELECT strftime(purchased_at, '%Y-%m') AS month, site,
    CAST(coalesce(sum(amount_usd) FILTER (WHERE op_type = 'purchase'), 0) AS DECIMAL(28,2)) AS p,
    CAST(coalesce(sum(amount_usd) FILTER (WHERE op_type = 'refund'), 0) AS DECIMAL(28,2)) AS r
  FROM cur WHERE status = 'approved'
    AND CAST(purchased_at AS DATE) BETWEEN DATE '$start' AND DATE '$end'
  GROUP BY 1, 2
), c AS (
  SELECT *, CAST(r * 100 AS HUGEINT) AS rc, CAST(p * 100 AS HUGEINT) AS pc FROM g
)
SELECT month, site, p AS purchase_usd, r AS refund_usd,
  CASE WHEN pc <> 0 THEN CAST(sign(rc) * sign(pc) * ((2 * abs(rc) * 10000 + abs(pc))
       // (2 * abs(pc))) AS DOUBLE) / 100 END AS refund_pct
FROM c

-- Approved volume per merchant category and its share of the month's volume at the site.
WITH cur AS (
  SELECT * FROM card_purchases
  QUALIFY row_number() OVER (PARTITION BY purchase_id ORDER BY updated_at DESC) = 1
), g AS (
  SELECT strftime(purchased_at, '%Y-%m') AS month, site, mcc,
    CAST(coalesce(sum(amount_usd), 0) AS DECIMAL(28,2)) AS volume_usd,
    CAST(count(*) AS BIGINT) AS transactions
  FROM cur WHERE op_type = 'purchase' AND status = 'approved'
    AND CAST(purchased_at AS DATE) BETWEEN DATE '$start' AND DATE '$end'
  GROUP BY 1, 2, 3
), c AS (
  SELECT *, CAST(volume_usd * 100 AS HUGEINT) AS nc,
    CAST(sum(volume_usd) OVER (PARTITION BY month, site) * 100 AS HUGEINT) AS dc FROM g
)
SELECT month, site, mcc, volume_usd, transactions,
  CASE WHEN dc <> 0 THEN CAST(sign(nc) * sign(dc) * ((2 * abs(nc) * 10000 + abs(dc))
       // (2 * abs(dc))) AS DOUBLE) / 100 END AS share_pct
FROM c

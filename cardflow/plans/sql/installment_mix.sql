-- Approved purchases by number of instalments with their share of the month's count.
WITH cur AS (
  SELECT * FROM card_purchases
  QUALIFY row_number() OVER (PARTITION BY purchase_id ORDER BY updated_at DESC) = 1
), g AS (
  SELECT strftime(purchased_at, '%Y-%m') AS month, site, installments,
    CAST(count(*) AS BIGINT) AS transactions,
    CAST(coalesce(sum(amount_usd), 0) AS DECIMAL(28,2)) AS volume_usd
  FROM cur WHERE op_type = 'purchase' AND status = 'approved'
    AND CAST(purchased_at AS DATE) BETWEEN DATE '$start' AND DATE '$end'
  GROUP BY 1, 2, 3
), c AS (
  SELECT *, CAST(sum(transactions) OVER (PARTITION BY month, site) AS HUGEINT) AS total FROM g
)
SELECT month, site, installments, transactions, volume_usd,
  CAST((2 * CAST(transactions AS HUGEINT) * 10000 + total) // (2 * total) AS DOUBLE) / 100
    AS share_pct
FROM c

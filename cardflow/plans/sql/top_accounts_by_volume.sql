-- The ten accounts with the largest approved volume per month and site, ties kept.
WITH cur AS (
  SELECT * FROM card_purchases
  QUALIFY row_number() OVER (PARTITION BY purchase_id ORDER BY updated_at DESC) = 1
), g AS (
  SELECT strftime(purchased_at, '%Y-%m') AS month, site, account_id,
    CAST(coalesce(sum(amount_usd), 0) AS DECIMAL(28,2)) AS volume_usd,
    CAST(count(*) AS BIGINT) AS transactions
  FROM cur WHERE op_type = 'purchase' AND status = 'approved' AND account_id IS NOT NULL
    AND CAST(purchased_at AS DATE) BETWEEN DATE '$start' AND DATE '$end'
  GROUP BY 1, 2, 3
), r AS (
  SELECT *, CAST(rank() OVER (PARTITION BY month, site ORDER BY volume_usd DESC) AS INTEGER) AS rank
  FROM g
)
SELECT * FROM r WHERE rank <= 10

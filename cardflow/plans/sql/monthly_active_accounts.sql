-- Distinct accounts with an approved purchase, operations and volume per month and site.
WITH cur AS (
  SELECT * FROM card_purchases
  QUALIFY row_number() OVER (PARTITION BY purchase_id ORDER BY updated_at DESC) = 1
)
SELECT strftime(purchased_at, '%Y-%m') AS month, site,
  CAST(count(DISTINCT account_id) AS BIGINT) AS active_accounts,
  CAST(count(*) AS BIGINT) AS transactions,
  CAST(coalesce(sum(amount_usd), 0) AS DECIMAL(28,2)) AS volume_usd
FROM cur WHERE op_type = 'purchase' AND status = 'approved' AND account_id IS NOT NULL
  AND CAST(purchased_at AS DATE) BETWEEN DATE '$start' AND DATE '$end'
GROUP BY 1, 2

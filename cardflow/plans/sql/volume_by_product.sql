-- Approved volume per month, operation site and the account's product.
WITH cur AS (
  SELECT * FROM card_purchases
  QUALIFY row_number() OVER (PARTITION BY purchase_id ORDER BY updated_at DESC) = 1
), ok AS (
  SELECT * FROM cur WHERE op_type = 'purchase' AND status = 'approved'
    AND CAST(purchased_at AS DATE) BETWEEN DATE '$start' AND DATE '$end'
), acc AS (
  SELECT * FROM card_accounts
  QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY loaded_at DESC,
    created_at ASC NULLS LAST, status ASC NULLS LAST, site ASC NULLS LAST,
    product_id ASC NULLS LAST, customer_id ASC NULLS LAST) = 1
), g AS (
  SELECT strftime(ok.purchased_at, '%Y-%m') AS month, ok.site, acc.product_id,
         CAST(round(sum(ok.amount_usd), 2) AS DOUBLE) AS volume_usd,
         CAST(count(*) AS BIGINT) AS transactions
  FROM ok LEFT JOIN acc ON ok.account_id = acc.account_id
  GROUP BY 1, 2, 3
)
SELECT g.month, g.site, g.product_id,
  CASE WHEN g.product_id IS NOT NULL
       THEN coalesce(pr.product_name, CAST(g.product_id AS VARCHAR)) END AS product_name,
  g.volume_usd, g.transactions
FROM g LEFT JOIN card_products pr ON g.product_id = pr.product_id

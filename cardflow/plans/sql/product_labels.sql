-- Every product id on proposals or accounts with its display name and whether it is known.
WITH ids AS (
  SELECT product_id FROM card_proposals UNION SELECT product_id FROM card_accounts
)
SELECT ids.product_id,
  CASE WHEN ids.product_id IS NOT NULL
       THEN coalesce(p.product_name, CAST(ids.product_id AS VARCHAR)) END AS product_name,
  CASE WHEN ids.product_id IS NOT NULL THEN p.product_id IS NOT NULL END AS known
FROM ids LEFT JOIN card_products p ON p.product_id = ids.product_id

-- One row per account: latest load, ties broken by the remaining columns.
SELECT * FROM card_accounts
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY loaded_at DESC,
  created_at ASC NULLS LAST, status ASC NULLS LAST, site ASC NULLS LAST,
  product_id ASC NULLS LAST, customer_id ASC NULLS LAST) = 1

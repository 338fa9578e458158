-- Current operations whose account id has no account row.
WITH cur AS (
  SELECT * FROM card_purchases
  QUALIFY row_number() OVER (PARTITION BY purchase_id ORDER BY updated_at DESC) = 1
)
SELECT purchase_id, account_id, site, status, amount_usd, purchased_at FROM cur
WHERE account_id IS NOT NULL
  AND account_id NOT IN (SELECT account_id FROM card_accounts WHERE account_id IS NOT NULL)

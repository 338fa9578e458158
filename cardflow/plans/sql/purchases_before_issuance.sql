-- Current operations dated before their account's first issue date.
WITH cur AS (
  SELECT * FROM card_purchases
  QUALIFY row_number() OVER (PARTITION BY purchase_id ORDER BY updated_at DESC) = 1
), iss AS (
  SELECT account_id, CAST(min(created_at) AS DATE) AS issued_on FROM card_accounts
  WHERE created_at IS NOT NULL AND account_id IS NOT NULL GROUP BY 1
)
SELECT c.purchase_id, c.account_id, c.status, c.purchased_at, i.issued_on,
  CAST(datediff('day', CAST(c.purchased_at AS DATE), i.issued_on) AS INTEGER) AS days_before
FROM cur c JOIN iss i ON c.account_id = i.account_id
WHERE c.purchased_at IS NOT NULL AND CAST(c.purchased_at AS DATE) < i.issued_on

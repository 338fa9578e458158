-- The latest version of every purchase operation.
SELECT * FROM card_purchases
QUALIFY row_number() OVER (PARTITION BY purchase_id ORDER BY updated_at DESC) = 1

-- Pairs of approved purchases on one account and merchant, same amount, within 300 seconds.
WITH cur AS (
  SELECT * FROM card_purchases
  QUALIFY row_number() OVER (PARTITION BY purchase_id ORDER BY updated_at DESC) = 1
), ok AS (
  SELECT purchase_id, account_id, merchant_id, amount_usd, purchased_at FROM cur
  WHERE op_type = 'purchase' AND status = 'approved' AND account_id IS NOT NULL
    AND merchant_id IS NOT NULL AND amount_usd IS NOT NULL AND purchased_at IS NOT NULL
)
SELECT a.purchase_id AS purchase_id_1, b.purchase_id AS purchase_id_2, a.account_id,
  a.merchant_id, a.amount_usd,
  CAST(floor(abs(epoch_us(b.purchased_at) - epoch_us(a.purchased_at)) / 1000000.0) AS BIGINT)
    AS seconds_apart
FROM ok a JOIN ok b ON a.account_id = b.account_id AND a.merchant_id = b.merchant_id
  AND a.amount_usd = b.amount_usd AND a.purchase_id < b.purchase_id
  AND abs(epoch_us(b.purchased_at) - epoch_us(a.purchased_at)) <= 300000000

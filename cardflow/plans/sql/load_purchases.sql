-- Purchase rows set aside by the loader, with the first reason that applies.
SELECT purchase_id, updated_at,
  CASE WHEN purchased_at IS NULL THEN 'no_purchased_at'
       WHEN op_type IS NULL OR op_type NOT IN ('purchase', 'refund', 'reversal') THEN 'unknown_op_type'
       ELSE 'unknown_status' END AS reason
FROM card_purchases
WHERE purchased_at IS NULL OR op_type IS NULL OR op_type NOT IN ('purchase', 'refund', 'reversal')
   OR status IS NULL OR status NOT IN ('approved', 'rejected', 'pending', 'cancelled')

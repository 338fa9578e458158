-- purchase_volume over the rows loaded before the cutoff.
WITH cur AS (
  SELECT * FROM card_purchases WHERE loaded_at < TIMESTAMP '$cutoff'
  QUALIFY row_number() OVER (PARTITION BY purchase_id ORDER BY updated_at DESC) = 1
)
SELECT strftime(purchased_at, '%Y-%m') AS month, site, card_type,
  CAST(round(sum(amount_usd), 2) AS DOUBLE) AS volume_usd, CAST(count(*) AS BIGINT) AS transactions
FROM cur WHERE op_type = 'purchase' AND status = 'approved'
  AND CAST(purchased_at AS DATE) BETWEEN DATE '$start' AND DATE '$end'
GROUP BY 1, 2, 3

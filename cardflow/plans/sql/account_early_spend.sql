-- Per account issued in the period: approved spend, count and first day in 31 dates.
WITH cur AS (
  SELECT * FROM card_purchases
  QUALIFY row_number() OVER (PARTITION BY purchase_id ORDER BY updated_at DESC) = 1
), ok AS (
  SELECT * FROM cur WHERE op_type = 'purchase' AND status = 'approved'
), acc AS (
  SELECT account_id, CAST(min(created_at) AS DATE) AS issued_on
  FROM card_accounts WHERE account_id IS NOT NULL AND created_at IS NOT NULL GROUP BY 1
)
SELECT a.account_id, a.issued_on,
       CAST(coalesce(sum(ok.amount_usd), 0) AS DECIMAL(28,2)) AS spend_30d,
       CAST(count(ok.purchase_id) AS BIGINT) AS purchases_30d,
       CAST(min(datediff('day', a.issued_on, CAST(ok.purchased_at AS DATE))) AS INTEGER)
         AS first_purchase_day
FROM acc a LEFT JOIN ok ON ok.account_id = a.account_id
  AND CAST(ok.purchased_at AS DATE) BETWEEN a.issued_on AND a.issued_on + INTERVAL 30 DAY
WHERE a.issued_on BETWEEN DATE '$start' AND DATE '$end'
GROUP BY 1, 2

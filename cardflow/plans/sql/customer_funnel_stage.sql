-- Furthest funnel stage per customer with the first date of each stage.
WITH cur AS (
  SELECT * FROM card_purchases
  QUALIFY row_number() OVER (PARTITION BY purchase_id ORDER BY updated_at DESC) = 1
), buy AS (
  SELECT account_id, min(CAST(purchased_at AS DATE)) AS d FROM cur
  WHERE op_type = 'purchase' AND status = 'approved' AND account_id IS NOT NULL GROUP BY 1
), own AS (
  SELECT DISTINCT account_id, customer_id FROM card_accounts
  WHERE customer_id IS NOT NULL AND account_id IS NOT NULL
), custs AS (
  SELECT customer_id FROM card_proposals WHERE customer_id IS NOT NULL
  UNION SELECT customer_id FROM card_accounts WHERE customer_id IS NOT NULL
), p AS (
  SELECT customer_id, min(CAST(created_at AS DATE)) AS d FROM card_proposals GROUP BY 1
), a AS (
  SELECT customer_id, min(CAST(created_at AS DATE)) AS d FROM card_accounts GROUP BY 1
), u AS (
  SELECT own.customer_id, min(buy.d) AS d FROM own JOIN buy USING (account_id) GROUP BY 1
)
SELECT c.customer_id,
  CASE WHEN u.d IS NOT NULL THEN 'purchased' WHEN a.d IS NOT NULL THEN 'issued'
       ELSE 'proposed' END AS stage,
  p.d AS first_proposal_on, a.d AS first_account_on, u.d AS first_purchase_on
FROM custs c LEFT JOIN p USING (customer_id) LEFT JOIN a USING (customer_id)
  LEFT JOIN u USING (customer_id)

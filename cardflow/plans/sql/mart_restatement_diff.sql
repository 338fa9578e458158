-- purchase_volume keys whose figures differ between rows loaded before t1 and all rows.
WITH c1 AS (
  SELECT * FROM card_purchases WHERE loaded_at < TIMESTAMP '$cutoff'
  QUALIFY row_number() OVER (PARTITION BY purchase_id ORDER BY updated_at DESC) = 1
), c2 AS (
  SELECT * FROM card_purchases
  QUALIFY row_number() OVER (PARTITION BY purchase_id ORDER BY updated_at DESC) = 1
), b AS (
  SELECT strftime(purchased_at, '%Y-%m') AS month, site, card_type,
    CAST(round(sum(amount_usd), 2) AS DOUBLE) AS v, CAST(count(*) AS BIGINT) AS n
  FROM c1 WHERE op_type = 'purchase' AND status = 'approved'
    AND CAST(purchased_at AS DATE) BETWEEN DATE '$start' AND DATE '$end' GROUP BY 1, 2, 3
), a AS (
  SELECT strftime(purchased_at, '%Y-%m') AS month, site, card_type,
    CAST(round(sum(amount_usd), 2) AS DOUBLE) AS v, CAST(count(*) AS BIGINT) AS n
  FROM c2 WHERE op_type = 'purchase' AND status = 'approved'
    AND CAST(purchased_at AS DATE) BETWEEN DATE '$start' AND DATE '$end' GROUP BY 1, 2, 3
)
SELECT coalesce(b.month, a.month) AS month,
  CASE WHEN b.month IS NOT NULL THEN b.site ELSE a.site END AS site,
  CASE WHEN b.month IS NOT NULL THEN b.card_type ELSE a.card_type END AS card_type,
  b.v AS volume_before, a.v AS volume_after, b.n AS transactions_before, a.n AS transactions_after
FROM b FULL OUTER JOIN a ON b.month = a.month AND b.site IS NOT DISTINCT FROM a.site
  AND b.card_type IS NOT DISTINCT FROM a.card_type
WHERE b.v IS DISTINCT FROM a.v OR b.n IS DISTINCT FROM a.n

-- Nearest-rank median, p90 and p99 of approved amounts per month and site.
WITH cur AS (
  SELECT * FROM card_purchases
  QUALIFY row_number() OVER (PARTITION BY purchase_id ORDER BY updated_at DESC) = 1
), a AS (
  SELECT strftime(purchased_at, '%Y-%m') AS month, site, amount_usd,
    row_number() OVER (PARTITION BY strftime(purchased_at, '%Y-%m'), site ORDER BY amount_usd) AS r,
    count(*) OVER (PARTITION BY strftime(purchased_at, '%Y-%m'), site) AS n
  FROM cur WHERE op_type = 'purchase' AND status = 'approved' AND amount_usd IS NOT NULL
    AND CAST(purchased_at AS DATE) BETWEEN DATE '$start' AND DATE '$end'
)
SELECT month, site, CAST(max(n) AS BIGINT) AS n,
  min(amount_usd) FILTER (WHERE r >= (n * 1 + 1) // 2) AS p50,
  min(amount_usd) FILTER (WHERE r >= (n * 9 + 9) // 10) AS p90,
  min(amount_usd) FILTER (WHERE r >= (n * 99 + 99) // 100) AS p99
FROM a GROUP BY 1, 2

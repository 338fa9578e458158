-- Per issue month: accounts, activated accounts and nearest-rank median days to activate.
WITH cur AS (
  SELECT * FROM card_purchases
  QUALIFY row_number() OVER (PARTITION BY purchase_id ORDER BY updated_at DESC) = 1
), ok AS (
  SELECT * FROM cur WHERE op_type = 'purchase' AND status = 'approved'
), acc AS (
  SELECT account_id, CAST(min(created_at) AS DATE) AS issued_on
  FROM card_accounts WHERE account_id IS NOT NULL AND created_at IS NOT NULL GROUP BY 1
), e AS (
  SELECT a.account_id, a.issued_on,
    min(datediff('day', a.issued_on, CAST(ok.purchased_at AS DATE))) AS fd
  FROM acc a LEFT JOIN ok ON ok.account_id = a.account_id
    AND CAST(ok.purchased_at AS DATE) BETWEEN a.issued_on AND a.issued_on + INTERVAL 30 DAY
  WHERE a.issued_on BETWEEN DATE '$start' AND DATE '$end' GROUP BY 1, 2
), r AS (
  SELECT strftime(issued_on, '%Y-%m') AS month, fd,
    row_number() OVER (PARTITION BY strftime(issued_on, '%Y-%m') ORDER BY fd) AS rn,
    count(fd) OVER (PARTITION BY strftime(issued_on, '%Y-%m')) AS k,
    count(*) OVER (PARTITION BY strftime(issued_on, '%Y-%m')) AS n
  FROM e
)
SELECT month, CAST(max(n) AS BIGINT) AS accounts, CAST(max(k) AS BIGINT) AS activated,
  CAST((2 * CAST(max(k) AS HUGEINT) * 10000 + max(n)) // (2 * max(n)) AS DOUBLE) / 100
    AS activation_pct,
  CAST(min(fd) FILTER (WHERE fd IS NOT NULL AND rn >= (k + 1) // 2) AS INTEGER) AS median_days
FROM r GROUP BY 1

-- Accounts issued in the period per month, site, product and current status.
WITH acc AS (
  SELECT * FROM card_accounts
  QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY loaded_at DESC,
    created_at ASC NULLS LAST, status ASC NULLS LAST, site ASC NULLS LAST,
    product_id ASC NULLS LAST, customer_id ASC NULLS LAST) = 1
), g AS (
  SELECT strftime(created_at, '%Y-%m') AS month, site, product_id, status,
         CAST(count(*) AS BIGINT) AS accounts
  FROM acc WHERE CAST(created_at AS DATE) BETWEEN DATE '$start' AND DATE '$end'
  GROUP BY 1, 2, 3, 4
), c AS (
  SELECT *, sum(accounts) OVER (PARTITION BY month, site) AS total FROM g
)
SELECT month, site, product_id, status, accounts,
  CAST((2 * CAST(accounts AS HUGEINT) * 10000 + total) // (2 * total) AS DOUBLE) / 100 AS share_pct
FROM c

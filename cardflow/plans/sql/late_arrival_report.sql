-- Rows per table, event month and site loaded after their month closed, and the worst delay.
WITH e AS (
  SELECT 'card_proposals' AS table_name, site, created_at AS ts, loaded_at FROM card_proposals
  UNION ALL SELECT 'card_accounts', site, created_at, loaded_at FROM card_accounts
  UNION ALL SELECT 'card_purchases', site, purchased_at, loaded_at FROM card_purchases
)
SELECT table_name, strftime(ts, '%Y-%m') AS month, site, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE date_trunc('month', loaded_at) > date_trunc('month', ts)) AS BIGINT)
    AS late_rows,
  CAST(max(floor(epoch_us(loaded_at - ts) / 86400000000.0)) AS BIGINT) AS max_delay_days
FROM e WHERE ts IS NOT NULL GROUP BY 1, 2, 3

-- Proposals of the period with their pair's first month and a first-month flag.
WITH fs AS (
  SELECT customer_id, site, strftime(min(created_at), '%Y-%m') AS first_month
  FROM card_proposals
  WHERE created_at >= TIMESTAMP '$floor' AND customer_id IS NOT NULL AND site IS NOT NULL
  GROUP BY 1, 2
)
SELECT p.proposal_id, p.customer_id, p.site, p.product_id,
       strftime(p.created_at, '%Y-%m') AS month, fs.first_month,
       coalesce(strftime(p.created_at, '%Y-%m') = fs.first_month, false) AS is_first
FROM card_proposals p LEFT JOIN fs ON p.customer_id = fs.customer_id AND p.site = fs.site
WHERE CAST(p.created_at AS DATE) BETWEEN DATE '$start' AND DATE '$end'

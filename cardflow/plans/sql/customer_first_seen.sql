-- First proposal on or after the floor per (customer_id, site), nulls as values.
SELECT customer_id, site, min(created_at) AS first_proposal_at,
       CAST(date_trunc('month', min(created_at)) AS DATE) AS first_month,
       CAST(count(*) AS BIGINT) AS proposals
FROM card_proposals
WHERE created_at >= TIMESTAMP '$floor'
GROUP BY 1, 2

-- Customers with proposals at two or more sites.
SELECT customer_id, list_sort(list(DISTINCT site)) AS sites, CAST(count(*) AS BIGINT) AS proposals,
       min(created_at) AS first_proposal_at
FROM card_proposals WHERE customer_id IS NOT NULL AND site IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT site) >= 2

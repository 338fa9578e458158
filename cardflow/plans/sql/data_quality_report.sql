-- Row, null and exact distinct counts for every column of the three fact tables.
SELECT 'card_proposals' AS table_name, 'proposal_id' AS column_name, count(*) AS rows, count(*) - count(proposal_id) AS nulls, count(DISTINCT proposal_id) AS distinct_values FROM card_proposals
UNION ALL SELECT 'card_proposals', 'customer_id', count(*), count(*) - count(customer_id), count(DISTINCT customer_id) FROM card_proposals
UNION ALL SELECT 'card_proposals', 'site', count(*), count(*) - count(site), count(DISTINCT site) FROM card_proposals
UNION ALL SELECT 'card_proposals', 'product_id', count(*), count(*) - count(product_id), count(DISTINCT product_id) FROM card_proposals
UNION ALL SELECT 'card_proposals', 'channel', count(*), count(*) - count(channel), count(DISTINCT channel) FROM card_proposals
UNION ALL SELECT 'card_proposals', 'created_at', count(*), count(*) - count(created_at), count(DISTINCT created_at) FROM card_proposals
UNION ALL SELECT 'card_proposals', 'loaded_at', count(*), count(*) - count(loaded_at), count(DISTINCT loaded_at) FROM card_proposals
UNION ALL SELECT 'card_accounts', 'account_id', count(*), count(*) - count(account_id), count(DISTINCT account_id) FROM card_accounts
UNION ALL SELECT 'card_accounts', 'customer_id', count(*), count(*) - count(customer_id), count(DISTINCT customer_id) FROM card_accounts
UNION ALL SELECT 'card_accounts', 'site', count(*), count(*) - count(site), count(DISTINCT site) FROM card_accounts
UNION ALL SELECT 'card_accounts', 'product_id', count(*), count(*) - count(product_id), count(DISTINCT product_id) FROM card_accounts
UNION ALL SELECT 'card_accounts', 'status', count(*), count(*) - count(status), count(DISTINCT status) FROM card_accounts
UNION ALL SELECT 'card_accounts', 'created_at', count(*), count(*) - count(created_at), count(DISTINCT created_at) FROM card_accounts
UNION ALL SELECT 'card_accounts', 'loaded_at', count(*), count(*) - count(loaded_at), count(DISTINCT loaded_at) FROM card_accounts
UNION ALL SELECT 'card_purchases', 'purchase_id', count(*), count(*) - count(purchase_id), count(DISTINCT purchase_id) FROM card_purchases
UNION ALL SELECT 'card_purchases', 'account_id', count(*), count(*) - count(account_id), count(DISTINCT account_id) FROM card_purchases
UNION ALL SELECT 'card_purchases', 'site', count(*), count(*) - count(site), count(DISTINCT site) FROM card_purchases
UNION ALL SELECT 'card_purchases', 'card_type', count(*), count(*) - count(card_type), count(DISTINCT card_type) FROM card_purchases
UNION ALL SELECT 'card_purchases', 'op_type', count(*), count(*) - count(op_type), count(DISTINCT op_type) FROM card_purchases
UNION ALL SELECT 'card_purchases', 'status', count(*), count(*) - count(status), count(DISTINCT status) FROM card_purchases
UNION ALL SELECT 'card_purchases', 'amount_usd', count(*), count(*) - count(amount_usd), count(DISTINCT amount_usd) FROM card_purchases
UNION ALL SELECT 'card_purchases', 'installments', count(*), count(*) - count(installments), count(DISTINCT installments) FROM card_purchases
UNION ALL SELECT 'card_purchases', 'merchant_id', count(*), count(*) - count(merchant_id), count(DISTINCT merchant_id) FROM card_purchases
UNION ALL SELECT 'card_purchases', 'merchant_name', count(*), count(*) - count(merchant_name), count(DISTINCT merchant_name) FROM card_purchases
UNION ALL SELECT 'card_purchases', 'mcc', count(*), count(*) - count(mcc), count(DISTINCT mcc) FROM card_purchases
UNION ALL SELECT 'card_purchases', 'purchased_at', count(*), count(*) - count(purchased_at), count(DISTINCT purchased_at) FROM card_purchases
UNION ALL SELECT 'card_purchases', 'updated_at', count(*), count(*) - count(updated_at), count(DISTINCT updated_at) FROM card_purchases
UNION ALL SELECT 'card_purchases', 'loaded_at', count(*), count(*) - count(loaded_at), count(DISTINCT loaded_at) FROM card_purchases

-- Account rows set aside by the loader, with the first reason that applies.
SELECT account_id, loaded_at,
  CASE WHEN created_at IS NULL THEN 'no_created_at' ELSE 'unknown_status' END AS reason
FROM card_accounts
WHERE created_at IS NULL OR status IS NULL OR status NOT IN ('active', 'blocked', 'cancelled')

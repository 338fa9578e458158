-- Proposal rows set aside by the loader.
SELECT proposal_id, loaded_at, 'no_created_at' AS reason FROM card_proposals WHERE created_at IS NULL

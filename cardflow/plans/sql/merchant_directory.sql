-- One entry per merchant: most common cleaned descriptor, variants, operations, main code.
WITH cur AS (
  SELECT * FROM card_purchases
  QUALIFY row_number() OVER (PARTITION BY purchase_id ORDER BY updated_at DESC) = 1
), m AS (
  SELECT merchant_id, merchant_name, mcc,
    trim(regexp_replace(merchant_name, '\s+', ' ', 'g')) AS clean
  FROM cur WHERE merchant_id IS NOT NULL
), names AS (
  SELECT merchant_id, clean, count(*) AS n FROM m WHERE clean IS NOT NULL GROUP BY 1, 2
), codes AS (
  SELECT merchant_id, mcc, count(*) AS n FROM m WHERE mcc IS NOT NULL GROUP BY 1, 2
), t AS (
  SELECT merchant_id, count(DISTINCT merchant_name) AS variants, count(*) AS operations
  FROM m GROUP BY 1
)
SELECT t.merchant_id,
  (SELECT clean FROM names WHERE names.merchant_id = t.merchant_id
   ORDER BY n DESC, clean COLLATE "binary" ASC LIMIT 1) AS display_name,
  CAST(t.variants AS BIGINT) AS variants, CAST(t.operations AS BIGINT) AS operations,
  (SELECT mcc FROM codes WHERE codes.merchant_id = t.merchant_id
   ORDER BY n DESC, mcc ASC LIMIT 1) AS mcc
FROM t

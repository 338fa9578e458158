-- Approved volume per observed month and selected site of the default slice, whole dollars.
WITH m AS ($purchase_volume),
s AS (SELECT * FROM m WHERE site IN ('MLA', 'MLB', 'MLM') AND month BETWEEN '$first_month' AND '$last_month'),
months AS (SELECT DISTINCT month FROM s),
sites AS (SELECT unnest(['MLA', 'MLB', 'MLM']) AS site)
SELECT months.month, sites.site,
  CAST(floor(coalesce((SELECT sum(coalesce(CAST(volume_usd AS DECIMAL(38,2)), 0)) FROM s
       WHERE s.month = months.month AND s.site = sites.site), 0) + 0.5) AS BIGINT) AS volume_usd
FROM months CROSS JOIN sites

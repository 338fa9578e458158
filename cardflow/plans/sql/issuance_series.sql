-- Issuances per observed month and selected site of the default slice, 0 for gaps.
WITH m AS ($monthly_issuances),
s AS (SELECT * FROM m WHERE site IN ('MLA', 'MLB', 'MLM') AND month BETWEEN '$first_month' AND '$last_month'),
months AS (SELECT DISTINCT month FROM s),
sites AS (SELECT unnest(['MLA', 'MLB', 'MLM']) AS site)
SELECT months.month, sites.site,
  CAST(coalesce((SELECT sum(issuances) FROM s WHERE s.month = months.month AND s.site = sites.site), 0)
       AS BIGINT) AS issuances
FROM months CROSS JOIN sites

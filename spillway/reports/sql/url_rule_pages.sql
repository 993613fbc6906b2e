-- Pages whose url holds an http(s) link not followed by an internal host (the external-link rule).
-- A link is internal when optional dotted sub-domains are followed by localhost, 127.0.0.1,
-- azuredatabricks.net, cloud.databricks.com or databricks.com; a url hits when it has more
-- links than internal links.
SELECT page_id, url
FROM pages
WHERE url IS NOT NULL
  AND len(regexp_extract_all(url, 'https?://'))
    > len(regexp_extract_all(url, 'https?://(?:[\p{L}\p{M}\p{Nd}\p{Pc}.-]*\.)?(?:localhost|127\.0\.0\.1|azuredatabricks\.net|cloud\.databricks\.com|databricks\.com)'))

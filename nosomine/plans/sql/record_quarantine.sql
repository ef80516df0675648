SELECT * FROM (
    SELECT 'gene' AS feed, record_id, reason FROM parsed_genes
    UNION ALL SELECT 'link', record_id, reason FROM parsed_links
    UNION ALL SELECT 'article', record_id, reason FROM parsed_articles)
WHERE reason IS NOT NULL

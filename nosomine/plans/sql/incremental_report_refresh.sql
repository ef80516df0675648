WITH affected AS (
    SELECT gene_id FROM link_responses
    UNION
    SELECT gene_id FROM {{slots_of links_refresh 200}} JOIN article_extract USING (paper_id)
)
SELECT *, gene_id IN (SELECT gene_id FROM affected) AS refreshed
FROM {{report_of links_refresh papers_upsert}}

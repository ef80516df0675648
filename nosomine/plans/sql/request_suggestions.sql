WITH mistyped AS (
    SELECT gene_id AS typed, count(*) AS n_requests, ltrim(upper(trim(gene_id, ' ')), '0') AS meant
    FROM (SELECT DISTINCT request_id, gene_id FROM gene_requests)
    ANTI JOIN gene_catalog USING (gene_id)
    GROUP BY gene_id
    HAVING meant != ''
)
SELECT DISTINCT typed, n_requests, gene_id,
       CASE meant WHEN gene_id THEN 'padding'
                  WHEN upper(gene_catalog.symbol) THEN 'symbol'
                  ELSE 'former_symbol'
       END AS reason
FROM gene_catalog
JOIN (SELECT gene_id, symbol AS any_symbol FROM parsed_genes WHERE reason IS NULL) USING (gene_id)
JOIN mistyped ON meant IN (gene_id, upper(any_symbol))

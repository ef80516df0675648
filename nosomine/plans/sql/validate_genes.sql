SELECT DISTINCT request_id, gene_id, symbol IS NOT NULL AS is_known, symbol, full_name, taxonomy
FROM gene_requests LEFT JOIN gene_catalog USING (gene_id)

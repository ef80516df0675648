SELECT DISTINCT request_id, gene_id, symbol, coalesce(status, 'unknown_gene') AS status,
       coalesce(n_candidates, 0) AS n_candidates, coalesce(n_matches, 0) AS n_matches, precision_pct
FROM gene_requests LEFT JOIN association_report USING (gene_id)

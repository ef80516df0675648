SELECT taxonomy, count(*) AS n_genes, count(n_candidates) AS n_mined,
       coalesce(sum(n_candidates), 0)::BIGINT AS n_candidates,
       coalesce(sum(n_matches), 0)::BIGINT AS n_matches,
       100 * sum(n_matches) / sum(n_candidates) AS pooled_precision_pct,
       median(precision_pct) AS median_precision_pct
FROM gene_catalog LEFT JOIN match_precision USING (gene_id)
GROUP BY taxonomy

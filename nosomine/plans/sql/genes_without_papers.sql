SELECT gene_id, symbol, count(paper_id) AS n_links
FROM gene_catalog ANTI JOIN papers_for_genes USING (gene_id) LEFT JOIN link_pairs USING (gene_id)
GROUP BY gene_id, symbol

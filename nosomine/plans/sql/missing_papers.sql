SELECT paper_id, count(*) AS n_genes, min(slot) AS best_slot
FROM top_papers_per_gene
ANTI JOIN papers USING (paper_id)
ANTI JOIN article_extract USING (paper_id)
GROUP BY paper_id

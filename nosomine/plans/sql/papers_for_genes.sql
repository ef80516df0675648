SELECT gene_id, slot, paper_id, title, abstract
FROM top_papers_per_gene JOIN papers_conform USING (paper_id)

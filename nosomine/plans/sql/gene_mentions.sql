SELECT gene_id, slot, paper_id, start_word, label, mention
FROM top_papers_per_gene JOIN paper_mentions USING (paper_id)

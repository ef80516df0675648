SELECT gene_id, disease,
       row_number() OVER (PARTITION BY gene_id ORDER BY count(*) DESC, disease)::INTEGER AS place,
       count(*) AS n_papers, first(paper_id ORDER BY link_rank, paper_id) AS best_paper_id
FROM link_pairs JOIN paper_diseases USING (paper_id)
ANTI JOIN confirmed_evidence USING (gene_id, disease)
GROUP BY gene_id, disease
HAVING count(*) >= 2

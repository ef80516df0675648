SELECT gene_id, disease, paper_id, linked_at AS alerted_at,
       count(*) OVER (PARTITION BY gene_id, disease) AS n_papers
FROM link_pairs JOIN paper_diseases USING (paper_id)
ANTI JOIN confirmed_evidence USING (gene_id, disease)
WHERE linked_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY gene_id, disease ORDER BY linked_at, paper_id) = 2

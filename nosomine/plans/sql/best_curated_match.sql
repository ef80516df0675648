SELECT gene_id, disease, first(disease_name ORDER BY score DESC, disease_name) AS best_name,
       max(score) AS score, count(*) FILTER (score >= 80) AS n_confirming
FROM (SELECT DISTINCT gene_id, disease FROM candidate_diseases)
LEFT JOIN token_set_scores USING (gene_id, disease)
GROUP BY gene_id, disease

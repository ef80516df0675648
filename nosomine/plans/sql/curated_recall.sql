SELECT *, 100 * n_found / n_names AS recall_pct
FROM (SELECT gene_id, count(DISTINCT disease_name) AS n_names,
             count(DISTINCT disease_name) FILTER (score >= 80) AS n_found
      FROM curated_claims LEFT JOIN token_set_scores USING (gene_id, disease_name)
      GROUP BY gene_id)

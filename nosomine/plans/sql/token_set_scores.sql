SELECT * FROM {{gene_scores candidate_diseases 0}}

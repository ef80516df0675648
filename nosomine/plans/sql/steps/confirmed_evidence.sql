SELECT * FROM {{gene_scores literature_evidence 80}}

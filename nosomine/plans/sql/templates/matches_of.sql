-- The lists of confirmed diseases for the candidate lists $1.
SELECT gene_id, row_number() OVER (PARTITION BY gene_id ORDER BY min(ord))::INTEGER AS ord, disease
FROM $1 SEMI JOIN {{gene_scores $1 80}} USING (gene_id, disease)
GROUP BY gene_id, disease

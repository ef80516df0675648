-- The findings $1 with the curated names of their gene that score at least $2.
WITH same_gene AS (
    SELECT DISTINCT gene_id, disease, disease_name FROM $1 JOIN curated_claims USING (gene_id)
)
SELECT * FROM same_gene JOIN {{scored same_gene $2}} USING (disease, disease_name)

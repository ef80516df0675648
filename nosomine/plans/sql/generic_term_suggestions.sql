WITH words AS (
    SELECT disease, count(*) AS n_genes, count(*) FILTER (ord IS NULL) AS n_unconfirmed
    FROM (SELECT DISTINCT gene_id, disease FROM candidate_diseases WHERE disease NOT LIKE '% %')
    SEMI JOIN curated_claims USING (gene_id)
    LEFT JOIN confirmed_diseases USING (gene_id, disease)
    GROUP BY disease
)
SELECT disease, row_number() OVER (ORDER BY n_unconfirmed DESC, n_genes, disease)::INTEGER AS place,
       n_genes, n_unconfirmed
FROM words
WHERE n_unconfirmed > 0
QUALIFY place <= 100

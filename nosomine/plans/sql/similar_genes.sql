WITH profiles AS (
    SELECT gene_id, disease, count(*) OVER (PARTITION BY gene_id) AS size
    FROM (SELECT DISTINCT gene_id, disease FROM candidate_diseases)
    QUALIFY size >= 5
)
SELECT a.gene_id AS gene_a, b.gene_id AS gene_b, count(*) AS n_shared,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM profiles AS a JOIN profiles AS b ON a.disease = b.disease AND a.gene_id < b.gene_id
GROUP BY a.gene_id, b.gene_id, a.size, b.size
HAVING 5 * count(*) >= 2 * (a.size + b.size - count(*))

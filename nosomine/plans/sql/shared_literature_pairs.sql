WITH literature AS (
    SELECT gene_id, paper_id, count(*) OVER (PARTITION BY gene_id) AS size FROM link_pairs
)
SELECT a.gene_id AS gene_a, b.gene_id AS gene_b, count(*) AS n_shared,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM literature AS a JOIN literature AS b ON a.paper_id = b.paper_id AND a.gene_id < b.gene_id
GROUP BY a.gene_id, b.gene_id, a.size, b.size
HAVING count(*) >= 3

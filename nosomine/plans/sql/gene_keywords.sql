WITH counted AS (
    SELECT gene_id, token AS word, count(*) AS n, count(*) OVER (PARTITION BY token) AS n_with
    FROM top_papers_per_gene JOIN content_tokens USING (paper_id)
    GROUP BY gene_id, token
), weighted AS (
    SELECT *, n * ln(n_genes / n_with) AS weight
    FROM counted JOIN (SELECT count(DISTINCT gene_id) AS n_genes FROM counted) ON n_with < n_genes
)
SELECT gene_id,
       row_number() OVER (
           PARTITION BY gene_id ORDER BY round(weight, 6) DESC, word)::INTEGER AS place,
       word, n, weight
FROM weighted
QUALIFY place <= 10

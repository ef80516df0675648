WITH RECURSIVE flows AS (
    SELECT node, neighbour, n_shared / sum(n_shared) OVER (PARTITION BY node) AS part
    FROM literature_edges
), claims AS (
    SELECT DISTINCT node, disease_id FROM curated_claims JOIN flows ON node = gene_id
    WHERE disease_id IS NOT NULL
), target AS (
    SELECT disease_id, count(*) AS n FROM claims GROUP BY 1 ORDER BY n DESC, disease_id LIMIT 1
), starts AS (
    SELECT DISTINCT node, disease_id,
           CASE WHEN (node, disease_id) IN (SELECT (node, disease_id) FROM claims) THEN 1 / n ELSE 0
           END AS initial
    FROM flows, target
), walk (step, node, score) AS (
    SELECT 0, node, initial FROM starts
    UNION ALL
    SELECT step + 1, neighbour, 0.3 * initial + 0.7 * sum(score * part)
    FROM walk JOIN flows USING (node) JOIN starts ON starts.node = neighbour
    WHERE step < 20
    GROUP BY step, neighbour, initial
)
SELECT node AS gene_id, disease_id, initial > 0 AS is_seed, score
FROM walk JOIN starts USING (node)
WHERE step = 20

SELECT gene_a AS node, gene_b AS neighbour, n_shared, jaccard FROM shared_literature_pairs
UNION ALL
SELECT gene_b, gene_a, n_shared, jaccard FROM shared_literature_pairs

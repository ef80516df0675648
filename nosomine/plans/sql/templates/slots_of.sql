-- The first $2 distinct papers of each gene in the links $1.
SELECT gene_id,
       row_number() OVER (PARTITION BY gene_id ORDER BY link_rank, paper_id)::INTEGER AS slot,
       paper_id, link_rank
FROM (SELECT gene_id, paper_id, min(link_rank) AS link_rank FROM $1 GROUP BY ALL)
QUALIFY slot <= $2

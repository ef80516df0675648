SELECT gene_id, paper_id, min(link_rank) AS link_rank, min(linked_at) AS linked_at
FROM gene_links
GROUP BY gene_id, paper_id

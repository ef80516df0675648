SELECT gene_id, paper_id, link_rank, 'snapshot' AS origin
FROM link_pairs ANTI JOIN link_responses USING (gene_id)
UNION ALL
SELECT gene_id, paper_id, min(link_rank), 'response'
FROM gene_paper_links
GROUP BY gene_id, paper_id

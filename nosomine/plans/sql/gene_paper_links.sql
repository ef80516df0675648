SELECT gene_id, generate_subscripts(paper_ids, 1)::INTEGER AS link_rank,
       unnest(paper_ids) AS paper_id
FROM link_responses

SELECT gene_id, disease, count(*) AS n_papers, sum(n_mentions)::BIGINT AS n_mentions,
       min(published_on) AS first_published, max(published_on) AS last_published
FROM link_pairs JOIN paper_diseases USING (paper_id) JOIN paper_times USING (paper_id)
GROUP BY gene_id, disease

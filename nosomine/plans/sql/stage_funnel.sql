WITH stages AS (
    SELECT gene_id, 1 AS stage FROM link_pairs
    UNION ALL SELECT gene_id, 2 FROM papers_for_genes
    UNION ALL SELECT gene_id, 3 FROM papers_for_genes
        JOIN {{tokens_of papers_conform}} USING (paper_id)
    UNION ALL SELECT gene_id, 4 FROM papers_for_genes JOIN cleaned_tokens USING (paper_id)
    UNION ALL SELECT gene_id, 5 FROM papers_for_genes JOIN content_tokens USING (paper_id)
    UNION ALL SELECT gene_id, 6 FROM gene_mentions
    UNION ALL SELECT gene_id, 7 FROM candidate_diseases
    UNION ALL SELECT gene_id, 8 FROM confirmed_diseases
)
SELECT gene_id,
       count(*) FILTER (stage = 1) AS n_links,
       count(*) FILTER (stage = 2) AS n_papers,
       count(*) FILTER (stage = 3) AS n_tokens,
       count(*) FILTER (stage = 4) AS n_clean,
       count(*) FILTER (stage = 5) AS n_content,
       count(*) FILTER (stage = 6) AS n_mentions,
       count(*) FILTER (stage = 7) AS n_candidates,
       count(*) FILTER (stage = 8) AS n_matches
FROM stages
GROUP BY gene_id

-- The totals of a run with the paper limit $1.
WITH within_limit AS {{slots_of gene_links $1}},
listed AS {{candidates_of within_limit paper_mentions}}
SELECT $1 AS max_papers,
       (SELECT count(*) FROM papers_conform SEMI JOIN within_limit USING (paper_id)) AS n_papers,
       (SELECT count(*) FROM listed) AS n_candidates,
       (SELECT count(DISTINCT (gene_id, disease))
        FROM listed SEMI JOIN confirmed_evidence USING (gene_id, disease)) AS n_matches

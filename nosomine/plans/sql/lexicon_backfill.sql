-- Within this query, the extended lexicon hides the table.
WITH entity_lexicon AS (SELECT * FROM extended_lexicon),
found AS {{mentions_in content_tokens}},
renewed AS (
    SELECT gene_id, disease, count(*) AS n_papers, sum(n_mentions)::BIGINT AS n_mentions
    FROM link_pairs JOIN {{diseases_of found}} USING (paper_id)
    GROUP BY gene_id, disease
)
SELECT gene_id, disease,
       coalesce(earlier.n_papers, 0) AS papers_before,
       coalesce(renewed.n_papers, 0) AS papers_after,
       coalesce(earlier.n_mentions, 0) AS mentions_before,
       coalesce(renewed.n_mentions, 0) AS mentions_after
FROM literature_evidence AS earlier FULL JOIN renewed USING (gene_id, disease)
WHERE papers_before != papers_after OR mentions_before != mentions_after

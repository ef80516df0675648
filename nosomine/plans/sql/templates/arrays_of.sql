-- The token rows $1 as two arrays for every paper.
SELECT paper_id,
       coalesce(list(token ORDER BY seq) FILTER (field = 0), []) AS title_tokens,
       coalesce(list(token ORDER BY seq) FILTER (field = 1), []) AS abstract_tokens
FROM papers_conform LEFT JOIN $1 USING (paper_id)
GROUP BY paper_id

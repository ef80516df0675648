SELECT paper_id, coalesce(string_agg(token, ' ' ORDER BY field, seq), '') AS content,
       count(token)::INTEGER AS n_words
FROM papers_conform LEFT JOIN content_tokens USING (paper_id)
GROUP BY paper_id

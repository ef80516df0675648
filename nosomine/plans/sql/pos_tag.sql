SELECT paper_id, ['title', 'abstract'][field + 1] AS field,
       row_number() OVER (PARTITION BY paper_id, field ORDER BY seq)::INTEGER AS pos, token, tag
FROM {{tagged_of cleaned_tokens}}

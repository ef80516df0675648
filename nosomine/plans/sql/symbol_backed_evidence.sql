WITH naming AS (
    SELECT gene_id, paper_id,
           len(name) > 0 AND len(list_filter(
               range(1, len(words) + 1),
               lambda i: words[i:i + len(name) - 1] = name)) > 0 AS is_named
    FROM link_pairs
    JOIN (SELECT gene_id, regexp_extract_all(symbol, '[\p{L}\p{N}_]+') AS name FROM gene_catalog)
        USING (gene_id)
    JOIN (SELECT paper_id, title_tokens || [''] || abstract_tokens AS words FROM tokenize)
        USING (paper_id)
)
SELECT gene_id, disease, count(*) AS n_papers, count(*) FILTER (is_named) AS n_naming
FROM naming JOIN paper_diseases USING (paper_id)
GROUP BY gene_id, disease

-- A space after each sentence's mark becomes the place to cut, which no text holds.
WITH cut AS (
    SELECT paper_id AS source_id,
           [title] || string_split(regexp_replace(
               abstract, '([.?!])[\t-\r\x{85}\p{Z}]', '\1' || chr(65535), 'g'), chr(65535)) AS parts
    FROM papers_conform
), sentences AS (
    SELECT *, sentence_no || ':' || source_id AS paper_id, '' AS abstract
    FROM (SELECT source_id, generate_subscripts(parts, 1) AS sentence_no, unnest(parts) AS title
          FROM cut)
), written AS {{tokens_of sentences}},
naming AS (
    SELECT DISTINCT gene_id, paper_id
    FROM written
    JOIN (SELECT gene_id, regexp_extract_all(symbol, '[\p{L}\p{N}_]+') AS name FROM gene_catalog)
        ON name[1] = token
    JOIN sentences USING (paper_id)
    WHERE regexp_extract_all(title, '[\p{L}\p{N}_]+')[seq:seq + len(name) - 1] = name
), found AS {{mentions_of sentences}}
SELECT gene_id, disease, count(*) AS n_sentences, count(DISTINCT source_id) AS n_papers,
       count(DISTINCT source_id) FILTER (link_rank IS NULL) AS n_unlinked,
       min(source_id) AS paper_id,
       regexp_replace(first(title ORDER BY source_id, sentence_no),
                      '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS sentence
FROM naming
JOIN {{diseases_of found}} USING (paper_id)
JOIN sentences USING (paper_id)
LEFT JOIN (SELECT gene_id, paper_id AS source_id, link_rank FROM link_pairs)
    USING (gene_id, source_id)
GROUP BY gene_id, disease

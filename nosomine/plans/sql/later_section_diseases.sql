WITH whole AS (
    SELECT paper_id, title, array_to_string(sections, ' ') AS abstract
    FROM {{latest_usable parsed_articles paper_id}}
), in_whole AS {{mentions_of whole}},
in_first AS {{mentions_of article_extract}}
SELECT * FROM {{diseases_of in_whole}} ANTI JOIN {{diseases_of in_first}} USING (paper_id, disease)

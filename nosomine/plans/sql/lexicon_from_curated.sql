WITH titles AS (
    SELECT DISTINCT disease_name AS paper_id, disease_name AS title, '' AS abstract
    FROM curated_associations
), phrases AS (
    SELECT string_agg(token, ' ' ORDER BY seq) AS phrase
    FROM {{content_of titles}}
    GROUP BY paper_id
)
SELECT phrase, count(*) AS n_names,
       phrase IN (SELECT phrase FROM entity_lexicon
                  WHERE label IN ('DISEASE', 'DESEASE')) AS in_lexicon
FROM phrases
GROUP BY phrase

-- Every mined disease with every curated name that it matches, whatever the gene.
WITH all_pairs AS (
    SELECT disease, disease_name
    FROM (SELECT DISTINCT disease FROM paper_diseases),
         (SELECT DISTINCT disease_name FROM curated_associations WHERE disease_name IS NOT NULL)
)
SELECT * FROM {{scored all_pairs 80}}

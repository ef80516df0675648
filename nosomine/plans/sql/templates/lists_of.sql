-- Both lists of each requested and known gene, for the links $1 and the papers $2.
WITH wanted AS (
    SELECT * FROM {{slots_of $1 200}}
    SEMI JOIN gene_catalog USING (gene_id)
    SEMI JOIN gene_requests USING (gene_id)
), found AS {{mentions_of $2}},
listed AS {{candidates_of wanted found}}
SELECT gene_id, 'candidates' AS kind, ord, disease FROM listed
UNION ALL
SELECT gene_id, 'matches', ord, disease FROM {{matches_of listed}}

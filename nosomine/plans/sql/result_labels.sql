WITH stems AS (
    SELECT *, symbol || '(' || gene_id || ')' AS stem FROM association_report WHERE status = 'ok'
)
SELECT gene_id, 'candidates' AS kind, stem || '_diseases' AS list_name, stem AS figure_name,
       n_candidates AS n_rows
FROM stems
UNION ALL
SELECT gene_id, 'matches', stem || '_filtered_diseases', stem || '_filter', n_matches FROM stems

WITH spelled AS (
    SELECT *, list_transform(
        [list_name, '(' || gene_id || ')' || if(kind = 'matches', '_filtered', '') || '_diseases'],
        lambda name: array_to_string(list_transform(
            regexp_extract_all(name, '(?s).'),
            lambda c: if(regexp_matches(c, '[%/\\:[:cntrl:]]'), '%' || hex(c), c)), '') || '.csv'
    ) AS choices
    FROM result_labels
), contents AS (
    SELECT gene_id, kind, list(disease ORDER BY ord) AS entries FROM disease_csv_sink GROUP BY ALL
)
SELECT gene_id, kind, list_name, choices[if(strlen(choices[1]) <= 255, 1, 2)] AS file_name,
       coalesce(entries, []) AS diseases
FROM spelled LEFT JOIN contents USING (gene_id, kind)

WITH changes AS (
    SELECT * FROM parsed_genes
    WHERE reason IS NULL
    QUALIFY [symbol, full_name, taxonomy] IS DISTINCT FROM
        lag([symbol, full_name, taxonomy])
        OVER (PARTITION BY gene_id ORDER BY fetched_at, record_id)
)
SELECT gene_id, (row_number() OVER in_time)::INTEGER AS version_no, symbol, full_name, taxonomy,
       fetched_at AS valid_from, lead(fetched_at) OVER in_time AS valid_to
FROM changes
WINDOW in_time AS (PARTITION BY gene_id ORDER BY fetched_at, record_id)

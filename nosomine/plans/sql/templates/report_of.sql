-- The report on all requested genes, for the links $1 and the papers $2.
WITH sizes AS (
    SELECT gene_id,
           count(*) FILTER (kind = 'candidates') AS n_listed,
           count(*) FILTER (kind = 'matches') AS n_confirmed
    FROM {{lists_of $1 $2}}
    GROUP BY gene_id
), readers AS (
    SELECT gene_id FROM {{slots_of $1 200}} JOIN $2 USING (paper_id)
)
SELECT gene_id, symbol,
       CASE WHEN symbol IS NULL THEN 'unknown_gene'
            WHEN gene_id IN (SELECT gene_id FROM readers) THEN 'ok'
            ELSE 'no_papers'
       END AS status,
       coalesce(n_listed, 0) AS n_candidates,
       coalesce(n_confirmed, 0) AS n_matches,
       100 * n_confirmed / n_listed AS precision_pct
FROM (SELECT DISTINCT gene_id FROM gene_requests WHERE gene_id IS NOT NULL)
LEFT JOIN gene_catalog USING (gene_id)
LEFT JOIN sizes USING (gene_id)

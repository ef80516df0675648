WITH gene AS (
    SELECT *, CASE WHEN symbol IS NULL THEN 'unknown_gene'
                   WHEN gene_id IN (SELECT gene_id FROM papers_for_genes) THEN 'ok'
                   ELSE 'no_papers'
              END AS status
    FROM (SELECT '73' AS gene_id) LEFT JOIN gene_catalog USING (gene_id)
), entries AS (
    SELECT gene_id, 'ok' AS status, listed.ord, disease, confirmed.ord AS match_ord
    FROM candidate_diseases AS listed
    LEFT JOIN confirmed_diseases AS confirmed USING (gene_id, disease)
)
SELECT gene.*, coalesce(ord, 0) AS ord, disease, match_ord,
       100 * coalesce(max(match_ord) OVER (), 0) / max(entries.ord) OVER () AS precision_pct
FROM gene LEFT JOIN entries USING (gene_id, status)

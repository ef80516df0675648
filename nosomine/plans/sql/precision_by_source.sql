WITH claims AS (
    SELECT gene_id, disease_name, coalesce(source_db, 'unknown') AS source_db FROM curated_claims
), confirming AS (
    SELECT *, count(*) OVER (PARTITION BY gene_id, disease) AS n_sources
    FROM (SELECT DISTINCT source_db, gene_id, disease
          FROM claims JOIN token_set_scores USING (gene_id, disease_name)
          WHERE score >= 80)
)
SELECT source_db, count(disease) AS n_matches, count(*) FILTER (n_sources = 1) AS n_sole,
       100 * count(disease) / (SELECT nullif(count(*), 0) FROM candidate_diseases) AS precision_pct
FROM (SELECT DISTINCT source_db FROM claims) LEFT JOIN confirming USING (source_db)
GROUP BY source_db

SELECT *, 100 * n_matches / n_candidates AS precision_pct,
       100 * n_matches / n_distinct AS distinct_precision_pct
FROM (SELECT gene_id, count(*) AS n_candidates, count(DISTINCT disease) AS n_distinct,
             count(DISTINCT confirmed.ord) AS n_matches
      FROM candidate_diseases LEFT JOIN confirmed_diseases AS confirmed USING (gene_id, disease)
      GROUP BY gene_id)

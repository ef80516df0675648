WITH thresholds AS (
    SELECT unnest(range(50, 101, 5))::INTEGER AS threshold
), reached AS (
    SELECT threshold, gene_id, count(DISTINCT disease) AS n
    FROM thresholds JOIN token_set_scores ON score >= threshold
    GROUP BY ALL
)
SELECT threshold,
       coalesce(sum(n_listed), 0)::BIGINT AS n_candidates,
       coalesce(sum(n), 0)::BIGINT AS n_matches,
       100 * coalesce(sum(n), 0) / sum(n_listed) AS pooled_precision_pct,
       avg(100 * coalesce(n, 0) / n_listed) AS mean_precision_pct
FROM thresholds
LEFT JOIN (SELECT gene_id, count(*) AS n_listed FROM candidate_diseases GROUP BY gene_id) ON true
LEFT JOIN reached USING (threshold, gene_id)
GROUP BY threshold

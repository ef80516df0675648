WITH partners AS (
    SELECT disease_a AS bridge, disease_b AS disease, n_papers FROM disease_cooccurrence
    UNION ALL
    SELECT disease_b, disease_a, n_papers FROM disease_cooccurrence
), reached AS (
    SELECT gene_id, partners.disease, count(*) AS n_bridges,
           sum(least(own.n_papers, partners.n_papers))::BIGINT AS support
    FROM literature_evidence AS own JOIN partners ON bridge = own.disease AND own.n_papers >= 2
    GROUP BY ALL
)
SELECT gene_id,
       row_number() OVER (
           PARTITION BY gene_id ORDER BY n_bridges DESC, support DESC, disease)::INTEGER AS place,
       disease, n_bridges, support
FROM reached ANTI JOIN literature_evidence USING (gene_id, disease)
QUALIFY place <= 10

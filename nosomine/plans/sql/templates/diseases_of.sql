-- The specific diseases per paper among the mentions $1.
SELECT paper_id, disease, count(*) AS n_mentions FROM {{named $1}} GROUP BY ALL

WITH changes AS (
    SELECT gene_id, kind, word AS term, 1 AS n FROM list_words
    UNION ALL SELECT gene_id, kind, phrase, n FROM list_collocations
    UNION ALL SELECT gene_id, kind, unnest(string_split(phrase, ' ')), -n FROM list_collocations
)
SELECT *, n / max(n) OVER (PARTITION BY gene_id, kind) AS weight
FROM (SELECT gene_id, kind, term, sum(n)::BIGINT AS n FROM changes GROUP BY ALL)
WHERE n > 0
QUALIFY row_number() OVER (PARTITION BY gene_id, kind ORDER BY n DESC, term) <= 200

WITH firsts AS (
    SELECT *, count(*) OVER (PARTITION BY gene_id, mention) AS n_mentions FROM gene_mentions
    QUALIFY row_number() OVER (PARTITION BY gene_id, mention ORDER BY slot, start_word) = 1
)
SELECT gene_id,
       row_number() OVER (PARTITION BY gene_id ORDER BY slot, start_word, mention)::INTEGER AS ord,
       mention, paper_id, start_word, n_mentions
FROM firsts

-- The candidate lists for the slots $1 and the mentions $2.
WITH firsts AS (
    SELECT gene_id, slot, start_word, mention FROM $1 JOIN $2 USING (paper_id)
    QUALIFY row_number() OVER (PARTITION BY gene_id, mention ORDER BY slot, start_word) = 1
)
SELECT gene_id,
       row_number() OVER (PARTITION BY gene_id ORDER BY slot, start_word, mention)::INTEGER AS ord,
       disease
FROM {{named firsts}}

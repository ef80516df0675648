-- The word sequence of each list: no stop words or numbers, and plurals folded.
WITH entries AS (
    SELECT *, 'candidates' AS kind FROM candidate_diseases
    UNION ALL
    SELECT *, 'matches' FROM confirmed_diseases
), chained AS (
    SELECT * FROM (
        SELECT gene_id, kind, ord,
               generate_subscripts(string_split(disease, ' '), 1) AS word_no,
               unnest(string_split(disease, ' ')) AS word
        FROM entries)
    WHERE word NOT IN (SELECT word FROM word_lists WHERE kind = 'stop')
      AND NOT regexp_full_match(word, '[0-9]+')
)
SELECT gene_id, kind, ord, word_no,
       CASE WHEN word LIKE '%s' AND word NOT LIKE '%ss'
                 AND (gene_id, kind, word[:-2]) IN (SELECT (gene_id, kind, word) FROM chained)
            THEN word[:-2] ELSE word
       END AS word
FROM chained

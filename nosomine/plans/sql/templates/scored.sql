-- The distinct pairs of disease and disease_name in $1 whose token-set score is at least $2.
WITH sets AS (
    SELECT disease, disease_name, a, b
    FROM (SELECT DISTINCT disease, disease_name FROM $1)
    JOIN (SELECT disease, {{word_set disease}} AS a FROM $1 GROUP BY disease) USING (disease)
    JOIN (SELECT disease_name, {{word_set disease_name}} AS b FROM $1 GROUP BY disease_name)
        USING (disease_name)
), rewritten AS (
    SELECT disease, disease_name,
           coalesce(length(array_to_string(shared, ' ')), 0) AS i,
           array_to_string(shared || list_filter(a, lambda word: word NOT IN b), ' ') AS x,
           array_to_string(shared || list_filter(b, lambda word: word NOT IN a), ' ') AS y,
           len(a) = 0 OR len(b) = 0 AS is_blank
    FROM (SELECT *, list_filter(a, lambda word: word IN b) AS shared FROM sets)
), possible AS MATERIALIZED (
    SELECT *, length(x) + length(y) AS total,
           200 * i / (i + least(length(x), length(y))) AS by_words
    FROM rewritten
    WHERE is_blank OR greatest(by_words, 100 - 100 * {{fewest_edits x y}} / total) >= $2 - 1
), exact AS MATERIALIZED (
    SELECT disease, disease_name,
           CASE WHEN is_blank THEN 0
                ELSE round_even(greatest(by_words, 200 * {{common_length x y}} / total), 0)
           END::INTEGER AS score
    FROM possible
)
SELECT * FROM exact WHERE score >= $2

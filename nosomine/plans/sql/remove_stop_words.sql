WITH kept AS (
    SELECT * FROM {{tokens_of papers_conform}}
    WHERE lower(token) NOT IN (SELECT word FROM word_lists WHERE kind = 'stop')
)
SELECT * FROM {{arrays_of kept}}

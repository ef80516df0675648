-- The lower-cased tokens of the token rows $1 that are no stop words, with their lemmas.
WITH counted AS (
    SELECT lower(token) AS token, count(*) AS n FROM $1
    WHERE lower(token) NOT IN (SELECT word FROM word_lists WHERE kind = 'stop')
    GROUP BY 1
), endings (rule, plural, singular) AS (
    VALUES (1, 's', ''), (2, 'ses', 's'), (3, 'ves', 'f'), (4, 'xes', 'x'), (5, 'zes', 'z'),
           (6, 'ches', 'ch'), (7, 'shes', 'sh'), (8, 'men', 'man'), (9, 'ies', 'y')
), forms AS (
    SELECT token, 0 AS rule, token AS form FROM counted
    UNION ALL
    SELECT token, 1, lemma FROM counted JOIN word_lists ON word = token AND kind = 'exception'
    UNION ALL
    SELECT token, rule, left(token, length(token) - length(plural)) || singular
    FROM counted JOIN endings ON ends_with(token, plural)
    WHERE token NOT IN (SELECT word FROM word_lists WHERE kind = 'exception')
), chosen AS (
    SELECT token, first(form ORDER BY length(form), rule, form) AS form FROM forms
    WHERE form != '' AND form IN (SELECT word FROM word_lists WHERE kind = 'noun')
    GROUP BY token
)
SELECT token, coalesce(form, token) AS lemma, n FROM counted LEFT JOIN chosen USING (token)

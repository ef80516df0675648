WITH nouns AS (
    SELECT * FROM cleaned_tokens
    QUALIFY NOT regexp_matches(token, '(al|ic|ous|ive)$')
         OR seq = max(seq) OVER (PARTITION BY paper_id, field)
), flagged AS (
    SELECT paper_id, token, row_number() OVER (PARTITION BY paper_id ORDER BY field, seq) AS word_no
    FROM nouns
    QUALIFY regexp_matches(token, '(oma|itis|osis|emia|pathy)$')
), runs AS (
    SELECT paper_id, min(word_no) AS start_word, string_agg(token, ' ' ORDER BY word_no) AS mention
    FROM (SELECT *, word_no - row_number() OVER (PARTITION BY paper_id ORDER BY word_no) AS run
          FROM flagged)
    GROUP BY paper_id, run
    HAVING length(mention) <= 30
)
SELECT * FROM {{candidates_of top_papers_per_gene runs}}

-- The lexicon hits in the token rows $1, merged where they overlap or touch.
WITH numbered AS (
    SELECT paper_id, token, row_number() OVER (PARTITION BY paper_id ORDER BY field, seq) AS word_no
    FROM $1
), texts AS (
    SELECT paper_id, list(token ORDER BY word_no) AS words FROM numbered GROUP BY paper_id
), hits AS (
    SELECT DISTINCT paper_id, label, word_no AS first_word,
           word_no + len(string_split(phrase, ' ')) - 1 AS last_word
    FROM numbered
    JOIN entity_lexicon ON split_part(phrase, ' ', 1) = token
    JOIN texts USING (paper_id)
    WHERE array_to_string(words[first_word:last_word], ' ') = phrase
), marked AS (
    SELECT *, coalesce(first_word > 1 + max(last_word) OVER (
        PARTITION BY paper_id, label ORDER BY first_word, last_word
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS opens
    FROM hits
), spans AS (
    SELECT paper_id, label, min(first_word) AS first_word, max(last_word) AS last_word
    FROM (SELECT *, sum(opens::INTEGER) OVER (
              PARTITION BY paper_id, label ORDER BY first_word, last_word) AS span_no
          FROM marked)
    GROUP BY paper_id, label, span_no
)
SELECT paper_id, label, first_word::INTEGER AS start_word,
       (last_word - first_word + 1)::INTEGER AS n_words,
       array_to_string(words[first_word:last_word], ' ') AS mention
FROM spans JOIN texts USING (paper_id)

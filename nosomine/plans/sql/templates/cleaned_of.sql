-- The token rows of the papers $1 as lemmas, without stop words.
WITH written AS {{tokens_of $1}}
SELECT paper_id, field, seq, lemma AS token
FROM written JOIN {{lemmas_of written}} AS lemmas ON lemmas.token = lower(written.token)

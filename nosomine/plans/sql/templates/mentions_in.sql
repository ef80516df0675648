-- The disease mentions in the token rows $1.
SELECT paper_id, label, start_word, mention FROM {{entities_of $1}}
WHERE label IN ('DISEASE', 'DESEASE') AND length(mention) <= 30

-- The token rows $1 with their word classes.
SELECT paper_id, field, seq, token,
       coalesce(tag, CASE WHEN regexp_full_match(token, '[0-9]+') THEN 'CD'
                          WHEN token LIKE '%ly' THEN 'RB'
                          WHEN token LIKE '%ed' THEN 'VBD'
                          WHEN token LIKE '%ing' THEN 'VBG'
                          ELSE 'NN' END) AS tag
FROM $1 LEFT JOIN tag_lexicon USING (token)

WITH written AS {{tokens_of papers_conform}}
SELECT * FROM {{lemmas_of written}}

WITH written AS {{tokens_of papers_conform}}
SELECT * FROM {{arrays_of written}}

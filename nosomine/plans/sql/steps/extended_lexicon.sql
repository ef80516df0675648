SELECT * FROM entity_lexicon
UNION ALL
SELECT phrase, 'DISEASE' FROM lexicon_from_curated WHERE NOT in_lexicon

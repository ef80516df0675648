-- The noun-like token rows of the papers $1.
WITH cleaned AS {{cleaned_of $1}}
SELECT * EXCLUDE (tag) FROM {{tagged_of cleaned}} WHERE tag IN ('NN', 'NNS', 'FW', 'SYM', 'CD')

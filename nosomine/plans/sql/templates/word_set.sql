-- The sorted set of words by which the name $1 is compared.
list_sort(list_distinct(list_transform(
    regexp_extract_all(regexp_replace($1, '[\x{80}-\x{ff}]', '', 'g'), '[\p{L}\p{N}_]+'),
    lambda word: lower(word))))

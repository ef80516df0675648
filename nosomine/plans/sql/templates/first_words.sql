-- The list of words $1 as text, with only the first occurrence of each.
coalesce(array_to_string(list_filter($1, lambda word, i: list_position($1, word) = i), ' '), '')

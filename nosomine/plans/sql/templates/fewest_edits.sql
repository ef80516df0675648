-- A lower bound on the letters of $1 and $2 that are outside their longest common subsequence.
-- levenshtein counts bytes, so letters of several bytes are first replaced by one.
levenshtein(regexp_replace($1, '[^ -~]', '?', 'g'), regexp_replace($2, '[^ -~]', '?', 'g'))

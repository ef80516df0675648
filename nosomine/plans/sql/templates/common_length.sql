-- The length of the longest common subsequence of the texts $1 and $2. After each letter of the
-- first, element k + 1 of the list is the earliest end in the second of k common letters.
len(list_reduce(
    list_transform(range(1, length($1) + 1), lambda i: [i]),
    lambda ends, letter: [0] || list_filter(
        list_transform(ends, lambda done, k: least(
            ends[k + 1], done + nullif(strpos(substr($2, done + 1), $1[letter[1]]), 0))),
        lambda reached: reached IS NOT NULL),
    [0::BIGINT])) - 1

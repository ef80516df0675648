WITH pieces AS (
    SELECT paper_id, field, before, generate_subscripts(found, 1) AS seq, unnest(found) AS piece
    FROM (SELECT paper_id, unnest([0, 1]) AS field, unnest([0, length(title) + 1]) AS before,
                 regexp_extract_all(unnest([title, abstract]), '[^\pL\pN_]*[\pL\pN_]+') AS found
          FROM papers_conform)
), places AS (
    SELECT paper_id, field, seq,
           before + sum(length(piece)) OVER (PARTITION BY paper_id, field ORDER BY seq) AS last_char,
           last_char - length(regexp_extract(piece, '[\pL\pN_]+')) + 1 AS first_char
    FROM pieces
), words AS (
    SELECT paper_id, first_char::INTEGER AS first_char, last_char::INTEGER AS last_char,
           row_number() OVER (PARTITION BY paper_id ORDER BY field, seq) AS word_no
    FROM content_tokens JOIN places USING (paper_id, field, seq)
)
SELECT m.*, head.first_char AS start_char, tail.last_char AS end_char,
       substring(title || ' ' || abstract, start_char, end_char - start_char + 1) AS wording
FROM paper_mentions AS m
JOIN papers_conform USING (paper_id)
JOIN words AS head ON head.paper_id = m.paper_id AND head.word_no = start_word
JOIN words AS tail
    ON tail.paper_id = m.paper_id AND tail.word_no = start_word + len(string_split(mention, ' ')) - 1

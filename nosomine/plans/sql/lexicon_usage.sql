WITH starts AS (
    SELECT paper_id, words, generate_subscripts(words, 1) AS word_no, unnest(words) AS token
    FROM (SELECT paper_id, title_tokens || abstract_tokens AS words FROM content_words)
)
SELECT phrase, label, count(DISTINCT paper_id) AS n_papers, count(paper_id) AS n_hits
FROM (SELECT DISTINCT phrase, label, string_split(phrase, ' ') AS parts FROM entity_lexicon)
LEFT JOIN starts ON token = parts[1] AND words[word_no:word_no + len(parts) - 1] = parts
GROUP BY phrase, label

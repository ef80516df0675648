SELECT paper_id, label, start_word, mention, record_id
FROM {{mentions_of article_extract}} JOIN article_extract USING (paper_id)

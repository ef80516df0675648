SELECT * FROM {{diseases_of paper_mentions}}

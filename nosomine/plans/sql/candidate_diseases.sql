SELECT * FROM {{candidates_of top_papers_per_gene paper_mentions}}

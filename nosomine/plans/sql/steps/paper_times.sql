SELECT DISTINCT paper_id, published_on, loaded_at FROM papers

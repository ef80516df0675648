SELECT DISTINCT paper_id, coalesce(title, '') AS title, coalesce(abstract, '') AS abstract
FROM papers

SELECT paper_id, record_id, title, coalesce(sections[1], '') AS abstract
FROM {{latest_usable parsed_articles paper_id}}

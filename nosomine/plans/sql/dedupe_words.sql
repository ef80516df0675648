SELECT disease_name, {{first_words parts}} AS cleaned,
       (len(parts) - len(list_distinct(parts)))::INTEGER AS n_removed
FROM (SELECT DISTINCT disease_name,
             regexp_extract_all(disease_name, '[^\p{Z}\t-\r\x{85}]+') AS parts
      FROM curated_associations
      WHERE disease_name IS NOT NULL)

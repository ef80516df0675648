SELECT ltrim(gene_id, ' ') AS gene_id, disease_id, disease_name, first_year, source_db
FROM curated_associations
WHERE ltrim(gene_id, ' ') != '' AND disease_name != ''

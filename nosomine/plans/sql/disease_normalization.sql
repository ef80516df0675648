SELECT disease, disease_id, disease_name, score
FROM (SELECT DISTINCT disease FROM paper_diseases)
LEFT JOIN (SELECT disease, disease_id, disease_name, name_matches.score
           FROM name_matches JOIN curated_associations USING (disease_name)
           WHERE disease_id IS NOT NULL) USING (disease)
QUALIFY row_number() OVER (
    PARTITION BY disease ORDER BY score DESC, length(disease_name), disease_name, disease_id) = 1

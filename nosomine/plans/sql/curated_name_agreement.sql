WITH filed AS (
    SELECT DISTINCT disease_id, disease_name AS name FROM curated_associations WHERE name != ''
), same_id AS (
    SELECT a.disease_id, a.name AS disease, b.name AS disease_name
    FROM filed AS a JOIN filed AS b ON a.disease_id = b.disease_id AND a.name < b.name
)
SELECT disease_id, disease AS name_a, disease_name AS name_b, score, score >= 80 AS is_match
FROM same_id JOIN {{scored same_id 0}} USING (disease, disease_name)

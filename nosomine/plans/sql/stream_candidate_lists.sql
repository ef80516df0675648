SELECT * FROM candidate_diseases

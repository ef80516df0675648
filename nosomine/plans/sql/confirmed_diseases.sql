SELECT * FROM {{matches_of candidate_diseases}}

WITH counted AS (
    SELECT paper_id, disease, count(*) OVER (PARTITION BY disease) AS n FROM paper_diseases
)
SELECT a.disease AS disease_a, b.disease AS disease_b, count(*) AS n_papers,
       count(*) * (SELECT count(*) FROM paper_times) / (a.n * b.n) AS lift
FROM counted AS a JOIN counted AS b ON a.paper_id = b.paper_id AND a.disease < b.disease
GROUP BY a.disease, b.disease, a.n, b.n
HAVING count(*) >= 2

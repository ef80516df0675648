WITH dated AS (
    SELECT paper_id, year(published_on)::INTEGER AS pub_year,
           count(*) OVER (PARTITION BY year(published_on)) AS n_year
    FROM paper_times
    WHERE published_on IS NOT NULL
)
SELECT disease, pub_year, count(*) AS n_papers, count(*) / n_year AS share,
       CASE WHEN lag(pub_year) OVER by_year = pub_year - 1 THEN lag(count(*)) OVER by_year ELSE 0
       END AS n_previous,
       (sum(count(*)) OVER by_year)::BIGINT AS n_cumulative
FROM paper_diseases JOIN dated USING (paper_id)
GROUP BY disease, pub_year, n_year
WINDOW by_year AS (PARTITION BY disease ORDER BY pub_year)

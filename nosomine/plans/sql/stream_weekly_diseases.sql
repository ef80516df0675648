SELECT date_trunc('week', loaded_at)::DATE AS week_start, disease, count(*) AS n_papers,
       sum(n_mentions)::BIGINT AS n_mentions
FROM paper_diseases JOIN paper_times USING (paper_id)
GROUP BY ALL

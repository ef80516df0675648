SELECT gene_id, paper_id, min(linked_at) AS linked_at, coalesce(title, '') AS title
FROM gene_links JOIN papers USING (paper_id)
WHERE linked_at BETWEEN loaded_at - INTERVAL 720 HOURS AND loaded_at + INTERVAL 720 HOURS
GROUP BY ALL

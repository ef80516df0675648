SELECT *, CASE WHEN batch_month = min(batch_month) OVER () THEN 1 ELSE 2 END AS run_no
FROM association_report
JOIN (SELECT gene_id, date_trunc('month', min(requested_at))::DATE AS batch_month
      FROM gene_requests
      GROUP BY gene_id) USING (gene_id)

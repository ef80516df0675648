SELECT *, curated_year - literature_year AS lead_years
FROM (SELECT gene_id, disease_id, min(first_year) AS curated_year,
             year(min(first_published))::INTEGER AS literature_year
      FROM curated_claims
      LEFT JOIN confirmed_evidence USING (gene_id, disease_name)
      LEFT JOIN literature_evidence USING (gene_id, disease)
      WHERE disease_id IS NOT NULL
      GROUP BY gene_id, disease_id)

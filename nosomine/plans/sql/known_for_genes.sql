SELECT gene_id, disease_name FROM curated_claims SEMI JOIN gene_requests USING (gene_id)

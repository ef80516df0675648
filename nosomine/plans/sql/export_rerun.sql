SELECT * FROM disease_csv_sink ANTI JOIN link_responses USING (gene_id)
UNION ALL
SELECT * FROM {{lists_of gene_paper_links article_extract}}

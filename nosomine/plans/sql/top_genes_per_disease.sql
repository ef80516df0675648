SELECT disease,
       row_number() OVER (
           PARTITION BY disease ORDER BY n_papers DESC, n_mentions DESC, gene_id)::INTEGER AS place,
       gene_id, symbol, n_papers, count(*) OVER (PARTITION BY disease) AS n_genes
FROM literature_evidence LEFT JOIN gene_catalog USING (gene_id)
QUALIFY place <= 10

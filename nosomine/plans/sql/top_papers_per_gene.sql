SELECT * FROM {{slots_of gene_links 200}}

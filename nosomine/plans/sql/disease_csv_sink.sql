SELECT * FROM {{lists_of gene_links papers_conform}}

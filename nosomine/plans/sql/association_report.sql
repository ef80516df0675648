SELECT * FROM {{report_of gene_links papers_conform}}

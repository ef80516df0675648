SELECT gene_id, symbol, full_name, taxonomy FROM {{latest_usable parsed_genes gene_id}}

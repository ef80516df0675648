SELECT gene_id, paper_ids FROM {{latest_usable parsed_links gene_id}}

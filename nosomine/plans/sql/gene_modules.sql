WITH linked AS (SELECT DISTINCT gene_id AS node FROM gene_links),
strong AS (SELECT node, neighbour FROM literature_edges WHERE jaccard >= 0.05)
SELECT node AS gene_id, component AS module_id,
       count(*) OVER (PARTITION BY component) AS module_size
FROM {{components_of linked strong}}

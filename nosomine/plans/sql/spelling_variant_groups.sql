WITH spelled AS (
    SELECT disease AS node, count(*) AS n_papers,
           array_to_string(list_sort(string_split(disease, ' ')), ' ') AS form
    FROM paper_diseases
    GROUP BY disease
), near AS MATERIALIZED (
    SELECT a.node, b.node AS neighbour, a.form AS x, b.form AS y
    FROM spelled AS a, spelled AS b
    WHERE 10 * abs(length(x) - length(y)) <= length(x) + length(y)
      AND 10 * {{fewest_edits x y}} <= length(x) + length(y)
), variants AS (
    SELECT node, neighbour FROM near WHERE 20 * {{common_length x y}} >= 9 * (length(x) + length(y))
)
SELECT node AS disease,
       first(node) OVER (PARTITION BY component ORDER BY n_papers DESC, node) AS preferred,
       count(*) OVER (PARTITION BY component) AS group_size
FROM spelled JOIN {{components_of spelled variants}} USING (node)

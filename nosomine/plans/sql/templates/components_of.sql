-- Each node of $1 with the lowest node that it reaches along the directed edges $2.
WITH RECURSIVE reach (node, origin) AS (
    SELECT node, node FROM $1
    UNION
    SELECT neighbour, origin FROM reach JOIN $2 USING (node) WHERE origin < neighbour
)
SELECT node, min(origin) AS component FROM reach GROUP BY node

WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY gene_id, kind, word) AS a,
           count(*) OVER (PARTITION BY gene_id, kind) AS total
    FROM list_words
), pairs AS (
    SELECT gene_id, kind, phrase, a, b, total, count(*) AS n
    FROM (SELECT *, word || ' ' || lead(word) OVER in_order AS phrase, lead(a) OVER in_order AS b
          FROM counted
          WINDOW in_order AS (PARTITION BY gene_id, kind ORDER BY ord, word_no))
    WHERE phrase IS NOT NULL AND a != total AND b != total
    GROUP BY ALL
)
SELECT gene_id, kind, phrase, n,
       2 * sum(sign * (k * ln(greatest(p, 1e-10)) + (m - k) * ln(greatest(1 - p, 1e-10)))) AS score
FROM pairs, LATERAL (
    VALUES (1, n, a, n / a), (1, b - n, total - a, (b - n) / (total - a)),
           (-1, n, a, b / total), (-1, b - n, total - a, b / total)) AS likelihoods (sign, k, m, p)
GROUP BY gene_id, kind, phrase, n
HAVING score > 30

WITH tested AS (
    SELECT gene_id, disease, n_papers AS k, a, b, total
    FROM literature_evidence
    JOIN (SELECT gene_id, count(*) AS a
          FROM link_pairs JOIN paper_times USING (paper_id) GROUP BY 1) USING (gene_id)
    JOIN (SELECT disease, count(*) AS b FROM paper_diseases GROUP BY 1) USING (disease)
    JOIN (SELECT count(*) AS total FROM paper_times) ON n_papers >= 3 AND n_papers * total > a * b
), terms AS (
    SELECT *, lgamma(b + 1) - lgamma(j + 1) - lgamma(b - j + 1)
              + lgamma(total - b + 1) - lgamma(a - j + 1) - lgamma(total - b - a + j + 1)
              - lgamma(total + 1) + lgamma(a + 1) + lgamma(total - a + 1) AS log_term
    FROM (SELECT *, unnest(range(k, least(a, b) + 1)) AS j FROM tested)
), tails AS (
    SELECT gene_id, disease, k AS n_papers, k * total / (a * b) AS lift,
           -(largest + ln(sum(exp(log_term - largest)))) / ln(10) AS neg_log10_p
    FROM (SELECT *, max(log_term) OVER (PARTITION BY gene_id, disease) AS largest FROM terms)
    GROUP BY gene_id, disease, k, a, b, total, largest
), ranked AS (
    SELECT *, row_number() OVER (ORDER BY neg_log10_p DESC) AS place FROM tails
)
SELECT * EXCLUDE (place),
       bool_or(pow(10, -neg_log10_p) <= 0.05 * place / (SELECT count(*) FROM literature_evidence))
           OVER (ORDER BY place DESC) AS significant
FROM ranked

"""Check that approximate queries stay within their error bounds of the exact results."""

from collections import Counter

from nosomine.operators.sketches import find_frequent_bigrams
from nosomine.plans import estimates


def test_approx_disease_reach_is_within_tolerance(spark, sample):
    result = estimates.approx_disease_reach(spark, sample.folder)
    exact = sample.rows(
        """SELECT disease, count(DISTINCT gene_id), count(DISTINCT paper_id)
           FROM paper_diseases JOIN gene_links USING (paper_id) GROUP BY disease"""
    )
    estimated = sorted(result.collect())
    for (name, *counts), (disease, *exact_counts) in zip(
        estimated, sorted(exact), strict=True
    ):
        assert name == disease
        assert all(
            abs(count - n) <= max(2, n / 20) for count, n in zip(counts, exact_counts)
        )


def test_approx_frequent_phrases_finds_all_frequent_bigrams_not_in_lexicon(
    spark, sample
):
    result = estimates.approx_frequent_phrases(spark, sample.folder)
    exact = Counter(
        f"{first} {second}"
        for (content,) in sample.rows("SELECT content FROM assemble_text")
        for first, second in zip(content.split(), content.split()[1:])
    )
    total = exact.total()
    lexicon = {phrase for (phrase,) in sample.rows("SELECT phrase FROM entity_lexicon")}
    actual = dict(result.collect())
    required = {phrase for phrase, n in exact.items() if n >= total / 2000} - lexicon
    allowed = {phrase for phrase, n in exact.items() if n >= total / 4000} - lexicon
    assert required and required <= set(actual) <= allowed
    assert all(0 <= exact[phrase] - n <= total / 16000 for phrase, n in actual.items())


def test_small_sketch_retains_frequent_bigram_among_many_rare_ones(spark):
    words_df = spark.range(90_000).selectExpr(
        "string(id DIV 2) AS paper_id",
        "0 AS field",
        "id AS seq",
        "IF(id % 20 < 2, 'often', string(id)) AS token",
    )
    ((phrase, n),) = find_frequent_bigrams(words_df, one_in=10).collect()
    assert phrase == "often often"
    assert 4500 * 7 / 8 <= n <= 4500


def test_approx_quantiles_are_within_rank_tolerance(spark, sample):
    result = estimates.approx_literature_quantiles(spark, sample.folder)
    metric_queries = {
        "papers_per_gene": "SELECT count(*) FROM link_pairs GROUP BY gene_id",
        "genes_per_paper": "SELECT count(*) FROM link_pairs GROUP BY paper_id",
        "tokens_per_paper": "SELECT len(title_tokens) + len(abstract_tokens) FROM tokenize",
    }
    actual = result.collect()
    assert len(actual) == 18
    for metric, per_mille, estimate in actual:
        values = sorted(value for (value,) in sample.rows(metric_queries[metric]))
        target, tolerance = len(values) * per_mille / 1000, len(values) / 2000 + 1
        assert estimate in [
            v for rank, v in enumerate(values, 1) if abs(rank - target) <= tolerance
        ]


def test_approx_similar_genes_has_high_recall_and_no_false_positives(spark, sample):
    result = estimates.approx_similar_genes(spark, sample.folder)
    exact = set(sample.rows("SELECT gene_a, gene_b, jaccard FROM similar_genes"))
    actual = result.collect()
    assert set(actual) <= exact
    assert len(actual) == len(set(actual)) >= 0.9 * len(exact)


def test_approx_name_matches_has_high_recall_and_no_false_positives(spark, sample):
    result = estimates.approx_name_matches(spark, sample.folder)
    exact = set(sample.rows("SELECT * FROM name_matches"))
    actual = set(result.collect())
    spelling_only = {
        row for row in exact if not any(w in row[1].lower() for w in row[0].split())
    }
    assert actual <= exact
    assert len(actual) >= 0.95 * len(exact)
    assert len(actual & spelling_only) >= 0.8 * len(spelling_only) > 0

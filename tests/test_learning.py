"""Evaluate trained models on held-out data using independently computed metrics."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from nosomine.learning import annotators, ranker, recommender, topics
from nosomine.learning.factorization import ImplicitAls
from nosomine.learning.neighbours import NeighbourIndex
from nosomine.learning.word_classifier import WordClassifier
from nosomine.operators.miner import Miner, TextPreprocessor
from nosomine.operators.text import WordForms
from nosomine.plans import models
from nosomine.plans.corpus import Corpus
from nosomine.sinks.tables import StoredTable
from nosomine.storage import materialize
from tests import small_corpus
from tests.expected import SqlOracle, assert_same_rows
from tests.plans import get_physical_plan, count_shuffled_rows

HELD_OUT_WORDS_SQL = """
    SELECT * FROM (
        SELECT sentence_id, generate_subscripts(words, 1) AS pos, unnest(words, recursive := true)
        FROM annotated_sentences WHERE sentence_id % 5 = 0)
    WHERE token IS NOT NULL ORDER BY sentence_id, pos"""


def read_stored_table(spark, output_dir, table_name):
    return StoredTable(spark, f"{output_dir}/{table_name}").read().collect()


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def test_tagger_accuracy(spark, sample, tmp_path):
    result = models.learned_pos_tagger(spark, sample.folder, output_dir=str(tmp_path))
    predicted = sorted(result.collect())
    expected = sample.rows(HELD_OUT_WORDS_SQL)
    assert [row[:3] for row in predicted] == [row[:3] for row in expected]
    accuracy = np.mean(
        [pred[3] == gold[3] for pred, gold in zip(predicted, expected) if gold[3]]
    )
    assert accuracy >= 0.94
    assert read_stored_table(spark, tmp_path, "tagger_quality")[
        0
    ].accuracy == pytest.approx(accuracy)


def test_model_based_miner_matches_base_miner_without_shuffle(spark, small):
    # Use random weights and synthetic words so that every feature affects some prediction.
    rng = np.random.default_rng(0)
    corpus = Corpus(spark, small.folder)
    tagger, recognizer = (
        WordClassifier(
            labels, rng.normal(size=(len(labels), 1 << 16)).astype(np.float32)
        )
        for labels in (["NN", "VBD"], sorted(annotators.ENTITY_LABELS))
    )
    alphabet = list("abeSZ07_éβİ漢𝛼  -")
    texts = ["".join(rng.choice(alphabet, size)) for size in rng.integers(0, 200, 200)]
    texts += ["", "the", "", "tumors"]
    rows = [(str(n), *texts[n : n + 2]) for n in range(0, len(texts), 2)]
    papers_df = spark.createDataFrame(
        rows, "paper_id string, title string, abstract string"
    )
    preprocessor = TextPreprocessor(corpus.word_lists, annotators.as_tagger(tagger))
    stages = preprocessor, annotators.as_recognizer(recognizer)
    forms = WordForms(corpus.table("word_lists"))
    miner = annotators.ModelBasedMiner(*stages, forms, (tagger, recognizer))
    result = miner.entities(papers_df)
    expected = Miner(*stages).entities(papers_df).collect()
    assert "Exchange" not in get_physical_plan(result) and len(expected) > 500
    assert_same_rows(result.collect(), expected)
    assert not miner.entities(papers_df.filter("paper_id = '200'")).collect()


def test_orphan_inside_tag_starts_entity_in_first_paper(spark, small):
    corpus = Corpus(spark, small.folder)
    weights = np.zeros((1, 1 << 16), np.float32)
    tagger = WordClassifier(["NN"], weights)
    recognizer = WordClassifier(["I-DISEASE"], weights)
    preprocessor = TextPreprocessor(corpus.word_lists, annotators.as_tagger(tagger))
    forms = WordForms(corpus.table("word_lists"))
    classifiers = (tagger, recognizer)
    miner = annotators.ModelBasedMiner(
        preprocessor, annotators.as_recognizer(recognizer), forms, classifiers
    )
    papers_df = spark.sql("SELECT '1' AS paper_id, 'Type 5' AS title, '' AS abstract")
    assert miner.entities(papers_df).collect() == [("1", "DISEASE", 1, 2, "type 5")]


def test_recognizer_f1_and_valid_bio_labels(spark, sample, tmp_path):
    result = models.learned_entity_tagger(
        spark, sample.folder, output_dir=str(tmp_path)
    )
    predicted = sorted(result.collect())
    labels = {(row.sentence_id, row.pos): row.predicted_entity for row in predicted}
    for (sentence_id, pos), label in labels.items():
        assert label in annotators.ENTITY_LABELS
        assert (
            not label.startswith("I") or labels[sentence_id, pos - 1][2:] == label[2:]
        )
    confusion = Counter(
        ("DISEASE" in labels[word[:2]], "DISEASE" in word[4])
        for word in sample.rows(HELD_OUT_WORDS_SQL)
        if word[4]
    )
    twice_tp = 2 * confusion[True, True]
    f1 = twice_tp / (twice_tp + confusion[True, False] + confusion[False, True])
    assert f1 >= 0.8
    assert read_stored_table(spark, tmp_path, "recognizer_quality")[
        0
    ].f1 == pytest.approx(f1)


def test_null_tokens_and_labels_are_skipped_and_gaps_split_entities(spark, small):
    train_df, test_df = annotators.train_test_split_sentences(
        Corpus(spark, small.folder).sentences
    )
    train_subset_df = train_df.filter("entity IS NULL OR token = 'asthma'")
    recognizer = annotators.train_recognizer(train_subset_df)
    assert recognizer.labels == ["I-DISEASE"]
    predictions_df = annotators.predict_entities(recognizer, test_df)
    labels = dict(predictions_df.select("pos", "predicted_entity").collect())
    assert labels == {1: "B-DISEASE", 3: "B-DISEASE", 4: "I-DISEASE"}


def test_word_classifier_disambiguates_token_by_context(spark, tmp_path):
    rows = [("may", "study", "", "VB"), ("large", "study", "", "NN")] * 5
    words_df = spark.createDataFrame(
        rows, "before string, token string, after string, tag string"
    )
    WordClassifier.train(words_df, "tag").save(spark, str(tmp_path))
    predictions_df = WordClassifier.load(spark, str(tmp_path)).predict(
        words_df.drop("tag"), "tag"
    )
    assert_same_rows(predictions_df.collect(), rows)


def test_learned_model_report_is_comparable_to_lexicon_baseline(spark, sample):
    result = models.learned_model_report(spark, sample.folder)
    report = result.collect()
    baseline = sample.rows("SELECT * FROM association_report")
    assert_same_rows([row[:3] for row in report], [row[:3] for row in baseline])
    assert sum(row.n_matches for row in report) >= 0.7 * sum(row[4] for row in baseline)
    assert sum(row.n_candidates for row in report) <= 1.5 * sum(
        row[3] for row in baseline
    )


def test_discovered_names_are_not_in_lexicon_and_have_high_precision(
    spark, sample, data_dir
):
    result = models.new_disease_name_discovery(spark, sample.folder)
    rows = sorted(result.collect(), key=lambda row: row.place)
    lexicon = sample.rows("SELECT phrase FROM entity_lexicon WHERE label != 'CHEMICAL'")
    assert not {row.name for row in rows} & {phrase for (phrase,) in lexicon}
    assert [row.place for row in rows] == list(range(1, len(rows) + 1))
    assert [row.n_papers for row in rows] == sorted(
        (row.n_papers for row in rows), reverse=True
    )
    # The larger sample's sentences label most diseases; the curated table covers only a few.
    labelled_tokens = SqlOracle(f"{data_dir}/sf0.1").rows(
        """SELECT token FROM (SELECT unnest(words, recursive := true) FROM annotated_sentences)
           GROUP BY token HAVING avg((entity LIKE '%DISEASE')::INTEGER) > 0.5"""
    )
    disease_words = {token for (token,) in labelled_tokens}
    assert sum(disease_words.issuperset(row.name.split()) for row in rows[:30]) >= 24


def test_confirmation_ranker_auc(spark, sample, tmp_path):
    result = models.learned_confirmation_ranker(
        spark, sample.folder, output_dir=str(tmp_path)
    )
    scored = result.collect()
    labelled = sample.rows("""SELECT gene_id, disease, bool_or(score IS NOT NULL)
           FROM literature_evidence LEFT JOIN confirmed_evidence USING (gene_id, disease)
           WHERE right(gene_id, 1) IN ('0', '5') GROUP BY ALL""")
    assert_same_rows([row[:3] for row in scored], labelled)
    probs_by_label = group_by_key(row[2:] for row in scored)
    auc = (
        np.sign(np.subtract.outer(probs_by_label[True], probs_by_label[False])).mean()
        + 1
    ) / 2
    assert auc >= 0.65
    assert read_stored_table(spark, tmp_path, "ranker_quality") == [
        (pytest.approx(auc),)
    ]


def test_ranker_features_do_not_leak_curated_names_of_held_out_genes(spark):
    evidence_df = spark.createDataFrame(
        [(gene,) for gene in "1205"], "gene_id string"
    ).selectExpr(
        "gene_id",
        "'asthma' AS disease",
        *(
            f"2 AS {n}"
            for n in "n_papers n_mentions best_rank gene_papers disease_papers".split()
        ),
    )

    def collect_features(curated_genes):
        names_df = spark.createDataFrame(
            [(gene, "Asthma") for gene in curated_genes],
            "gene_id string, disease_name string",
        )
        return (
            ranker.build_labelled_features(evidence_df, names_df, 80)
            .drop("is_confirmed")
            .collect()
        )

    assert_same_rows(collect_features("1"), collect_features("105"))


def test_recommender_beats_popularity_baseline(spark, sample, tmp_path):
    result = models.learned_disease_recommender(
        spark, sample.folder, output_dir=str(tmp_path)
    )
    rows = result.collect()
    pairs = sample.rows(
        """SELECT gene_id, disease_id, bool_and(coalesce(first_year, 0) >= 2024)
           FROM curated_claims WHERE disease_id IS NOT NULL GROUP BY ALL"""
    )
    held_out = {(gene, disease) for gene, disease, is_held_out in pairs if is_held_out}
    seen = group_by_key(
        (gene, disease) for gene, disease, is_held_out in pairs if not is_held_out
    )
    gene_counts = Counter(disease for diseases in seen.values() for disease in diseases)
    popular = sorted(gene_counts, key=lambda disease: (-gene_counts[disease], disease))

    recommended = group_by_key((row.gene_id, row.disease_id) for row in rows)
    assert set(recommended) == set(seen)
    assert all(len(set(recommended[gene]) - set(seen[gene])) == 10 for gene in seen)
    hits = sum((row.gene_id, row.disease_id) in held_out for row in rows)
    baseline_hits = sum(
        (gene, disease) in held_out
        for gene in seen
        for disease in [
            candidate for candidate in popular if candidate not in seen[gene]
        ][:10]
    )
    assert hits >= 2 * baseline_hits
    assert read_stored_table(spark, tmp_path, "recommender_quality") == [
        (len(held_out), hits, baseline_hits)
    ]


def test_als_with_sliced_hot_keys_matches_least_squares_solution(spark):
    interactions = np.random.default_rng(0).random((90, 25)) < 0.07
    interactions[:, 0] = interactions[0] = True
    pairs_df = spark.createDataFrame(
        np.argwhere(interactions).tolist(), "gene long, disease long"
    )

    def fit_factors(slice_pairs):
        factor_dfs = ImplicitAls(rank=4, sweeps=1, slice_pairs=slice_pairs).fit(
            pairs_df
        )
        return [
            np.array([row.features for row in sorted(df.collect())])
            for df in factor_dfs
        ]

    (gene_factors, disease_factors), (_, unsliced_factors) = fit_factors(
        5
    ), fit_factors(1000)
    assert disease_factors == pytest.approx(unsliced_factors, abs=1e-6)
    for vector, observed in zip(gene_factors, interactions, strict=True):
        weighted = disease_factors.T * (1 + 10 * observed)
        expected = np.linalg.solve(
            weighted @ disease_factors + 0.5 * observed.sum() * np.eye(4),
            weighted @ observed,
        )
        assert vector == pytest.approx(expected, abs=1e-6)


def test_recommend_returns_top_k_across_all_blocks(spark):
    factors = recommender.Factors(
        spark.createDataFrame(
            [("a", [1.0], [5]), ("b", [-1.0], [1, 2, 3, 4])],
            "gene_id string, features array<float>, seen array<bigint>",
        ),
        spark.createDataFrame(
            [(f"D{i}", [float(i)], i) for i in range(1, 6)],
            "disease_id string, features array<float>, disease_no bigint",
        ),
    )
    assert_same_rows(
        recommender.recommend(factors, limit=3, n_popular=2).collect(),
        [
            ("a", 1, "D4", 4.0),
            ("a", 2, "D3", 3.0),
            ("a", 3, "D2", 2.0),
            ("b", 1, "D5", -5.0),
        ],
    )


@pytest.mark.parametrize("n_diseases", [300, 3000])
def test_norm_pruning_skips_most_pairs_without_changing_recommendations(
    spark, n_diseases
):
    rng = np.random.default_rng(0)
    gene_factors = rng.normal(size=(40, 4)).astype(np.float32)
    disease_factors = (
        rng.normal(size=(n_diseases, 4))
        / np.sqrt(np.arange(1, n_diseases + 1))[:, None]
    )
    disease_factors = disease_factors.astype(np.float32)
    factors = recommender.Factors(
        spark.createDataFrame(
            [(str(i), row, [i + 1]) for i, row in enumerate(gene_factors.tolist())],
            "gene_id string, features array<float>, seen array<bigint>",
        ),
        spark.createDataFrame(
            [(str(i), row, i + 1) for i, row in enumerate(disease_factors.tolist())],
            "disease_id string, features array<float>, disease_no bigint",
        ),
    )
    result = recommender.recommend(factors, limit=3, n_popular=20)
    affinity = np.where(
        np.eye(40, n_diseases), -np.inf, gene_factors.astype(float) @ disease_factors.T
    )
    top_k = np.ndenumerate(np.argsort(-affinity)[:, :3])
    expected = [(str(gene), rank + 1, str(disease)) for (gene, rank), disease in top_k]
    assert_same_rows(result.drop("affinity").collect(), expected)

    thresholds_df = result.filter("place = 3").selectExpr("gene_id", "affinity AS bar")
    genes_df, diseases_df = recommender.assign_norm_buckets(
        factors.genes.join(thresholds_df, "gene_id"), factors.diseases
    )
    assert genes_df.join(diseases_df, "shell").count() < 40 * 100


def test_fit_topics_clusters_papers_with_only_rare_words(spark):
    rows = [
        (f"{group}/{paper}", f"word{word}of{group}")
        for group in range(30)
        for paper in range(4)
        for word in set(range(12)) - {paper}
    ]
    model = topics.fit_topics(
        spark.createDataFrame(rows, "paper_id string, token string")
    )
    group_topics = {
        (row.paper_id.split("/")[0], row.topic) for row in model.papers.collect()
    }
    assert len(group_topics) == 30
    assert len({topic for _, topic in group_topics}) >= 12


def test_papers_linked_to_same_gene_share_topics(spark, sample, tmp_path):
    result = models.paper_topics(spark, sample.folder, output_dir=str(tmp_path))
    rows = result.collect()
    word_counts = sample.rows(
        "SELECT paper_id, n_words FROM assemble_text WHERE n_words > 0"
    )
    assert_same_rows([row[:2] for row in rows], word_counts)
    topic_by_paper = {row.paper_id: row.topic for row in rows}
    assert set(topic_by_paper.values()) <= set(range(20))

    def compute_agreement(topics):
        return (
            sum(n * (n - 1) for n in Counter(topics).values())
            / len(topics)
            / (len(topics) - 1)
        )

    links = sample.rows("SELECT gene_id, paper_id FROM link_pairs")
    topics_by_gene = group_by_key(
        (gene, topic_by_paper[paper])
        for gene, paper in links
        if paper in topic_by_paper
    )
    gene_agreement = np.mean(
        [
            compute_agreement(topics)
            for topics in topics_by_gene.values()
            if len(topics) >= 5
        ]
    )
    corpus_agreement = compute_agreement(topic_by_paper.values())
    assert gene_agreement >= 3 * corpus_agreement
    reported = read_stored_table(spark, tmp_path, "topic_agreement")
    assert_same_rows(reported, [("gene", gene_agreement), ("corpus", corpus_agreement)])
    assert {
        row.topic for row in read_stored_table(spark, tmp_path, "topic_words")
    } >= set(topic_by_paper.values())


def test_diseases_with_similar_contexts_are_neighbours_regardless_of_spelling(
    spark, tmp_path
):
    contexts = {
        "cancer": "biopsy surgeon growth",
        "tumour": "surgeon growth scan",
        "asthma": "lung wheeze pollen",
        "melanoma": "skin sunlight scan",
    }
    papers = [
        (name, name, words, None, small_corpus.day(0))
        for name, words in contexts.items()
    ]
    result = models.disease_embedding_neighbours(
        spark, small_corpus.write(tmp_path, papers=papers)
    )
    assert_same_rows(
        result.filter("spelling_score < 50")
        .select("disease", "place", "neighbour")
        .collect(),
        [
            ("cancer", 1, "tumour"),
            ("tumour", 1, "cancer"),
            ("tumour", 2, "melanoma"),
            ("melanoma", 1, "tumour"),
        ],
    )


def test_neighbour_index_has_high_recall(spark):
    rng = np.random.default_rng(0)
    points = np.repeat(rng.normal(size=(30, 16)), 20, axis=0) + rng.normal(
        0, 0.4, (600, 16)
    )
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    vectors_df = spark.createDataFrame(
        [
            (str(key), list(range(16)), point.tolist())
            for key, point in enumerate(points)
        ],
        "key string, dims array<int>, weights array<double>",
    )
    result = NeighbourIndex(materialize(vectors_df)).nearest(3)
    nearest = np.argsort(-points @ points.T)[:, 1:4]
    expected = {
        (str(key), str(i)) for key, neighbours in enumerate(nearest) for i in neighbours
    }
    assert len(
        expected & set(result.select("key", "neighbour").collect())
    ) >= 0.95 * len(expected)


def make_sparse_vectors_df(spark, points):
    rows = [
        (f"{key:04d}", np.flatnonzero(point).tolist(), point[point != 0].tolist())
        for key, point in enumerate(points)
    ]
    schema = "key string, dims array<int>, weights array<double>"
    return materialize(spark.createDataFrame(rows, schema))


def test_identical_vectors_are_neighbours_despite_larger_weights_in_every_dimension(
    either_spark,
):
    points = np.vstack([np.full((2, 4), 0.5), np.repeat(np.eye(4), 60, axis=0)])
    result = NeighbourIndex(make_sparse_vectors_df(either_spark, points)).nearest(5)
    assert_same_rows(
        result.filter("key < '0002' AND place = 1")
        .select("key", "neighbour", "cosine")
        .collect(),
        [("0000", "0001", 1.0), ("0001", "0000", 1.0)],
    )


@pytest.mark.parametrize("n_points", [0, 1, 5, 1200])
def test_neighbours_and_tie_breaking_match_brute_force(either_spark, n_points):
    rng = np.random.default_rng(0)
    points = np.zeros((n_points, 300))
    frequencies = 1 / np.arange(1, 301)
    for point in points:
        dims = rng.choice(300, 4, replace=False, p=frequencies / frequencies.sum())
        point[dims] = rng.choice([-1, 1], 4) * np.array([0.1, 0.5, 0.5, 0.7])
    cosines = np.round(points @ points.T - np.eye(n_points), 6)
    expected = [
        (f"{key:04d}", f"{neighbour:04d}", similarities[neighbour], rank)
        for key, similarities in enumerate(cosines)
        for rank, neighbour in enumerate(
            np.argsort(-similarities, kind="stable")[:5], 1
        )
        if similarities[neighbour] > 0
    ]
    result = NeighbourIndex(make_sparse_vectors_df(either_spark, points)).nearest(5)
    assert sorted(
        result.select("key", "neighbour", "cosine", "place").collect()
    ) == sorted(expected)


@pytest.mark.parametrize("n_groups", [25, 100])
def test_neighbour_search_probes_few_blocks_when_all_vectors_share_a_dimension(
    spark, n_groups
):
    rng = np.random.default_rng(0)
    points = np.zeros((16 * n_groups, 2 * n_groups + 1))
    for i, point in enumerate(points):
        group_dims = [i // 16, i // 16 + n_groups][:: 1 if i % 2 else -1]
        point[[*group_dims, -1]] = np.array([0.7, 0.6, 0.3]) + rng.uniform(0, 0.09, 3)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    index = NeighbourIndex(make_sparse_vectors_df(spark, points), block_rows=8)
    assert index.plan_visits(5)[1].count() == len(points)
    fifth_cosines = np.sort(points @ points.T, axis=1)[:, -6]
    actual = index.nearest(5).filter("place = 5").orderBy("key").collect()
    assert [row.cosine for row in actual] == pytest.approx(fifth_cosines, abs=1e-6)


def test_neighbour_search_does_not_replicate_unclustered_vectors_in_shuffle(spark):
    rng = np.random.default_rng(0)
    points = np.zeros((240, 400))
    for point, size in zip(points, [20, 100, 300] * 80):
        point[rng.choice(400, size, replace=False)] = rng.normal(size=size)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    result = NeighbourIndex(
        make_sparse_vectors_df(spark, points), block_rows=16
    ).nearest(5)
    nearest = np.argsort(-points @ points.T)[:, 1:6]
    expected = {
        (f"{key:04d}", f"{i:04d}")
        for key, neighbours in enumerate(nearest)
        for i in neighbours
    }
    assert {(row.key, row.neighbour) for row in result.collect()} == expected
    assert count_shuffled_rows(result, "weights") <= len(points)
    assert count_shuffled_rows(result, "neighbour") <= 30 * len(points)


def test_disease_neighbours_have_high_recall_on_large_sample(spark, data_dir, tmp_path):
    large_sample_dir = f"{data_dir}/sf0.1"
    result = models.disease_embedding_neighbours(
        spark, large_sample_dir, output_dir=str(tmp_path)
    )
    cosines = group_by_key(result.select("disease", "cosine").collect())
    vectors = read_stored_table(spark, tmp_path, "disease_vectors")
    assert len(vectors) > 5000
    row_indices = np.repeat(
        np.arange(len(vectors)), [len(vector.dims) for vector in vectors]
    )
    dims, weights = (
        np.concatenate([vector[field] for vector in vectors]) for field in (1, 2)
    )

    hits = []
    for i in range(0, len(vectors), 10):
        dense = np.bincount(vectors[i].dims, vectors[i].weights, dims.max() + 1)
        fifth_cosine = np.sort(
            np.delete(np.bincount(row_indices, dense[dims] * weights), i)
        )[-5]
        hits.append(
            sum(cosine > fifth_cosine - 1e-5 for cosine in cosines[vectors[i].key])
        )
    assert np.mean(hits) / 5 >= 0.95
    (metrics,) = read_stored_table(spark, tmp_path, "neighbour_quality")
    assert metrics.recall == pytest.approx(np.mean(hits) / 5, abs=0.02)

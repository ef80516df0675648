"""Queries that train models or use them in place of the lexicons to mine papers."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nosomine.concurrency import run_concurrently
from nosomine.learning import annotators, embeddings, ranker, recommender, saved, topics
from nosomine.learning.neighbours import NeighbourIndex
from nosomine.learning.suffix_models import load_suffix_recognizer, load_suffix_tagger
from nosomine.learning.word_classifier import WordClassifier
from nosomine.operators.miner import Miner, TextPreprocessor
from nosomine.operators.plugins import (
    EntityModel,
    TagModel,
    plugged_recognizer,
    plugged_tagger,
)
from nosomine.operators.text import WordForms
from nosomine.plans.corpus import Corpus
from nosomine.plans.reports import write_study_outputs
from nosomine.plans.study import Study
from nosomine.settings import DEFAULTS, Settings
from nosomine.sinks.tables import publish, write_metrics
from nosomine.storage import materialize, resolve_output_folder


def plugged_model_candidates(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    load_tagger: Callable[[], TagModel] = load_suffix_tagger,
    load_recognizer: Callable[[], EntityModel] = load_suffix_recognizer,
) -> DataFrame:
    """Build each gene's candidate list using a caller-supplied tagger and entity model."""
    corpus = Corpus(spark, data_dir, settings)
    preprocessor = TextPreprocessor(
        corpus.word_lists, plugged_tagger(load_tagger), settings
    )
    miner = Miner(preprocessor, plugged_recognizer(load_recognizer))
    return Study(corpus, find_mentions=miner.mentions).candidates.drop("slot")


def learned_pos_tagger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a context-aware part-of-speech tagger and tag the held-out sentences.

    Writes the model ``tagger`` and the table ``tagger_quality``.
    """
    folder = resolve_output_folder(spark, output_dir)
    train_df, test_df = annotators.train_test_split_sentences(
        Corpus(spark, data_dir).sentences
    )
    WordClassifier.train(train_df, "tag").save(spark, f"{folder}/tagger")
    predictions = WordClassifier.load(spark, f"{folder}/tagger").predict(
        test_df, "predicted_tag"
    )
    write_metrics(annotators.tag_accuracy(predictions), folder, "tagger_quality")
    return predictions.select("sentence_id", "pos", "token", "predicted_tag")


def learned_entity_tagger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a named entity recognizer for diseases and chemicals, and label the held-out sentences.

    Writes the model ``recognizer`` and the table ``recognizer_quality``.
    """
    folder = resolve_output_folder(spark, output_dir)
    train_df, test_df = annotators.train_test_split_sentences(
        Corpus(spark, data_dir).sentences
    )
    annotators.train_recognizer(train_df).save(spark, f"{folder}/recognizer")
    model = WordClassifier.load(spark, f"{folder}/recognizer")
    predictions = annotators.predict_entities(model, test_df)
    write_metrics(annotators.disease_f1(predictions), folder, "recognizer_quality")
    return predictions.select("sentence_id", "pos", "token", "predicted_entity")


def learned_model_report(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    gene_ids: Sequence[str] | None = None,
) -> DataFrame:
    """Build the association report with a tagger and recognizer trained on all labelled sentences.

    Neither lexicon is required. Writes the outputs of ``association_report`` and the models
    ``tagger`` and ``recognizer``.
    """
    corpus = Corpus(spark, data_dir, settings)
    folder = resolve_output_folder(spark, output_dir)
    tagger = WordClassifier.train(
        annotators.explode_sentence_words(corpus.sentences), "tag"
    )
    preprocessor = TextPreprocessor(
        corpus.word_lists, annotators.as_tagger(tagger), settings
    )
    recognizer = _fit_recognizer(preprocessor, corpus.sentences)
    forms = WordForms(corpus.table("word_lists"))
    models = (tagger, recognizer)
    miner = annotators.ModelBasedMiner(
        preprocessor, annotators.as_recognizer(recognizer), forms, models
    )
    study = Study(
        corpus, corpus.genes_to_report(gene_ids), find_mentions=miner.mentions
    )
    report, _, _ = run_concurrently(
        spark,
        lambda: write_study_outputs(study, folder),
        lambda: tagger.save(spark, f"{folder}/tagger"),
        lambda: recognizer.save(spark, f"{folder}/recognizer"),
    )
    return report


def saved_model_report(
    spark: SparkSession,
    data_dir: str,
    tagger_dir: str,
    recognizer_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    gene_ids: Sequence[str] | None = None,
) -> DataFrame:
    """Build the association report with a saved tagger and recognizer.

    The models can be trained by this package or supplied by the caller. No training or lexicons are
    required. Writes the outputs of ``association_report``.
    """
    tagger = saved.load_tagger(spark, tagger_dir)
    recognizer = saved.load_recognizer(spark, recognizer_dir)
    corpus = Corpus(spark, data_dir, settings)
    miner = Miner(TextPreprocessor(corpus.word_lists, tagger, settings), recognizer)
    study = Study(
        corpus, corpus.genes_to_report(gene_ids), find_mentions=miner.mentions
    )
    return write_study_outputs(study, output_dir)


def new_disease_name_discovery(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank the out-of-lexicon disease names that a trained recognizer finds in the papers."""
    corpus = Corpus(spark, data_dir, settings)
    recognizer = annotators.as_recognizer(
        _fit_recognizer(corpus.reader, corpus.sentences)
    )
    mentions = Miner(corpus.reader, recognizer).mentions(corpus.papers)
    return annotators.rank_out_of_lexicon_names(mentions, corpus.miner)


def learned_confirmation_ranker(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Train a model to predict whether a finding is confirmed, and score held-out genes' findings.

    Writes the tables ``ranker_weights`` (the model) and ``ranker_quality``.
    """
    corpus = Corpus(spark, data_dir, settings)
    folder = resolve_output_folder(spark, output_dir)
    examples = ranker.build_labelled_features(
        corpus.evidence_with_totals, corpus.curated_names, settings.threshold
    )
    weights = ranker.fit_weights(examples.filter("NOT is_held_out"))
    publish(_single_row_df(spark, weights), folder, "ranker_weights")
    scored = ranker.add_probability(examples.filter("is_held_out"), weights)
    scored = materialize(
        scored.select("gene_id", "disease", "is_confirmed", "probability")
    )
    metrics = {"area_under_curve": ranker.area_under_curve(scored)}
    write_metrics(_single_row_df(spark, metrics), folder, "ranker_quality")
    return scored


def learned_disease_recommender(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    held_out_from: int = 2024,
) -> DataFrame:
    """Predict the ten diseases that curators will most likely add to each gene next.

    Associations from the year ``held_out_from`` onward are used only for evaluation. Writes the
    model as the tables ``gene_factors`` and ``disease_factors``, and the hit counts as
    ``recommender_quality``.
    """
    folder = resolve_output_folder(spark, output_dir)
    associations = Corpus(spark, data_dir).curated_with("disease_id", "first_year")
    train_df, test_df = recommender.split_claims(associations, held_out_from)
    model = recommender.factorize(train_df)
    factors = recommender.Factors(
        publish(model.genes, folder, "gene_factors"),
        publish(model.diseases, folder, "disease_factors"),
    )
    recommendations = materialize(recommender.recommend(factors))
    hits = recommender.hit_counts(recommendations, test_df, factors)
    write_metrics(hits, folder, "recommender_quality")
    return recommendations


def paper_topics(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit a 20-topic model to the corpus so that a gene's papers can be browsed by topic.

    Writes the tables ``topic_words`` and ``topic_agreement``.
    """
    corpus = Corpus(spark, data_dir, settings)
    folder = resolve_output_folder(spark, output_dir)
    model = topics.fit_topics(corpus.reader.content(corpus.papers))
    publish(model.words, folder, "topic_words")
    write_metrics(
        topics.compute_topic_agreement(model.papers, corpus.links),
        folder,
        "topic_agreement",
    )
    return model.papers


def disease_embedding_neighbours(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Return each mined disease's five nearest neighbours in embedding space as synonym candidates.

    Writes the tables ``disease_vectors`` and ``neighbour_quality`` (the search recall).
    """
    corpus = Corpus(spark, data_dir, settings)
    folder = resolve_output_folder(spark, output_dir)
    counts = embeddings.context_counts(
        corpus.papers, corpus.miner, corpus.generic_terms
    )
    vectors = publish(embeddings.embed(counts), folder, "disease_vectors")
    index = NeighbourIndex(vectors)
    neighbours = materialize(index.nearest(5))
    write_metrics(index.recall(neighbours, 5), folder, "neighbour_quality")
    return embeddings.find_synonym_candidates(neighbours)


def _fit_recognizer(
    preprocessor: TextPreprocessor, sentences: DataFrame
) -> WordClassifier:
    words = annotators.apply_tag_filter(
        annotators.explode_sentence_words(sentences), preprocessor
    )
    return annotators.train_recognizer(words)


def _single_row_df(
    spark: SparkSession, numbers: Mapping[str, float | None]
) -> DataFrame:
    columns = (
        F.lit(value).cast("double").alias(name) for name, value in numbers.items()
    )
    return spark.sql("SELECT 1").select(*columns)

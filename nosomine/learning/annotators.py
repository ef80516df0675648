"""A part-of-speech (POS) tagger and a named entity recognizer trained on hand-labelled sentences."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nosomine.functions.arrays import counts_to_offsets, run_offsets
from nosomine.functions.text import deduplicate_words
from nosomine.learning.word_classifier import (
    WordClassifier,
    label_texts,
    with_adjacent_tokens,
)
from nosomine.operators.entities import merge_adjacent_words
from nosomine.operators.miner import Miner, TextPreprocessor, Transform
from nosomine.operators.ranking import number_rows
from nosomine.operators.text import WordForms, filter_by_tags
from nosomine.storage import materialize

ENTITY_LABELS = ("O", "B-DISEASE", "I-DISEASE", "B-CHEMICAL", "I-CHEMICAL")

# Approximate number of words per inference batch. A paper is never split across batches.
_WORDS_PER_BATCH = 100_000


def train_test_split_sentences(sentences: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return word-level train and test sets, holding out every fifth sentence for testing."""
    is_held_out = "sentence_id % 5 = 0"
    return (
        explode_sentence_words(sentences.filter(f"NOT {is_held_out}")),
        explode_sentence_words(sentences.filter(is_held_out)),
    )


def explode_sentence_words(sentences: DataFrame) -> DataFrame:
    """Return one row per non-null token, with its position ``pos``, labels and adjacent tokens."""
    return (
        sentences.selectExpr("sentence_id", "words", "posexplode(words) AS (at, word)")
        .filter("word.token IS NOT NULL")
        .selectExpr(
            "sentence_id",
            "at + 1 AS pos",
            "word.*",
            "coalesce(get(words, at - 1).token, '') AS before",
            "coalesce(get(words, at + 1).token, '') AS after",
        )
    )


def apply_tag_filter(words: DataFrame, preprocessor: TextPreprocessor) -> DataFrame:
    """Apply the preprocessor's POS filter so that the words match a recognizer's inference input.

    If an entity's first word is dropped, its next word is relabelled from ``I-`` to ``B-``.
    """
    window = "OVER (PARTITION BY paper_id ORDER BY seq)"
    tokens = words.selectExpr(
        "sentence_id AS paper_id", "0 AS field", "pos AS seq", "token", "entity"
    ).selectExpr("*", f"count_if(NOT startswith(entity, 'I-')) {window} AS name_no")
    filtered = filter_by_tags(
        preprocessor.tagger(tokens), preprocessor.settings.kept_tags
    )
    entity = f"IF(lag(name_no) {window} = name_no, entity, replace(entity, 'I-', 'B-')) AS entity"
    return materialize(
        with_adjacent_tokens(filtered, "paper_id", "seq").selectExpr(
            "token", "before", "after", entity
        )
    )


def train_recognizer(words: DataFrame) -> WordClassifier:
    """Train a classifier that predicts BIO entity labels."""
    return WordClassifier.train(
        words.filter(F.col("entity").isin(*ENTITY_LABELS)), "entity"
    )


def predict_entities(model: WordClassifier, words: DataFrame) -> DataFrame:
    """Add ``predicted_entity`` to each word, converting orphan ``I-`` labels to ``B-``."""
    window = "OVER (PARTITION BY sentence_id ORDER BY pos)"
    return model.predict(words, "guess").selectExpr(
        *words.columns,
        f"""CASE WHEN guess IS NULL OR guess = 'O' THEN 'O'
                 WHEN lag(pos) {window} = pos - 1
                      AND substr(lag(guess) {window}, 3) = substr(guess, 3) THEN guess
                 ELSE 'B-' || substr(guess, 3)
            END AS predicted_entity""",
    )


def tag_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute the accuracy of ``predicted_tag`` over labelled words."""
    return predictions.filter("tag IS NOT NULL").selectExpr(
        "count(*) AS n_words", "avg(int(tag <=> predicted_tag)) AS accuracy"
    )


def disease_f1(predictions: DataFrame) -> DataFrame:
    """Compute word-level precision, recall and F1 of ``predicted_entity`` for disease labels."""
    actual = "endswith(entity, '-DISEASE')"
    predicted = "endswith(predicted_entity, '-DISEASE')"
    true_positives = f"count_if({actual} AND {predicted})"
    return predictions.filter("entity IS NOT NULL").selectExpr(
        "count(*) AS n_words",
        f"try_divide({true_positives}, count_if({predicted})) AS precision",
        f"try_divide({true_positives}, count_if({actual})) AS recall",
        f"try_divide(2 * {true_positives}, count_if({predicted}) + count_if({actual})) AS f1",
    )


def as_tagger(model: WordClassifier) -> Transform:
    """Wrap a model as a ``TextPreprocessor`` tagger. Titles and abstracts are tagged separately."""

    def tag(tokens: DataFrame) -> DataFrame:
        with_context = with_adjacent_tokens(tokens, "paper_id, field", "seq")
        return model.predict(with_context, "tag").drop("before", "after")

    return tag


def as_recognizer(model: WordClassifier) -> Transform:
    """Wrap a model as a ``Miner`` recognizer. Unlike the lexicon, it separates adjacent entities."""

    def recognize(words: DataFrame) -> DataFrame:
        return merge_adjacent_words(
            model.predict(with_adjacent_tokens(words, "paper_id", "word_no"), "guess")
            .filter("guess != 'O'")
            .selectExpr(
                *words.columns,
                "substr(guess, 3) AS label",
                "startswith(guess, 'B') AS begins",
            )
        )

    return recognize


@dataclass(frozen=True)
class ModelBasedMiner(Miner):
    """A miner that applies both ``models``, the tagger and the recognizer, in the scan stage.

    Each paper contains the full context for its words, so no shuffle or sort is needed.
    """

    forms: WordForms
    models: tuple[WordClassifier, WordClassifier]

    def entities(self, papers: DataFrame) -> DataFrame:
        if not self.forms.is_small:
            return super().entities(papers)
        # Broadcast plain values so that workers can deserialize the models without this package.
        models = [(model.labels, model.weights) for model in self.models]
        broadcast_models = papers.sparkSession.sparkContext.broadcast(models)
        texts = self.forms.arrays(papers).selectExpr(
            "paper_id",
            "size(title_tokens) AS n_title",
            "title_tokens || abstract_tokens AS words",
        )
        return texts.mapInArrow(
            partial(
                _extract_entities, broadcast_models, self.reader.settings.kept_tags
            ),
            f"paper_id {texts.dtypes[0][1]}, label string, start_word int, n_words int,"
            " mention string",
        )


def _extract_entities(
    shared: Broadcast, tags: Sequence[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tagger, recognizer = (partial(label_texts, *model) for model in shared.value)
    for batch in batches:
        row_offsets = counts_to_offsets(batch["words"].value_lengths().to_numpy())
        for start, stop in pairwise(
            run_offsets(row_offsets[:-1] // _WORDS_PER_BATCH).tolist()
        ):
            papers = batch[start:stop]
            offsets = row_offsets[start : stop + 1] - row_offsets[start]
            tokens = papers["words"].flatten()
            field_offsets = np.append(
                offsets, offsets[:-1] + papers["n_title"].to_numpy()
            )
            tag_mask = pc.is_in(
                tagger(tokens, field_offsets), pa.array(tags, pa.string())
            )
            indices = np.flatnonzero(tag_mask.to_numpy(zero_copy_only=False))
            words = tokens.take(indices)
            offsets = np.searchsorted(indices, offsets)
            bio_tags = recognizer(words, offsets).fill_null("O")
            yield _names(papers["paper_id"], words, offsets, bio_tags)


def _names(
    paper_ids: pa.Array, words: pa.Array, offsets: np.ndarray, bio_tags: pa.Array
) -> pa.RecordBatch:
    """Merge a paper's adjacent same-label words into entity spans, splitting at each ``B-`` tag."""
    idx = np.flatnonzero(pc.not_equal(bio_tags, "O").to_numpy(zero_copy_only=False))
    labels = pc.utf8_slice_codeunits(bio_tags.take(idx), 2)
    paper_idx = np.searchsorted(offsets, idx, "right") - 1
    is_start = pc.starts_with(bio_tags.take(idx), "B").to_numpy(
        zero_copy_only=False, writable=True
    )
    label_changed = pc.not_equal(labels[1:], labels[:-1]).to_numpy(zero_copy_only=False)
    is_start[:1] = True
    is_start[1:] |= label_changed | (np.diff(idx) > 1) | (np.diff(paper_idx) > 0)
    bounds = np.flatnonzero(np.append(is_start, True)).astype(np.int32)
    starts = bounds[:-1]
    return pa.record_batch(
        {
            "paper_id": paper_ids.take(paper_idx[starts]),
            "label": labels.take(starts),
            "start_word": (idx - offsets[paper_idx] + 1)[starts].astype(np.int32),
            "n_words": np.diff(bounds),
            "mention": pc.binary_join(
                pa.ListArray.from_arrays(bounds, words.take(idx)), " "
            ),
        }
    )


def rank_out_of_lexicon_names(mentions: DataFrame, lexicon_miner: Miner) -> DataFrame:
    """Rank mentioned names that have no full lexicon match by paper count.

    ``partly_known`` is true when part of the name matches a disease in the lexicon.
    """
    name = deduplicate_words("mention").alias("name")
    counts_per_paper = mentions.groupBy(name, "paper_id").agg(F.expr("count(*) AS n"))
    names = materialize(
        counts_per_paper.groupBy("name").agg(
            F.expr("count(*) AS n_papers"),
            F.expr("sum(n) AS n_mentions"),
            F.expr("min(paper_id) AS example_paper_id"),
        )
    )
    name_tokens = names.selectExpr(
        "name AS paper_id", "posexplode(split(name, ' ')) AS (word_no, token)"
    )
    lexicon_matches = (
        lexicon_miner.mentions_in(name_tokens)
        .groupBy(F.expr("paper_id AS name"))
        .agg(F.expr("bool_or(mention = paper_id) AS is_whole"))
    )
    unmatched = names.join(lexicon_matches, "name", "left").filter(
        "is_whole IS NOT TRUE"
    )
    return number_rows(
        unmatched, [], ["-n_papers", "-n_mentions", "name"], "place"
    ).selectExpr(
        "name",
        "place",
        "n_papers",
        "n_mentions",
        "example_paper_id",
        "is_whole IS NOT NULL AS partly_known",
    )

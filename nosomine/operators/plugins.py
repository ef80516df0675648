"""Adapters for using custom Python models in place of the lexicons.

A model is passed as a picklable, zero-argument loader. Each task loads the model once and runs
batch inference, so large weights are neither serialized with the plan nor loaded per row.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nosomine.operators.miner import Transform

TagModel = Callable[[list[list[str]]], Iterable[Sequence[str]]]
"""Takes token lists, one per title or abstract, and returns one tag per token."""

EntityModel = Callable[[list[str]], Iterable[Iterable[tuple[int, int, str]]]]
"""Takes texts and returns the character spans of each as (start, exclusive end, label)."""

_ENTITY_FIELDS = [
    ("paper_id", pa.string()),
    ("label", pa.string()),
    ("start_word", pa.int32()),
    ("n_words", pa.int32()),
    ("mention", pa.string()),
]


def plugged_tagger(load_model: Callable[[], TagModel]) -> Transform:
    """Build a ``TextPreprocessor`` tagger that runs the model on titles and abstracts separately."""

    @F.arrow_udf("array<string>")
    def predict_tags(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = load_model()
        for batch in batches:
            token_lists = batch.to_pylist()
            tags = [list(field_tags) for field_tags in model(token_lists)]
            if list(map(len, tags)) != list(map(len, token_lists)):
                raise ValueError("The tag model must return exactly one tag per token")
            yield pa.array(tags, pa.list_(pa.string()))

    def tag_tokens(tokens: DataFrame) -> DataFrame:
        return (
            tokens.groupBy("paper_id", "field")
            .agg(F.expr("sort_array(collect_list(struct(seq, token))).token AS token"))
            .withColumn("tag", predict_tags("token"))
            .selectExpr(
                "paper_id", "field", "posexplode(arrays_zip(token, tag)) AS (seq, word)"
            )
            .select("paper_id", "field", "seq", "word.*")
        )

    return tag_tokens


def plugged_recognizer(load_model: Callable[[], EntityModel]) -> Transform:
    """Build a ``Miner`` entity recognizer that runs the model on each paper's space-joined tokens."""

    def predict_entities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model()
        for batch in batches:
            paper_ids, texts = batch["paper_id"].to_pylist(), batch["text"].to_pylist()
            entities = [
                (paper_id, *entity)
                for paper_id, text, spans in zip(
                    paper_ids, texts, model(texts), strict=True
                )
                for entity in _to_word_spans(text, spans)
            ]
            yield pa.RecordBatch.from_struct_array(
                pa.array(entities, pa.struct(_ENTITY_FIELDS))
            )

    def recognize_entities(words: DataFrame) -> DataFrame:
        ordered_tokens_sql = "sort_array(collect_list(struct(word_no, token))).token"
        texts = words.groupBy("paper_id").agg(
            F.expr(f"concat_ws(' ', {ordered_tokens_sql}) AS text")
        )
        return texts.mapInArrow(
            predict_entities,
            "paper_id string, label string, start_word int, n_words int, mention string",
        )

    return recognize_entities


def _to_word_spans(
    text: str, spans: Iterable[tuple[int, int, str]]
) -> Iterator[tuple[str, int, int, str]]:
    """Convert character spans to (label, 1-based start word, word count, mention text)."""
    word_no, prev_start = 1, 0
    for start, end, label in sorted(spans):
        word_no += text.count(" ", prev_start, start)
        prev_start = start
        yield label, word_no, text.count(" ", start, end) + 1, text[start:end]

"""Build disease embeddings from mention contexts and find synonym candidates among neighbours."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nosomine.functions.similarity import normalize_name
from nosomine.learning.vectors import build_unit_vectors
from nosomine.operators.entities import GenericTermFilter
from nosomine.operators.joins import fan_out, join_by_paper, join_lookup
from nosomine.operators.matching import with_form_features, score_forms
from nosomine.operators.miner import Miner
from nosomine.storage import materialize

N_DIMS = 1 << 18


def context_counts(
    papers: DataFrame,
    miner: Miner,
    generic_terms: GenericTermFilter,
    window_size: int = 10,
) -> DataFrame:
    """Count the co-occurrences ``n`` of each ``disease`` and context ``word``.

    The context window covers ``window_size`` content words on each side of a mention.
    """
    texts = (
        miner.reader.content(papers)
        .groupBy("paper_id")
        .agg(
            F.expr("sort_array(collect_list(struct(field, seq, token))).token AS words")
        )
    )
    texts = fan_out(materialize(texts), "paper_id")
    words = texts.selectExpr("paper_id", "posexplode(words) AS (at, token)").selectExpr(
        "paper_id", "at + 1 AS word_no", "token"
    )
    left_size = f"least({window_size}, start_word - 1)"
    left_context = f"slice(words, start_word - {left_size}, {left_size})"
    right_context = (
        f"slice(words, start_word + size(split(mention, ' ')), {window_size})"
    )
    return (
        join_by_paper(generic_terms.specific_diseases(miner.mentions_in(words)), texts)
        .selectExpr("disease", f"explode({left_context} || {right_context}) AS word")
        .groupBy("disease", "word")
        .agg(F.expr("count(*) AS n"))
    )


def embed(counts: DataFrame) -> DataFrame:
    """Build a unit-length embedding for each disease from its word co-occurrence counts.

    Words are weighted by smoothed pointwise mutual information (PMI). Signed feature hashing bounds
    the vector size while approximately preserving cosine similarity.
    """
    counts = materialize(counts)
    word_totals = materialize(counts.groupBy("word").agg(F.expr("sum(n) AS n_word")))
    disease_totals = materialize(
        counts.groupBy("disease").agg(F.expr("sum(n) AS n_disease"))
    )
    ((total,),) = word_totals.selectExpr("coalesce(sum(n_word), 0)").collect()
    pmi_weight = f"log1p(n) * log1p({total}D * n / n_word / n_disease)"
    entries = (
        join_lookup(
            join_lookup(counts, word_totals, ["word"]), disease_totals, ["disease"]
        )
        .groupBy(F.expr("disease AS key"), F.expr(f"pmod(hash(word), {N_DIMS}) AS dim"))
        .agg(
            F.expr(
                f"sum(bigint(1e6 * sign(xxhash64(word)) * {pmi_weight})) / 1e6 AS weight"
            )
        )
    )
    return build_unit_vectors(entries)


def find_synonym_candidates(neighbours: DataFrame) -> DataFrame:
    """Return each disease's nearest embedding neighbours with a name similarity score.

    A high ``cosine`` with a low token-set ``spelling_score`` indicates a candidate synonym that
    fuzzy name matching would miss.
    """
    pairs = neighbours.withColumnRenamed("key", "disease")
    pairs = pairs.withColumns(
        {"form_a": normalize_name("disease"), "form_b": normalize_name("neighbour")}
    )
    pair_features = with_form_features(with_form_features(pairs, "_a"), "_b")
    scored = score_forms(pair_features, ["disease", "place", "neighbour", "cosine"])
    return scored.withColumnRenamed("score", "spelling_score")

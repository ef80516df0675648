"""Fuzzy-match two vocabularies of names without a cross join.

Two names can reach a token-set score in two ways, each covered by a prefix-filtered join (see
``overlap``): their shared words make up most of one name, or their character similarity guarantees
a minimum number of shared q-grams (Ukkonen 1992). Candidate pairs are then scored exactly.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nosomine.functions.similarity import (
    passes_letter_filter,
    min_ratio_for_score,
    overlap_upper_bound,
    normalize_name,
    set_signature,
)
from nosomine.functions.subsequence import lcs_length
from nosomine.operators.counting import sum_by
from nosomine.operators.joins import (
    join_pair_details,
    fan_out,
    fits_broadcast,
    join_lookup,
    join_tiled,
    suffix_columns,
)
from nosomine.operators.matching import with_form_features, score_forms, fuzzy_join
from nosomine.operators.overlap import with_remaining_weight
from nosomine.storage import materialize

_SIGNATURE_WIDTH = 3
_LENGTH_BAND_RATIO = 1.15

# Names whose bigram sets have a Jaccard similarity of 0.5 collide with 98% probability.
_BANDS, _BAND_WIDTH = 64, 4


def search_names(
    diseases: DataFrame, names: DataFrame, threshold: int, exact: bool = True
) -> DataFrame:
    """Return the (``disease``, ``disease_name``) pairs whose ``score`` is at least ``threshold``.

    With ``exact=False``, character-level candidates come from MinHash LSH on character bigrams,
    where unrelated names rarely collide. This misses a few pairs, but scores are still exact.
    """
    texts = diseases.selectExpr("disease AS text", "true AS is_left").union(
        names.selectExpr("disease_name AS text", "false AS is_left")
    )
    texts = materialize(texts.distinct().withColumn("form", normalize_name("text")))
    forms = index_forms(
        texts.filter("form != ''")
        .groupBy("form")
        .agg(
            F.expr("bool_or(is_left) AS is_left"),
            F.expr("bool_or(NOT is_left) AS is_right"),
        )
    )
    min_ratio = min_ratio_for_score(threshold)
    if exact:
        # Unlike longer q-grams, padded bigrams are invariant to word order.
        gram_candidates = _gram_overlap_candidates(
            forms, min_ratio, _choose_gram_width(min_ratio, widest=2)
        )
    else:
        gram_candidates = (
            find_band_collisions(forms)
            .filter(passes_letter_filter(min_ratio))
            .select("owner_a", "owner_b")
        )
    candidates = _word_overlap_candidates(forms, min_ratio).union(gram_candidates)
    scored = score_forms(_with_forms(candidates, forms), ["form_a", "form_b"])
    matches = materialize(scored.filter(f"score >= {threshold}"))
    left = texts.filter("is_left").selectExpr("form AS form_a", "text AS disease")
    right = texts.filter("NOT is_left").selectExpr(
        "form AS form_b", "text AS disease_name"
    )
    matches = join_lookup(join_lookup(matches, left, ["form_a"]), right, ["form_b"])
    return matches.select("disease", "disease_name", "score")


def find_similar_spellings(forms: DataFrame, min_ratio: float) -> DataFrame:
    """Return unique pairs of distinct forms (``form_a``, ``form_b``) with LCS ratio >= ``min_ratio``."""
    forms = index_forms(forms.selectExpr("form", "true AS is_left", "true AS is_right"))
    candidates = _gram_overlap_candidates(
        forms, min_ratio, _choose_gram_width(min_ratio, widest=3), one_way=True
    )
    return (
        _with_forms(candidates, forms)
        .select("form_a", "form_b", lcs_length("form_a", "form_b").alias("aligned"))
        .filter(f"2 * aligned / (length(form_a) + length(form_b)) >= {min_ratio}D")
        .drop("aligned")
    )


def confirm_findings(
    findings: DataFrame,
    names: DataFrame,
    threshold: int,
    max_direct_pairs: int = 100_000_000,
) -> DataFrame:
    """Fuzzy-join each gene's findings to its curated names, keeping ``score`` >= ``threshold``.

    Most genes have few findings and names, so these are compared directly. Skewed genes with more
    than ``max_direct_pairs`` combinations use the indexed search instead.
    """
    gene_counts = sum_by(
        "gene_id",
        findings.selectExpr("gene_id", "1D AS n_findings"),
        names.selectExpr("gene_id", "1D AS n_names"),
    )
    skewed_genes = materialize(
        gene_counts.filter(f"n_findings * n_names > {max_direct_pairs}").select(
            "gene_id"
        )
    )
    if skewed_genes.isEmpty():
        return fuzzy_join(findings, names, ["gene_id"], threshold=threshold)

    can_broadcast = fits_broadcast(skewed_genes)
    regular_findings, regular_names, skewed_findings, skewed_names = (
        join_lookup(df, skewed_genes, ["gene_id"], how, can_broadcast)
        for how in ("left_anti", "left_semi")
        for df in (findings, names)
    )
    name_matches = materialize(search_names(skewed_findings, skewed_names, threshold))
    candidates = join_tiled(skewed_findings, name_matches, ["disease"])
    indexed_matches = join_lookup(candidates, skewed_names, ["gene_id", "disease_name"])
    direct_matches = fuzzy_join(
        regular_findings, regular_names, ["gene_id"], threshold=threshold
    )
    return direct_matches.unionByName(indexed_matches)


def find_band_collisions(forms: DataFrame) -> DataFrame:
    """Pair left and right indexed forms, with one row per MinHash band in which they collide."""
    bigrams_sql = (
        "transform(sequence(1, length + 1), at -> substr(' ' || form || ' ', at, 2))"
    )
    minhashes_sql = ", ".join(
        f"min(xxhash64(gram, band, {row}))" for row in range(_BAND_WIDTH)
    )
    form_cols = ["owner", "length", "letters", "is_left", "is_right"]
    buckets = materialize(
        fan_out(forms, "owner")
        .selectExpr(*form_cols, f"explode({bigrams_sql}) AS gram")
        .selectExpr(*form_cols, "xxhash64(gram) AS gram")
        .selectExpr("*", f"explode(sequence(1, {_BANDS})) AS band")
        .groupBy(*form_cols, "band")
        .agg(F.expr(f"xxhash64({minhashes_sql}) AS bucket"))
    )
    left, right = (
        suffix_columns(
            buckets.filter(side).select("bucket", *form_cols[:3]), suffix, ["bucket"]
        )
        for side, suffix in (("is_left", "a"), ("is_right", "b"))
    )
    return join_tiled(left, right, ["bucket"])


def index_forms(forms: DataFrame) -> DataFrame:
    """Add matching features and a numeric surrogate key for joins, ``owner``, to distinct forms."""
    forms_with_ids = fan_out(forms, "form").selectExpr(
        "*", "monotonically_increasing_id() AS owner"
    )
    return materialize(with_form_features(forms_with_ids))


def _with_forms(pairs: DataFrame, forms: DataFrame) -> DataFrame:
    distinct_pairs = fan_out(pairs.distinct(), F.xxhash64("owner_a", "owner_b"))
    return join_pair_details(distinct_pairs, forms.drop("is_left", "is_right"), "owner")


def _min_shared_gram_fraction(min_ratio: float, width: int) -> float:
    """Return the coefficient ``c`` of the q-gram overlap lower bound for ``min_ratio``.

    Matching texts share at least ``c * (length_a + length_b) + width - 1`` q-grams: the common
    subsequence has one per character, and each unaligned character breaks up to ``width - 1``.
    """
    return (2 * width - 1) * min_ratio / 2 - (width - 1)


def _choose_gram_width(min_ratio: float, widest: int) -> int:
    """Return the largest q-gram width whose overlap bound is still selective enough to filter on."""
    widths = range(2, widest + 1)
    return max(
        (
            width
            for width in widths
            if _min_shared_gram_fraction(min_ratio, width) > 0.1
        ),
        default=1,
    )


def _word_overlap_candidates(forms: DataFrame, min_ratio: float) -> DataFrame:
    """Return candidate pairs whose shared words may reach ``min_ratio`` against either full form."""
    words = forms.selectExpr(
        "owner", "length", "is_left", "is_right", "explode(split(form, ' ')) AS item"
    )
    words = materialize(
        with_remaining_weight(words, weight="length(item) + 1").selectExpr(
            "*",
            f"2 * (remaining - 1) >= {min_ratio}D * (remaining - 1 + length) - 1e-9 AS in_prefix",
        )
    )

    def explode_sides(df: DataFrame, owner_alias: str, is_covered: bool) -> DataFrame:
        sides_sql = f"array_compact(array(IF(is_left, {is_covered}, NULL), IF(is_right, {not is_covered}, NULL)))"
        return df.selectExpr(
            f"owner AS {owner_alias}",
            "item",
            f"explode({sides_sql}) AS left_is_covered",
        )

    covered = explode_sides(words.filter("in_prefix"), "covered", is_covered=True)
    covering = explode_sides(words, "covering", is_covered=False)
    return join_tiled(covered, covering, ["item", "left_is_covered"]).selectExpr(
        "IF(left_is_covered, covered, covering) AS owner_a",
        "IF(left_is_covered, covering, covered) AS owner_b",
    )


def build_gram_prefixes(forms: DataFrame, min_ratio: float, width: int) -> DataFrame:
    """Return each form's prefix (rarest) q-grams, with the range of match lengths each applies to."""
    padding = " " * (width - 1)
    n_padding = width - 1
    min_fraction = _min_shared_gram_fraction(min_ratio, width)
    gram_sql = f"substr('{padding}' || form || '{padding}', at, {width})"
    grams = (
        forms.selectExpr(
            "* EXCEPT (form, words)",
            f"length + {n_padding} AS size",
            f"transform(sequence(1, length + {n_padding}), at -> hash({gram_sql})) AS grams",
        )
        .withColumns(set_signature("grams", _SIGNATURE_WIDTH))
        .selectExpr("* EXCEPT (grams)", "explode_outer(grams) AS item")
    )
    max_length_ratio = (2 - min_ratio) / min_ratio
    return materialize(
        with_remaining_weight(grams)
        .selectExpr(
            "* EXCEPT (remaining)",
            f"int(ceil(length / {max_length_ratio}D - 1e-9)) AS shortest",
            f"""int(least(length * {max_length_ratio}D, (remaining - {n_padding}) / {min_fraction}D - length) + 1e-9)
                AS longest""",
        )
        .filter("shortest <= longest")
    )


def _gram_overlap_candidates(
    forms: DataFrame, min_ratio: float, width: int, one_way: bool = False
) -> DataFrame:
    """Return candidate pairs that may share the number of q-grams required by ``min_ratio``.

    The join key is (q-gram, length band): a right form emits a q-gram only for the lengths at which
    it is in the prefix. For a self-join, ``one_way`` emits each pair in one direction only.
    """

    def length_band_sql(length_sql: str) -> str:
        return f"int(log({_LENGTH_BAND_RATIO}D, {length_sql}))"

    min_fraction = _min_shared_gram_fraction(min_ratio, width)
    prefixes = build_gram_prefixes(forms, min_ratio, width)
    left = prefixes.filter("is_left")
    right = prefixes.filter("is_right")
    max_length_sql, pair_filter = "longest", "true"
    if one_way:
        left = left.filter("length <= longest")
        max_length_sql = "least(length, longest)"
        pair_filter = "length_a < length_b OR length_a = length_b AND owner_a < owner_b"
    projection = "* EXCEPT (is_left, is_right, shortest)"
    join_keys = ["item", "band"]
    band_range_sql = (
        f"sequence({length_band_sql('shortest')}, {length_band_sql(max_length_sql)})"
    )
    left = left.selectExpr(projection, f"{length_band_sql('length')} AS band")
    right = right.selectExpr(projection, f"explode({band_range_sql}) AS band")
    min_overlap = F.expr(
        f"{min_fraction}D * (length_a + length_b) + {width - 1} - 1e-9"
    )
    return (
        join_tiled(
            suffix_columns(left, "a", join_keys),
            suffix_columns(right, "b", join_keys),
            join_keys,
        )
        .filter(f"length_b <= longest_a AND length_a <= longest_b AND ({pair_filter})")
        .filter(
            passes_letter_filter(min_ratio)
            & (overlap_upper_bound(_SIGNATURE_WIDTH) >= min_overlap)
        )
        .select("owner_a", "owner_b")
    )

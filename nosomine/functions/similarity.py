"""Column expressions for fuzzy matching of disease names.

Each name is first normalized to a *form*: its distinct lowercase words, sorted and space-separated.
A form's *signatures* are 64-bit masks that let a join prune most candidate pairs in a few machine
instructions, with no false negatives. The pair predicates expect the feature columns ``form``,
``length``, ``words`` and ``letters``, each with the suffixes ``_a`` and ``_b``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from nosomine.functions.text import SEPARATORS

# Each bit set in only one of the letter signatures represents a character that cannot be matched.
_MAX_COMMON_LETTERS_SQL = """least(length_a - bit_count(letters_a & ~letters_b),
                                length_b - bit_count(letters_b & ~letters_a))"""


def normalize_name(name: str) -> Column:
    """Return the normalized form of a name. Code points 128 to 255 are removed before splitting."""
    spaced = rf"regexp_replace(regexp_replace({name}, r'[\x80-\xff]', ''), r'{SEPARATORS}', ' ')"
    return F.expr(
        f"array_join(sort_array(array_distinct(split(lower(trim({spaced})), ' '))), ' ')"
    )


def word_signature(form: str) -> Column:
    """Build a bitmask with one hashed bit per word. Forms with disjoint masks share no words."""
    return F.expr(
        f"aggregate(split({form}, ' '), 0L, (bits, word) -> bits | shiftleft(1L, hash(word)))"
    )


def letter_signature(form: str) -> Column:
    """Build a bitmask: a low bit for each letter's first occurrence, a high bit for its second."""
    letter_bits = f"shiftleft({(1 << 32) + 1}L, ascii(letter) & 31)"
    available = f"(shiftleft(bits, 32) | {(1 << 32) - 1}L)"
    return F.expr(
        f"aggregate(split({form}, ''), 0L, (bits, letter) -> bits | ({letter_bits} & {available}))"
    )


def min_ratio_for_score(threshold: int) -> float:
    """Return the minimum ``2 * common / (length_a + length_b)`` needed to score ``threshold``."""
    return (threshold - 0.5) / 100


def passes_letter_filter(ratio: float) -> Column:
    """Check whether the longest common subsequence of two forms could reach ``ratio``."""
    return F.expr(
        f"2 * {_MAX_COMMON_LETTERS_SQL} >= {ratio}D * (length_a + length_b) - 1e-9"
    )


def passes_word_filter(ratio: float) -> Column:
    """Check whether the shared words of two forms could reach ``ratio`` against the shorter one."""
    overlap = "arrays_overlap(split(form_a, ' '), split(form_b, ' '))"
    return F.expr(f"{_word_filter_sql(ratio)} AND {overlap}")


def word_overlap_meets_threshold(threshold: int) -> Column:
    """Check whether two forms meet the threshold on word overlap alone, without alignment."""
    overlap_len = "length(concat_ws(' ', array_intersect(split(form_a, ' '), split(form_b, ' '))))"
    min_len = "least(length_a, length_b)"
    # Scores round half to even, so an odd threshold needs a strict comparison.
    comparison = ">" if threshold % 2 else ">="
    exact = f"{401 - 2 * threshold}L * {overlap_len} {comparison} {2 * threshold - 1}L * {min_len}"
    return F.expr(
        f"{_word_filter_sql(min_ratio_for_score(threshold))} AND {min_len} > 0 AND {exact}"
    )


def _word_filter_sql(ratio: float) -> str:
    min_overlap = f"{ratio / (2 - ratio)}D * least(length_a, length_b) - 1e-9"
    return f"words_a & words_b != 0 AND {_MAX_COMMON_LETTERS_SQL} >= {min_overlap}"


def set_signature(items: str, width: int) -> dict[str, Column]:
    """Hash each array element to one bit of a mask split across ``bits0``, ``bits1``, etc."""
    return {
        f"bits{part}": F.expr(
            f"""aggregate({items}, 0L, (bits, item) ->
                bits | shiftleft(bigint(pmod(hash(item) >> 6, {width}) = {part}), hash(item)))"""
        )
        for part in range(width)
    }


def overlap_upper_bound(width: int) -> Column:
    """Return an upper bound on intersection size from ``size_a``, ``size_b`` and set signatures."""

    def side_bound_sql(side: str, other: str) -> str:
        unmatched = (
            f"bit_count(bits{part}_{side} & ~bits{part}_{other})"
            for part in range(width)
        )
        return f"size_{side} - {' - '.join(unmatched)}"

    return F.expr(f"least({side_bound_sql('a', 'b')}, {side_bound_sql('b', 'a')})")

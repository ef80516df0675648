"""Map mentions in preprocessed text back to character offsets in the original text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nosomine.functions.text import WORD_CHARACTERS
from nosomine.operators.joins import fan_out, join_by_paper
from nosomine.operators.miner import TextPreprocessor

# Matches a token and its trailing separators. Span indices line up with ``seq`` in token rows.
_TOKEN_SPAN_PATTERN = f"([{WORD_CHARACTERS}]*+)[^{WORD_CHARACTERS}]*+"


def locate_mentions(
    mentions: DataFrame, papers: DataFrame, preprocessor: TextPreprocessor
) -> DataFrame:
    """Add ``start_char``, ``end_char`` and ``wording`` to mentions in the preprocessor's output.

    Offsets are 1-based, inclusive code point positions in the title and abstract joined by a
    space. ``wording`` preserves the original case, markup and words dropped in preprocessing.

    Start offsets are a running sum of the distances between consecutive mentions, so the cost
    stays linear even for a long paper with many mentions.
    """
    texts = fan_out(papers, "paper_id").selectExpr(
        "paper_id", "title || ' ' || abstract AS title", "'' AS abstract"
    )
    spans = texts.selectExpr(
        "paper_id", f"regexp_extract_all(title, r'{_TOKEN_SPAN_PATTERN}', 0) AS pieces"
    )
    token_positions = (
        preprocessor.content(texts)
        .groupBy("paper_id")
        .agg(F.expr("sort_array(collect_list(seq)) AS origins"))
    )
    mentions_by_paper = mentions.groupBy("paper_id").agg(
        F.expr("sort_array(collect_list(struct(start_word, label, mention))) AS found")
    )

    def concat_spans(start: str, stop: str) -> str:
        return f"concat_ws('', slice(pieces, {start} + 1, {stop} - {start}))"

    first_token = "origins[m.start_word - 1]"
    last_token = "origins[m.start_word + regexp_count(m.mention, ' ') - 1]"
    previous_start = "IF(i = 0, 0, origins[found[i - 1].start_word - 1])"
    located_expr = f"""transform(found, (m, i) -> (
        m.label AS label, m.start_word AS start_word, m.mention AS mention,
        length({concat_spans(previous_start, first_token)}) AS advance,
        {concat_spans(first_token, last_token)} || regexp_extract(pieces[{last_token}], r'{_TOKEN_SPAN_PATTERN}') AS wording))"""
    return (
        join_by_paper(join_by_paper(mentions_by_paper, token_positions), spans)
        .selectExpr("paper_id", f"inline({located_expr})")
        .selectExpr(
            "*",
            "int(sum(advance) OVER (PARTITION BY paper_id ORDER BY start_word)) AS n_before",
        )
        .selectExpr(
            *("paper_id", "label", "start_word", "mention"),
            "n_before + 1 AS start_char",
            "n_before + length(wording) AS end_char",
            "wording",
        )
    )

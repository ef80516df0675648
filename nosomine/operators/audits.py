"""Audits of names lost or altered by text preprocessing, and of gaps in lexicon coverage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nosomine.functions.text import split_on_whitespace, tokens
from nosomine.operators.counting import count_by, sum_by
from nosomine.operators.joins import join_by_paper
from nosomine.operators.miner import (
    LexiconPreprocessor,
    Miner,
    TextPreprocessor,
    Transform,
)
from nosomine.operators.text import assemble_content, number_words
from nosomine.storage import materialize


def count_tokens_per_stage(
    papers: DataFrame, preprocessor: TextPreprocessor
) -> DataFrame:
    """Count each paper's tokens in the raw text, after cleaning and after tag filtering."""
    stage_counts = (
        preprocessor.tagged(papers)
        .groupBy("paper_id")
        .agg(
            F.expr("count(*) AS n_clean"),
            F.count_if(F.col("tag").isin(*preprocessor.settings.kept_tags)).alias(
                "n_content"
            ),
        )
    )
    return join_by_paper(count_tokens(papers), stage_counts, "left").fillna(0)


def count_tokens(papers: DataFrame) -> DataFrame:
    """Count the tokens in each paper's title and abstract as ``n_tokens``."""
    return papers.select(
        "paper_id", F.size(tokens("title || ' ' || abstract")).alias("n_tokens")
    )


def compare_tag_filter_mentions(papers: DataFrame, miner: Miner) -> DataFrame:
    """Return the mentions whose counts change when the part-of-speech filter is disabled."""
    unfiltered = miner.mentions_in(number_words(miner.reader.cleaned(papers)))
    return sum_by(
        "mention",
        miner.mentions(papers).selectExpr("mention", "1 AS n_filtered"),
        unfiltered.selectExpr("mention", "1 AS n_unfiltered"),
    ).filter("n_filtered != n_unfiltered")


def find_diseases_beyond_first_section(
    articles: DataFrame, find_diseases: Transform
) -> DataFrame:
    """Return the diseases that are found only when all sections of an abstract are processed."""
    first_section = materialize(articles.filter("size(sections) > 1"))
    all_sections = first_section.selectExpr(
        "paper_id", "title", "concat_ws(' ', sections) AS abstract"
    )
    return find_diseases(all_sections).join(
        find_diseases(first_section), ["paper_id", "disease"], "left_anti"
    )


def count_phrase_usage(entity_lexicon: DataFrame, hits: DataFrame) -> DataFrame:
    """Count papers and occurrences for each distinct lexicon entry, including unused entries."""
    entry_keys = ["phrase", "label"]
    usage = hits.groupBy(*entry_keys).agg(
        F.expr("count(DISTINCT paper_id) AS n_papers"), F.expr("count(*) AS n_hits")
    )
    return (
        entity_lexicon.select(*entry_keys)
        .distinct()
        .join(usage, entry_keys, "left")
        .fillna(0)
    )


def names_to_phrases(
    names: DataFrame, entity_lexicon: DataFrame, preprocessor: LexiconPreprocessor
) -> DataFrame:
    """Normalize distinct ``disease_name`` values like paper text and flag those in the lexicon."""
    titles = names.selectExpr(
        "sha2(disease_name, 256) AS paper_id", "disease_name AS title", "'' AS abstract"
    )
    phrases = assemble_content(preprocessor.arrays(titles)).filter("n_words > 0")
    lexicon_phrases = (
        entity_lexicon.filter(
            F.col("label").isin(*preprocessor.settings.disease_labels)
        )
        .selectExpr("phrase", "true AS in_lexicon")
        .distinct()
    )
    counts = count_by(phrases.selectExpr("content AS phrase"), "phrase", "n_names")
    return counts.join(lexicon_phrases, "phrase", "left").fillna(False)


def extend_lexicon(entity_lexicon: DataFrame, phrases: DataFrame) -> DataFrame:
    """Append the missing phrases to the lexicon with the ``DISEASE`` label."""
    new_entries = phrases.filter("NOT in_lexicon").selectExpr(
        "phrase", "'DISEASE' AS label"
    )
    return entity_lexicon.unionByName(new_entries)


def remove_repeated_words(names: DataFrame) -> DataFrame:
    """Deduplicate the words of each ``disease_name`` and count the words removed."""
    return names.withColumn("words", split_on_whitespace("disease_name")).selectExpr(
        "disease_name",
        "concat_ws(' ', array_distinct(words)) AS cleaned",
        "size(words) - size(array_distinct(words)) AS n_removed",
    )

"""Sentence-level co-occurrence of genes and diseases across all papers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nosomine.functions.text import tokens
from nosomine.operators.entities import LexiconRecognizer
from nosomine.operators.joins import fan_out, join_by_paper, join_tiled
from nosomine.operators.miner import Transform
from nosomine.storage import materialize

_SPACE = r"\p{IsWhite_Space}"


def split_sentences(papers: DataFrame) -> DataFrame:
    """Return one row per sentence in the paper schema, plus ``source_id`` and ``sentence_no``.

    The title is one sentence. The abstract is split where whitespace follows ``.``, ``?`` or ``!``.
    """
    sentences_sql = f"array(title) || split(abstract, r'(?<=[.?!])(?={_SPACE})')"
    return papers.selectExpr(
        "paper_id AS source_id", f"posexplode({sentences_sql}) AS (sentence_no, title)"
    ).selectExpr(
        "concat(sentence_no, ':', source_id) AS paper_id", "*", "'' AS abstract"
    )


def find_sentence_associations(
    papers: DataFrame, genes: DataFrame, links: DataFrame, find_diseases: Transform
) -> DataFrame:
    """Count the sentences and papers where each gene and disease co-occur, with the first example.

    A sentence mentions a gene if it contains the symbol's tokens consecutively (case-sensitive).
    Disease extraction runs only on those sentences.
    """
    symbols = genes.select(
        "gene_id", F.array_join(tokens("symbol"), " ").alias("phrase")
    )
    symbols = materialize(symbols.filter("phrase != ''"))
    gene_sentences = materialize(
        _match_symbols(fan_out(split_sentences(papers), "paper_id"), symbols)
    )
    paper_cooccurrences = materialize(
        join_by_paper(gene_sentences, find_diseases(gene_sentences))
        .selectExpr("*", "explode(phrases) AS phrase")
        .groupBy("phrase", "disease", F.col("source_id").alias("paper_id"))
        .agg(
            F.expr("count(*) AS n"),
            F.expr("min(struct(sentence_no, title)).title AS sentence"),
        )
    )
    distinct_links = links.selectExpr(
        "gene_id", "paper_id", "true AS is_linked"
    ).distinct()
    return (
        join_tiled(paper_cooccurrences, symbols, ["phrase"])
        .join(distinct_links, ["gene_id", "paper_id"], "left")
        .groupBy("gene_id", "disease")
        .agg(
            F.expr("sum(n) AS n_sentences"),
            F.expr("count(*) AS n_papers"),
            F.expr("count_if(is_linked IS NULL) AS n_unlinked"),
            F.expr("min(struct(paper_id, sentence)) AS first"),
        )
        .selectExpr(
            "* EXCEPT (first)",
            "first.paper_id",
            rf"regexp_replace(first.sentence, r'\A{_SPACE}+|{_SPACE}+\z', '') AS sentence",
        )
    )


def _match_symbols(sentences: DataFrame, symbols: DataFrame) -> DataFrame:
    """Return the sentences that contain a gene symbol, with the matched symbols in ``phrases``."""
    words = sentences.select(
        "paper_id", F.posexplode(tokens("title")).alias("word_no", "token")
    )
    matches = LexiconRecognizer(symbols.selectExpr("phrase", "'GENE' AS label")).hits(
        words
    )
    symbols_per_sentence = matches.groupBy("paper_id").agg(
        F.expr("collect_set(phrase) AS phrases")
    )
    return join_by_paper(sentences, symbols_per_sentence)

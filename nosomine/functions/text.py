"""Expressions for tokenizing and cleaning text. Arguments are column names or SQL expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode letters, numbers and the underscore. Java's default word character class would split on
# Greek letters and superscript digits, both of which are common in gene and protein names.
WORD_CHARACTERS = r"\p{L}\p{N}_"
SEPARATORS = f"[^{WORD_CHARACTERS}]+"


def tokens(text: str) -> Column:
    """Split text into tokens, preserving order and case. Null yields an empty array."""
    return F.expr(f"array_remove(split(coalesce({text}, ''), r'{SEPARATORS}'), '')")


def spaced_tokens(text: str) -> Column:
    """Surround each token with single spaces so that a substring search can match whole tokens."""
    return F.expr(f"regexp_replace(concat(' ', {text}, ' '), r'{SEPARATORS}', ' ')")


def split_on_whitespace(text: str) -> Column:
    """Split text on runs of Unicode whitespace, leaving punctuation attached."""
    return F.expr(rf"regexp_extract_all({text}, r'(?U)\S+', 0)")


def deduplicate_words(text: str) -> Column:
    """Keep only the first occurrence of each word: ``a b a`` becomes ``a b``."""
    return F.array_join(F.array_distinct(split_on_whitespace(text)), " ")


def sql_literal(text: str) -> str:
    """Escape and quote a string as a Spark SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"

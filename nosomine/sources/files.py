"""Readers for delimited input files: curated associations and generic terms."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nosomine.sources.tables import require_columns

# Maps each column of the curated table to its accepted file headers.
_CURATED_HEADERS = {
    "gene_id": ("geneId",),
    "disease_name": ("diseaseName",),
    "disease_id": ("diseaseId", "disease_id"),
    "source_db": ("source", "source_db"),
    "first_year": ("YearInitial", "first_year"),
}

# A line is a complete row if every quoted field ends with its closing quote.
_FIELD_PATTERN = r'(?:(?:"[^"]*+")++|(?!")[^\t]*+)'
_COMPLETE_ROW_PATTERN = rf"\A{_FIELD_PATTERN}(?:\t{_FIELD_PATTERN})*+\z"


def read_curated_file(
    spark: SparkSession, path: str, quoted: bool = False
) -> DataFrame:
    """Read raw ``gene_id`` and ``disease_name`` values from TSV files.

    The headers ``geneId`` and ``diseaseName`` are required. If present, ``diseaseId``, ``source``
    and ``YearInitial`` are also read, as ``disease_id``, ``source_db`` and ``first_year``.

    Args:
        quoted: Whether fields may be double-quoted, with embedded tabs and newlines. By default
            quotes are literal characters. In both modes large files are split across tasks,
            except for quoted files that have a line with an unclosed quote.
    """
    df = (
        _read_quoted(spark, path)
        if quoted
        else _read_delimited(spark, path, sep="\t", quote="")
    )
    require_columns(df, path, "geneId", "diseaseName")
    column_mapping = {
        name: header
        for name, headers in _CURATED_HEADERS.items()
        for header in headers
        if header in df.columns
    }
    if "first_year" in column_mapping:
        column_mapping["first_year"] = (
            f"try_cast({column_mapping['first_year']} AS int)"
        )
    return df.selectExpr(
        *(f"{source} AS {name}" for name, source in column_mapping.items())
    )


def read_generic_terms_file(spark: SparkSession, path: str) -> DataFrame:
    """Read the distinct, non-empty values of the CSV column ``Name`` as ``term``, untrimmed."""
    df = _read_delimited(spark, path, escape='"', multiLine=True)
    require_columns(df, path, "Name")
    return df.selectExpr("Name AS term").filter("term != ''").distinct()


def _read_quoted(spark: SparkSession, path: str) -> DataFrame:
    """Read quoted TSV files, using ``multiLine`` only where needed because it prevents splitting.

    A scan finds those files. The driver, which has already listed them, collects only their names.
    """
    file_path = F.col("_metadata.file_path")
    incomplete_rows = spark.read.text(path).filter(
        ~F.col("value").rlike(_COMPLETE_ROW_PATTERN)
    )
    is_multiline = file_path.isin(
        [name for (name,) in incomplete_rows.select(file_path).distinct().collect()]
    )
    single_line_df, multiline_df = (
        _read_delimited(spark, path, sep="\t", escape='"', multiLine=multiline)
        for multiline in (False, True)
    )
    return single_line_df.filter(~is_multiline).union(multiline_df.filter(is_multiline))


def _read_delimited(spark: SparkSession, path: str, **options: str | bool) -> DataFrame:
    """Read all columns as strings by header, since an explicit schema would bind by position."""
    return spark.read.csv(path, header=True, enforceSchema=False, **options)

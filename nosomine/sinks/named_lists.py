"""Read and write disease lists as CSV files with human-readable names.

A gene's candidates are in ``SYMBOL(ID)_diseases.csv``, and its matches are in
``SYMBOL(ID)_filtered_diseases.csv``. The file name encodes the gene id and list kind, so a folder
of these files can also be read without its index.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nosomine.operators.joins import fan_out
from nosomine.sinks.lists import HEADER
from nosomine.sinks.tables import StoredTable
from nosomine.sinks.text_files import list_text_files, read_text_files, write_text_files
from nosomine.storage import glob_paths, materialize, qualify_path

_FILE_SUFFIX = "_diseases.csv"
_MAX_NAME_BYTES = 255

# Characters that are invalid in file names on some systems, plus the escape character (%).
_UNSAFE_CHARS_PATTERN = r"[%/\\:\x00-\x1F\x7F]"


class NamedLists:
    """A folder of named lists, with an ``index`` mapping gene, kind and list name to ``path``.

    Files are stored in ``FOLDER/named_lists/edition-NUMBER`` and overwritten in place on publish,
    but never deleted. When a file becomes stale, e.g. after a symbol change, a new edition is
    written without it, and the index switches to that edition once it is complete.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._editions = f"{qualify_path(spark, folder)}/named_lists"
        self.index = StoredTable(spark, f"{folder}/list_index")

    @property
    def folder(self) -> str:
        """The path of the current edition."""
        return (
            f"{self._editions}/{self.index.read().schema['path'].metadata['edition']}"
        )

    def publish(self, labels: DataFrame, lists: DataFrame, genes: DataFrame) -> None:
        """Replace all files for ``genes`` with those in ``labels``, keeping other genes' files.

        Args:
            labels: The ``gene_id``, ``kind`` and ``list_name`` of each list, including empty ones.
            lists: The list entries, with ``ord`` and ``disease``.
            genes: The distinct ``gene_id`` values requested for this run.
        """
        labels = labels.select(
            "gene_id", "kind", "list_name", file_name().alias("file_name")
        )
        files = materialize(
            labels.join(_to_csv_text(lists), ["gene_id", "kind"], "left")
        )
        index_entries = files.select(*labels.columns)
        file_contents = files.select("file_name", "text")
        folder = self.folder if self.index.exists() else None
        if folder:
            retained_entries = (
                self.index.read().drop("path").join(genes, "gene_id", "left_anti")
            )
            index_entries = index_entries.unionByName(retained_entries)
            existing_files = _parse_file_names(
                list_text_files(self._spark, folder, _FILE_SUFFIX)
            )
            existing_files = existing_files.join(genes, "gene_id", "left_semi")
            if not existing_files.join(files, "file_name", "left_anti").isEmpty():
                retained_files = _parse_file_names(
                    read_text_files(self._spark, folder, _FILE_SUFFIX)
                )
                retained_files = retained_files.join(genes, "gene_id", "left_anti")
                retained_contents = retained_files.selectExpr(
                    "file_name", r"regexp_replace(text, r'\n\z', '')"
                )
                file_contents = file_contents.union(retained_contents)
                folder = None

        folder = folder or self._next_edition()
        write_text_files(
            fan_out(file_contents.fillna(HEADER, "text"), "file_name"), folder
        )
        path = F.concat(F.lit(f"{folder}/"), "file_name")
        edition_metadata = {"edition": folder.rsplit("/", 1)[1]}
        self.index.write(
            index_entries.select("*", path.alias("path", metadata=edition_metadata))
        )

    def read(self) -> DataFrame:
        """Return each indexed file that exists in the current edition, with its ``diseases``."""
        files = read_named_lists(self._spark, self.folder).select(
            "file_name", "diseases"
        )
        indexed_files = self.index.read().join(files, "file_name")
        return indexed_files.select(
            "gene_id", "kind", "list_name", "file_name", "diseases"
        )

    def _next_edition(self) -> str:
        existing_editions = glob_paths(self._spark, f"{self._editions}/edition-*")
        edition_number = (
            max((int(path.rsplit("-", 1)[1]) for path in existing_editions), default=0)
            + 1
        )
        return f"{self._editions}/edition-{edition_number}"


def file_name() -> Column:
    """Build the escaped file name for ``list_name``, omitting the symbol if the name is too long."""

    def build_file_name_expr(name_expr: str) -> str:
        escaped_char_expr = f"IF(c RLIKE r'{_UNSAFE_CHARS_PATTERN}', '%' || hex(c), c)"
        chars_expr = f"regexp_extract_all({name_expr}, '(?s).', 0)"
        return (
            f"concat_ws('', transform({chars_expr}, c -> {escaped_char_expr}), '.csv')"
        )

    suffix_expr = "IF(kind = 'matches', '_filtered_diseases', '_diseases')"
    full_name_expr = build_file_name_expr("list_name")
    short_name_expr = build_file_name_expr(f"concat('(', gene_id, ')', {suffix_expr})")
    return F.expr(
        f"IF(octet_length({full_name_expr}) <= {_MAX_NAME_BYTES}, {full_name_expr}, {short_name_expr})"
    )


def read_named_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Read each list in a folder as ``file_name``, ``gene_id``, ``kind`` and ordered ``diseases``.

    Other files are ignored. Windows line endings are supported, and blank lines are skipped.
    """
    lines_expr = (
        r"""regexp_extract_all(text, r'(?:"[^"]*+")++[^\r\n]*+|[^\r\n]++', 0)"""
    )
    unquoted_expr = """replace(substr(line, 2, length(line) - 2), '""', '"')"""
    entry_expr = f"""IF(line LIKE '"%"', {unquoted_expr}, line)"""
    return _parse_file_names(read_text_files(spark, folder, _FILE_SUFFIX)).selectExpr(
        "* EXCEPT (text)",
        f"transform(filter({lines_expr}, (line, number) -> number > 0), line -> {entry_expr}) AS diseases",
    )


def _parse_file_names(files: DataFrame) -> DataFrame:
    """Filter to list files and parse ``gene_id`` and ``kind`` from their names."""
    pattern = r"r'\(([^(]*)\)(_filtered)?_diseases\.csv\z'"
    escaped_id_expr = f"regexp_extract(file_name, {pattern})"
    url_encoded_id_expr = f"replace(regexp_replace({escaped_id_expr}, '%(?![0-7][0-9A-F])', '%25'), '+', '%2B')"
    return files.filter(f"file_name RLIKE {pattern}").selectExpr(
        "*",
        f"url_decode({url_encoded_id_expr}) AS gene_id",
        f"IF(regexp_extract(file_name, {pattern}, 2) = '', 'candidates', 'matches') AS kind",
    )


def _to_csv_text(lists: DataFrame) -> DataFrame:
    """Serialize each non-empty list to CSV ``text``. The paper limit bounds its length."""
    quoted_expr = """concat('"', replace(disease, '"', '""'), '"')"""
    line_expr = rf"""IF(disease RLIKE r'[",\r\n]|\A\z', {quoted_expr}, disease)"""
    sorted_lines_expr = (
        f"sort_array(collect_list(struct(ord, {line_expr} AS line))).line"
    )
    csv_text = F.concat_ws("\n", F.lit(HEADER), F.expr(sorted_lines_expr)).alias("text")
    return lists.groupBy("gene_id", "kind").agg(csv_text)

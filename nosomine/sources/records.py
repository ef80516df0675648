"""Parse the fetch logs, whose ``body`` column holds a service's XML response.

Each parser keeps every record and adds its fields and a rejection ``reason``: null if valid, else
``empty``, ``malformed``, ``no_record`` or ``no_id``. A malformed body does not fail the job.
Validation and field extraction share one run of Spark's XML parser, so they are always consistent.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

XML_OPTIONS = {
    "ignoreSurroundingSpaces": "false",
    "columnNameOfCorruptRecord": "unparsed",
}

# Matches text or a complete comment, CDATA section, processing instruction or DOCTYPE.
_NON_TAG_PATTERN = r"""[^<]++ | <!--.*?--> | <!\[CDATA\[.*?\]\]> | <\?.*?\?>
    | <!DOCTYPE [^\[>]*+ (?: \[.*?\]\s* )? >"""

# Matches the attributes of a start tag that is not self-closing.
_ATTRIBUTES_PATTERN = r"""(?: \s (?: [^<>/"']++ | "[^"]*+" | '[^']*+' )*+ )?"""

# Spark's parser stops at the end of the root element, so trailing content is checked separately.
_ENDS_WITH_ROOT_PATTERN = rf"""(?sx)
    \A (?: {_NON_TAG_PATTERN} )*+ < ([^\s/>]++) [^>]*+ >                                # the root opens
    (?> (?<=/>)                                                                   # and is empty,
      | (?: {_NON_TAG_PATTERN} | <(?! /? \1 [\s>] ) )*+ (?: </\1\s*> | .* </\1\s*> ) )  # or closes,
    (?: \s++ | <!--.*?--> | <\?.*?\?> )*+ \z                                      # and that is all
"""


@dataclass(frozen=True)
class RecordLayout:
    """The XML layout of a record type.

    Attributes:
        element: The tag name of the record element.
        schema: The DDL schema for the parts of the element to read.
        fields: Maps each output field to its SQL expression, with the id field first.
        prepare: Preprocesses XML for faster parsing. Must not make malformed XML well-formed.
    """

    element: str
    schema: str
    fields: dict[str, str]
    prepare: Callable[[Column], Column] = lambda xml: xml

    @property
    def id_field(self) -> str:
        """The name of the field that identifies the record's entity."""
        return next(iter(self.fields))

    @property
    def selection(self) -> list[str]:
        """The fields as aliased SQL expressions for ``selectExpr``."""
        return [f"{expr} AS {name}" for name, expr in self.fields.items()]

    def below_root(self, xml: Column) -> Column:
        """Parse the records directly under the root, storing malformed XML in ``unparsed``."""
        schema = f"{self.element} array<struct<{self.schema}>>, unparsed string"
        return F.from_xml(self.prepare(xml), schema, XML_OPTIONS)

    def from_first(self, xml: Column) -> Column:
        """Strip the text before the first record or unclosed markup; return null if neither exists."""
        prefix_pattern = rf"(?sx) \A (?: {_NON_TAG_PATTERN} | <(?! [?!] | {self.element} [\s/>] ) )*+"
        return F.nullif(F.regexp_replace(xml, prefix_pattern, ""), F.lit(""))

    def opens_one(self, xml: Column) -> Column:
        """Check whether ``xml`` opens a record and has no other record tag or unclosed markup."""
        content_pattern = (
            rf"(?: {_NON_TAG_PATTERN} | <(?! [?!] | /? {self.element} [\s/>] ) )*+"
        )
        return xml.rlike(
            rf"(?sx) \A <{self.element} {_ATTRIBUTES_PATTERN} > {content_pattern} \z"
        )


def ends_in_comment(xml: Column) -> Column:
    """Check whether the first unclosed markup in ``xml`` is a comment."""
    return xml.rlike(rf"(?sx) \A (?: {_NON_TAG_PATTERN} | <(?! [?!] ) )*+ <!--")


def _nomenclature_expr(label: str) -> str:
    """Build SQL that extracts the text of a gene's last nomenclature entry with ``label``."""
    entries = """flatten(transform(
        filter(Entrezgene_properties.`Gene-commentary`,
               entry -> entry.`Gene-commentary_label` = 'Nomenclature'),
        entry -> coalesce(entry.`Gene-commentary_properties`.`Gene-commentary`, array())))"""
    matching_entries = (
        f"filter({entries}, name -> name.`Gene-commentary_label` = '{label}')"
    )
    return (
        f"coalesce(try_element_at({matching_entries}, -1).`Gene-commentary_text`, '')"
    )


def _nest_links(xml: Column) -> Column:
    """Nest each chunk of up to 256 ``Link`` elements under the ``_run`` of a wrapper ``Link``.

    Spark's parser copies an array on every append, which is quadratic for genes with many papers.
    Two levels of short arrays avoid that. Unwrapped links keep their position among the wrappers,
    so the parser, not the regex, determines which links are extracted.
    """
    link_pattern = rf"<Link {_ATTRIBUTES_PATTERN} > (?: {_NON_TAG_PATTERN} | <(?! /?Link[\s/>] ) )*+ </Link\s*>"
    prefix_pattern = rf"(?: {_NON_TAG_PATTERN} | (?! {link_pattern} ) < )*+"
    chunk_pattern = rf"(?: {link_pattern} (?: {_NON_TAG_PATTERN} )*+ ){{1,256}}+"
    return F.regexp_replace(
        xml,
        rf"(?sx) \G ({prefix_pattern}) ({chunk_pattern})",
        "$1<Link><_run>$2</_run></Link>",
    )


GENE_LAYOUT = RecordLayout(
    "Entrezgene",
    """`Entrezgene_track-info` struct<`Gene-track` struct<`Gene-track_geneid` array<string>>>,
    Entrezgene_source struct<BioSource struct<BioSource_org struct<
        `Org-ref` struct<`Org-ref_taxname` string>>>>,
    Entrezgene_properties struct<`Gene-commentary` array<struct<
        `Gene-commentary_label` string,
        `Gene-commentary_properties` struct<`Gene-commentary` array<struct<
            `Gene-commentary_label` string, `Gene-commentary_text` string>>>>>>""",
    {
        "gene_id": "get(`Entrezgene_track-info`.`Gene-track`.`Gene-track_geneid`, 0)",
        "symbol": _nomenclature_expr("Official Symbol"),
        "full_name": _nomenclature_expr("Official Full Name"),
        "taxonomy": (
            "coalesce(Entrezgene_source.BioSource.BioSource_org.`Org-ref`.`Org-ref_taxname`, ' ')"
        ),
    },
)

LINK_LAYOUT = RecordLayout(
    "LinkSet",
    """IdList array<struct<Id array<string>>>,
    LinkSetDb array<struct<Link array<struct<
        Id array<string>, _run struct<Link array<struct<Id array<string>>>>>>>>""",
    {
        "gene_id": "get(flatten(array_compact(IdList.Id)), 0)",
        "paper_ids": """coalesce(filter(
            flatten(array_compact(transform(
                get(LinkSetDb, 0).Link,
                link -> coalesce(flatten(array_compact(link._run.Link.Id)), link.Id)))),
            id -> id != ''), array())""",
    },
    _nest_links,
)

# Titles and sections are declared as strings to preserve inline markup such as <i>.
ARTICLE_LAYOUT = RecordLayout(
    "PubmedArticle",
    """MedlineCitation struct<
        PMID array<string>,
        Article struct<ArticleTitle string, Abstract struct<AbstractText array<string>>>>""",
    {
        "paper_id": "get(MedlineCitation.PMID, 0)",
        "title": "coalesce(MedlineCitation.Article.ArticleTitle, '')",
        "abstract": "coalesce(get(MedlineCitation.Article.Abstract.AbstractText, 0), '')",
        "sections": "coalesce(MedlineCitation.Article.Abstract.AbstractText, array())",
    },
)


def parse_genes(records: DataFrame) -> DataFrame:
    """Add ``gene_id``, ``symbol``, ``full_name`` and ``taxonomy``.

    Uses the last official symbol and name, or empty strings. A missing species is a single space.
    """
    return _parse(records, GENE_LAYOUT)


def parse_links(records: DataFrame) -> DataFrame:
    """Add ``gene_id`` and ``paper_ids`` from the first link set, most relevant paper first."""
    return _parse(records, LINK_LAYOUT)


def parse_articles(records: DataFrame) -> DataFrame:
    """Add ``paper_id``, ``title``, all abstract ``sections`` and the first as ``abstract``."""
    return _parse(records, ARTICLE_LAYOUT)


PARSERS = {"gene": parse_genes, "link": parse_links, "article": parse_articles}


def keep_rejected_bodies(parsed_df: DataFrame) -> DataFrame:
    """Set ``body`` to null for valid records, since it is not needed after parsing."""
    return parsed_df.withColumn("body", F.expr("IF(reason IS NULL, NULL, body)"))


def get_rejected_records(parsed_df: DataFrame) -> DataFrame:
    """Return the ``record_id``, ``reason`` and ``body`` of records that failed validation."""
    return parsed_df.filter("reason IS NOT NULL").select("record_id", "reason", "body")


def get_valid_records(parsed_df: DataFrame) -> DataFrame:
    """Return the valid records without the ``body`` and ``reason`` columns."""
    return parsed_df.filter("reason IS NULL").drop("body", "reason")


def _parse(records: DataFrame, layout: RecordLayout) -> DataFrame:
    """Parse the first record in each body, which is usually a direct child of the root."""
    log_columns = ("record_id", "fetched_at", "body")
    body = F.col("body")
    fallback = F.from_xml(
        layout.prepare(layout.from_first(body)), layout.schema, XML_OPTIONS
    )
    first_record = F.coalesce(
        F.get(layout.element, 0), F.when(F.expr("unparsed IS NULL"), fallback)
    )
    # Generators stop the optimizer from inlining the parse into every filter on a parsed field.
    return (
        records.select(*log_columns, F.inline_outer(F.array(layout.below_root(body))))
        .select(
            *log_columns,
            "unparsed",
            F.explode_outer(F.array(first_record)).alias("found"),
        )
        .select("*", "found.*")
        .selectExpr(*log_columns, "unparsed", "found", *layout.selection)
        .selectExpr(
            "* EXCEPT (unparsed, found)",
            rf"""CASE WHEN body IS NULL OR NOT body RLIKE r'(?U)\S' THEN 'empty'
                      WHEN unparsed IS NOT NULL OR NOT body RLIKE r'{_ENDS_WITH_ROOT_PATTERN}'
                          THEN 'malformed'
                      WHEN found IS NULL THEN 'no_record'
                      WHEN coalesce({layout.id_field}, '') = '' THEN 'no_id'
                 END AS reason""",
        )
    )

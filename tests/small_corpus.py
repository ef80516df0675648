"""A corpus small enough to verify by hand, with nulls, duplicates and malformed records.

All genes, papers and API responses, including the malformed ones, are synthetic test data.
"""

import uuid
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_TEXT, _TIME = pa.string(), pa.timestamp("us")
_FETCH_LOG_COLUMNS = {"record_id": pa.int64(), "fetched_at": _TIME, "body": _TEXT}
_WORD_STRUCT = pa.struct({"token": _TEXT, "tag": _TEXT, "entity": _TEXT})


def _make_text_columns(*names: str) -> dict[str, pa.DataType]:
    return dict.fromkeys(names, _TEXT)


_TABLE_SCHEMAS = {
    "gene_requests": {
        "request_id": pa.int64(),
        "gene_id": _TEXT,
        "requested_at": _TIME,
    },
    "gene_records": _FETCH_LOG_COLUMNS,
    "link_records": _FETCH_LOG_COLUMNS,
    "article_records": _FETCH_LOG_COLUMNS,
    "papers": _make_text_columns("paper_id", "title", "abstract")
    | {"published_on": pa.date32(), "loaded_at": _TIME},
    "gene_links": _make_text_columns("gene_id", "paper_id")
    | {"link_rank": pa.int32(), "linked_at": _TIME},
    "curated_associations": _make_text_columns(
        "gene_id", "disease_id", "disease_name", "source_db"
    )
    | {"first_year": pa.int32()},
    "annotated_sentences": {"sentence_id": pa.int64(), "words": pa.list_(_WORD_STRUCT)},
    "generic_terms": _make_text_columns("term"),
    "word_lists": _make_text_columns("word", "kind", "lemma"),
    "tag_lexicon": _make_text_columns("token", "tag"),
    "entity_lexicon": _make_text_columns("phrase", "label"),
}


def day(offset_days: float) -> datetime:
    """Return the timestamp ``offset_days`` days after Monday, 6 January 2025."""
    return datetime(2025, 1, 6) + timedelta(days=offset_days)


def element(path: str, *content: str) -> str:
    """Wrap ``content`` in the nested XML elements named by the slash-separated ``path``."""
    tags = path.split("/")
    return "".join(
        [
            *(f"<{tag}>" for tag in tags),
            *content,
            *(f"</{tag}>" for tag in reversed(tags)),
        ]
    )


def make_commentary_xml(label: str, *content: str) -> str:
    return element("Gene-commentary", element("Gene-commentary_label", label), *content)


def make_official_name_xml(label: str, text: str) -> str:
    return make_commentary_xml(
        f"Official {label}", element("Gene-commentary_text", text)
    )


def make_gene_response(
    gene_id: str, *name_elements: str, species: str = "", section: str = "Nomenclature"
) -> str:
    species_path = "Entrezgene_source/BioSource/BioSource_org/Org-ref/Org-ref_taxname"
    section_xml = make_commentary_xml(
        section, element("Gene-commentary_properties", *name_elements)
    )
    return element(
        "Entrezgene-Set/Entrezgene",
        element("Entrezgene_track-info/Gene-track/Gene-track_geneid", gene_id),
        element(species_path, species) if species else "",
        element("Entrezgene_properties", section_xml) if name_elements else "",
    )


def make_link_response(gene_id: str, *link_sets: Sequence[str]) -> str:
    link_set_elements = (
        element("LinkSetDb", *(element("Link/Id", i) for i in ids)) for ids in link_sets
    )
    return element(
        "eLinkResult/LinkSet", element("IdList/Id", gene_id), *link_set_elements
    )


def make_article_xml(paper_id: str, title: str, *sections: str) -> str:
    abstract = element(
        "Abstract", *(element("AbstractText", text) for text in sections)
    )
    content = element(
        "Article", element("ArticleTitle", title), abstract if sections else ""
    )
    return element("PubmedArticle/MedlineCitation", element("PMID", paper_id), content)


def make_article_response(paper_id: str, title: str, *sections: str) -> str:
    return element("PubmedArticleSet", make_article_xml(paper_id, title, *sections))


_CANCER_ARTICLE = (
    "11",
    "Cancer of cancers",
    "Patients with asthma, cohorts with cancer.",
    None,
    day(6.9),
)

TABLES = {
    "gene_requests": [
        (1, "1", day(0)),
        (1, "1", day(0)),
        (2, "2", day(30)),
        (3, "3", day(1)),
        (4, "4", day(31)),
        (5, "999", day(2)),
        (6, None, day(3)),
        (7, " 1", day(32)),
        (8, "01", day(4)),
        (9, "", day(5)),
        (10, "1", day(33)),
        (11, "old1", day(6)),
    ],
    "gene_records": [
        (
            1,
            day(0),
            make_gene_response(
                "1", make_official_name_xml("Symbol", "OLD1"), species="Homo fictus"
            ),
        ),
        (
            2,
            day(2),
            make_gene_response(
                "1", make_official_name_xml("Symbol", "AB-1"), species="Homo fictus"
            ),
        ),
        (
            3,
            day(1),
            make_gene_response(
                "1", make_official_name_xml("Symbol", "OLD1"), species="Homo fictus"
            ),
        ),
        (
            4,
            day(0),
            make_gene_response(
                "2", make_official_name_xml("Symbol", "C/D&#946;"), species="Mus fictus"
            ),
        ),
        (5, day(0), make_gene_response("3")),
        (
            6,
            day(0),
            make_gene_response(
                "4", make_official_name_xml("Full Name", "four"), species="Mus fictus"
            ),
        ),
        (7, day(9), make_gene_response("2")[:-9]),
        (8, day(9), None),
    ],
    "link_records": [
        (1, day(0), make_link_response("1", ["10"])),
        (2, day(1), make_link_response("1", ["20", "11", "20", "77"], ["12"])),
        (3, day(0), make_link_response("2")),
        (4, day(0), make_link_response("3", ["20"])),
        (5, day(0), "Gateway timed out"),
    ],
    "article_records": [
        (1, day(1), make_article_response("11", "Asthma")),
        (
            2,
            day(0),
            make_article_response(
                "20", "Obesity in <i>mice</i>", "Tumours", "Study of asthma"
            ),
        ),
        (3, day(2), make_article_response("11", "Protein study")),
        (4, day(0), make_article_response("11", "Melanoma")),
        (5, day(0), make_article_response("13", "Protein study")),
        (6, day(0), make_article_response("", "Asthma")),
        (7, day(0), element("Result/ERROR", "busy")),
    ],
    "papers": [
        (
            "10",
            "Breast cancers and the tumours",
            "Cisplatin rapidly reduced inflammation in AB-1 patients.",
            date(2010, 5, 1),
            day(0),
        ),
        _CANCER_ARTICLE,
        (
            "12",
            "Study of melanoma",
            "Cancer in 2 mice. Acute asthma.",
            date(2012, 1, 1),
            day(7),
        ),
        ("13", "Protein study", None, date(2011, 1, 1), day(7)),
        _CANCER_ARTICLE,
        ("14", None, "of THE\nand", date(2011, 1, 1), day(-400)),
        ("15", "NF-κB Ca²⁺ é 𝛼", "ASTHMA study; cancer", date(2011, 2, 1), day(1)),
    ],
    "gene_links": [
        ("1", "11", 2, day(36.9)),
        ("2", "11", 5, day(50)),
        ("1", "10", 9, None),
        ("2", "12", 1, day(-23)),
        ("2", "12", 1, day(-23)),
        ("3", "404", 1, day(0)),
        ("4", "13", 1, day(37.1)),
        ("4", "14", 1, None),
        ("999", "11", 1, day(3)),
        ("1", "10", 1, day(1)),
        ("2", "11", 2, day(-30)),
        ("999", "11", 3, day(2)),
    ],
    "curated_associations": [
        ("   1", "D1", "Breast Cancer", "panel", 2015),
        ("   1", "D1", "Breast Cancer", "panel", 2015),
        ("1", "D1", "CANCER, BREAST", None, None),
        ("1", "D2", "Obesity", "panel", 2024),
        (" 2", "D3", "Asthma, Allergic", "poll", 2005),
        ("2 ", "D4", "Melanoma", "poll", 2020),
        ("2", "D3", "!!!", "poll", 2020),
        ("2", None, "", "blank", 2020),
        ("3", "D2", "Obesity  obesity Obesity", "panel", 2001),
        ("4", "D5", None, "panel", 2001),
        (None, "D6", "Tumor", "panel", 2001),
    ],
    "annotated_sentences": [
        (
            1,
            [
                ("acute", "JJ", "B-DISEASE"),
                ("asthma", "NN", "I-DISEASE"),
                ("study", "NN", "O"),
            ],
        ),
        (2, [("mouse", "NN", None), (None, "NN", "O"), ("ran", None, "O")]),
        (3, []),
        (
            5,
            [
                ("acute", "JJ", "B-DISEASE"),
                None,
                ("asthma", "NN", "I-DISEASE"),
                ("", None, None),
            ],
        ),
    ],
    "generic_terms": [
        ("inflammation",),
        ("disease",),
        ("disease",),
        (None,),
        ("Asthma",),
    ],
    "word_lists": [
        *((word, "stop", None) for word in "and the in of with".split()),
        *(
            (word, "noun", None)
            for word in "cancer tumour patient cohort mouse study".split()
        ),
        ("mice", "exception", "mouse"),
    ],
    "tag_lexicon": [("acute", "JJ"), ("protein", "NN")],
    "entity_lexicon": [
        *(
            (word, "DISEASE")
            for word in "cancer tumour inflammation asthma melanoma".split()
        ),
        ("cancer", "DISEASE"),
        ("breast cancer", "DISEASE"),
        ("acute asthma", "DISEASE"),
        ("obesity", "DESEASE"),
        ("cisplatin", "CHEMICAL"),
    ],
}


def append_parquet_file(base_dir: Path, table_name: str, rows: Sequence[tuple]) -> None:
    """Append rows to a table as a new Parquet file."""
    table_dir = base_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    batch = pa.RecordBatch.from_struct_array(
        pa.array(rows, pa.struct(_TABLE_SCHEMAS[table_name]))
    )
    pq.write_table(
        pa.Table.from_batches([batch]), table_dir / f"{uuid.uuid4().hex}.parquet"
    )


def write(base_dir: Path, **overrides: Sequence[tuple]) -> str:
    """Write all tables, applying any per-table row overrides, and return the directory path."""
    for table_name, rows in (TABLES | overrides).items():
        append_parquet_file(base_dir, table_name, rows)
    return str(base_dir)

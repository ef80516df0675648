"""Test reading XML dumps split across tasks. All records are synthetic, and some are malformed."""

import gzip

import pytest

from nosomine.plans.deliveries import load_article_dump, load_gene_dumps
from nosomine.plans.reports import association_report
from nosomine.sinks.tables import StoredTable
from nosomine.sources.dumps import read_current_articles, read_dump
from nosomine.sources.records import ARTICLE_LAYOUT, GENE_LAYOUT
from tests import small_corpus
from tests.expected import assert_same_rows
from tests.plans import counted_jobs
from tests.small_corpus import (
    make_article_xml,
    element,
    make_gene_response,
    make_link_response,
    make_official_name_xml,
)

PROLOG = '<?xml version="1.0" encoding="UTF-8"?>\n<!DOCTYPE Set SYSTEM "absent.dtd">\n'


def make_gene_xml(gene_id, symbol):
    response = make_gene_response(gene_id, make_official_name_xml("Symbol", symbol))
    return response.removeprefix("<Entrezgene-Set>").removesuffix("</Entrezgene-Set>")


def links(gene_id, *link_sets):
    response = make_link_response(gene_id, *link_sets)
    return response.removeprefix("<eLinkResult>").removesuffix("</eLinkResult>")


def make_xml_document(*records):
    return PROLOG + element("Set", "\n".join(records)) + "\n"


def write(dump_dir, files):
    dump_dir.mkdir()
    for name, text in files.items():
        maybe_compress = gzip.compress if name.endswith(".gz") else bytes
        (dump_dir / name).write_bytes(maybe_compress(text.encode()))
    return str(dump_dir)


def make_session_with_split_size(spark, split_bytes):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    return session


def test_reads_all_genes_from_file_split_across_tasks(spark, tmp_path):
    genes = [(str(i), f"Sβ{i}") for i in range(500)]
    dump_dir = write(
        tmp_path / "dump",
        {"all.xml": make_xml_document(*(make_gene_xml(*row) for row in genes))},
    )
    records_df = (
        read_dump(make_session_with_split_size(spark, 20_011), dump_dir, GENE_LAYOUT)
        .intact()
        .records
    )
    assert_same_rows(records_df.select("gene_id", "symbol").collect(), genes)
    assert records_df.select("position.offset").distinct().count() > 10


@pytest.mark.parametrize(("task_bytes", "n_tasks"), [(100, 4), (10**6, 1)])
def test_large_gzip_file_is_parsed_in_parallel(spark, tmp_path, task_bytes, n_tasks):
    versions = [(str(i % 50), f"S{i}") for i in range(400)]
    dump_dir = write(
        tmp_path / "dump",
        {"all.xml.gz": make_xml_document(*(make_gene_xml(*row) for row in versions))},
    )
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 4)
    dump = read_dump(session, dump_dir, GENE_LAYOUT, task_bytes).intact()
    assert (dump.records.count(), len(dump.records.inputFiles())) == (400, n_tasks)
    expected = [(*row, "all.xml.gz") for row in dict(versions).items()]
    assert_same_rows(dump.current("gene_id", "symbol").collect(), expected)


def test_malformed_records_do_not_trigger_single_task_fallback(spark, tmp_path):
    malformed_records = [
        make_gene_xml("2", "a & b"),
        make_gene_xml("3", "<i>open"),
        make_gene_xml("4", "<!-- fine --> </i>"),
    ]
    text = make_xml_document(
        make_gene_xml("1", "A"),
        *malformed_records,
        make_gene_xml("5", "E"),
        make_gene_xml("6", "Cut off"),
    )
    session = make_session_with_split_size(spark, 1009)
    with counted_jobs(spark) as baseline_job_ids:
        read_dump(
            session,
            write(
                tmp_path / "sound",
                {"all.xml": make_xml_document(make_gene_xml("1", "A"))},
            ),
            GENE_LAYOUT,
        )
    with counted_jobs(spark) as job_ids:
        dump_dir = write(tmp_path / "dump", {"all.xml": text[: text.index(" off")]})
        dump = read_dump(session, dump_dir, GENE_LAYOUT)
    assert len(job_ids) == len(baseline_job_ids)
    assert_same_rows(
        dump.records.select("gene_id", "symbol").collect(), [("1", "A"), ("5", "E")]
    )
    assert dump.damage.filter("unparsed IS NOT NULL").count() == 4


@pytest.mark.parametrize(
    "ending", ["</PubmedArticle >", "</PubmedArticle><PubmedArticle />"]
)
def test_accepts_end_tag_variants_on_last_record(spark, tmp_path, ending):
    last_record = make_article_xml("2", "Last").replace("</PubmedArticle>", ending)
    dump_dir = write(
        tmp_path / "dump",
        {"all.xml": make_xml_document(make_article_xml("1", "First"), last_record)},
    )
    articles_df = read_current_articles(spark, dump_dir).select("paper_id", "title")
    assert_same_rows(articles_df.collect(), [("1", "First"), ("2", "Last")])


@pytest.mark.parametrize("split_bytes", [97, 1009, 10**6])
def test_keeps_last_version_in_file_regardless_of_split_size(
    spark, tmp_path, split_bytes
):
    versions = [(str(i * i % 7), f"é {i}") for i in range(24)]
    dump_dir = write(
        tmp_path / "dump",
        {"a b+.xml": make_xml_document(*(make_article_xml(*row) for row in versions))},
    )
    dump = read_dump(
        make_session_with_split_size(spark, split_bytes), dump_dir, ARTICLE_LAYOUT
    ).intact()
    expected = [(*row, "a b+.xml") for row in dict(versions).items()]
    assert_same_rows(dump.current("paper_id", "title").collect(), expected)
    assert (dump.records.filter("position.offset > 0").count() > 0) == (
        split_bytes < 10**6
    )


@pytest.mark.parametrize(
    ("odd", "title"),
    [
        (
            f"<!-- {make_article_xml('1', 'Withdrawn')} {make_article_xml('9', 'Withdrawn')} -->",
            "First",
        ),
        (make_article_xml("1", "<![CDATA[</PubmedArticle>]]>"), "</PubmedArticle>"),
        (
            make_article_xml("1", "Spaced").replace(
                "</PubmedArticle>", "</PubmedArticle\n>"
            ),
            "Spaced",
        ),
        (
            make_article_xml("1", "Marked").replace(
                "<PubmedArticle>", '<PubmedArticle v="2">'
            ),
            "Marked",
        ),
        ("<PubmedArticle/>" + element("PubmedBookArticle/PMID", "1"), "First"),
    ],
)
def test_record_delimiter_edge_cases_do_not_drop_records(spark, tmp_path, odd, title):
    files = {
        "1.xml": make_xml_document(
            make_article_xml("1", "First"),
            odd,
            make_article_xml("2", "Old"),
            make_article_xml("3", "Last"),
        ),
        "2.xml": make_xml_document(make_article_xml("2", "New")),
    }
    articles_df = read_current_articles(spark, write(tmp_path / "dump", files))
    expected = [("1", title), ("2", "New"), ("3", "Last")]
    assert_same_rows(articles_df.select("paper_id", "title").collect(), expected)


def test_ignores_commented_out_records_in_malformed_file(spark, tmp_path):
    commented_records = "".join(make_gene_xml(gene_id, "GONE") for gene_id in "918")
    files = {
        "1.xml": make_xml_document(
            make_gene_xml("1", "A"),
            f"<!-- {commented_records} -->",
            make_gene_xml("2", "B"),
            make_gene_xml("7", "&"),
            make_gene_xml("3", "C"),
        ),
        # An unclosed comment is malformed and must not hide records up to a later comment's end.
        "2.xml": make_xml_document(
            make_gene_xml("7", "<!--"),
            make_gene_xml("4", "D"),
            "<!-- note -->",
            make_gene_xml("5", "E"),
        ),
    }
    dump = read_dump(
        make_session_with_split_size(spark, 1009),
        write(tmp_path / "dump", files),
        GENE_LAYOUT,
    )
    assert_same_rows(
        dump.records.select("gene_id", "symbol").collect(), [*zip("12345", "ABCDE")]
    )
    assert {row.source_file for row in dump.damage.collect()} == files.keys()


@pytest.mark.parametrize(
    "cut_at", ["</Set>", "</PubmedArticle></Set>", "Second", "\n<Pubmed"]
)
def test_truncated_article_file_fails_job(spark, tmp_path, cut_at):
    full_xml = make_xml_document(
        make_article_xml("1", "First"), make_article_xml("2", "Second")
    )
    dump_dir = write(tmp_path / "dump", {"cut.xml": full_xml[: full_xml.index(cut_at)]})
    with pytest.raises(ValueError, match="'cut.xml' of the dump is not well-formed"):
        load_article_dump(spark, dump_dir)


def test_loads_gene_dumps_as_report_job_inputs(either_spark, tmp_path):
    malformed_record = make_gene_xml("2", "a & b")
    gene_files = {
        "1.xml.gz": make_xml_document(
            make_gene_xml("1", "OLD"),
            make_gene_xml("2", "B"),
            make_gene_xml("", "NO ID"),
        ),
        "2.xml": make_xml_document(
            make_gene_xml("1", "OLDER"),
            malformed_record,
            make_gene_xml("1", "A"),
            make_gene_xml("3", "C"),
        ),
        "3.xml": PROLOG + "<Set/>",
    }
    link_files = {
        "1.xml": make_xml_document(
            links("1", ["12"]), links("2", ["11"]), links("8"), links("9", ["5"])
        ),
        "2.xml": make_xml_document(
            links("1", ["11", "10", "11"], ["13"]), links("2"), links("", ["10"])
        ),
    }
    dump_dirs = write(tmp_path / "g", gene_files), write(tmp_path / "l", link_files)
    input_dir = tmp_path / "in"
    assert_same_rows(
        load_gene_dumps(either_spark, *dump_dirs, str(input_dir))
        .drop("full_name")
        .collect(),
        [
            *(
                ("1", "A", " ", rank, paper_id)
                for rank, paper_id in enumerate(["11", "10", "11"], 1)
            ),
            ("2", "B", " ", 0, None),
            ("3", "C", " ", 0, None),
            ("8", None, None, 0, None),
            ("9", None, None, 1, "5"),
        ],
    )
    quarantined_rows = (
        StoredTable(either_spark, f"{input_dir}/damaged_genes").read().collect()
    )
    assert quarantined_rows == [
        ("2.xml", malformed_record.removesuffix("</Entrezgene>"))
    ]

    for table_name in small_corpus.TABLES.keys() - {"gene_records", "gene_links"}:
        small_corpus.append_parquet_file(
            input_dir, table_name, small_corpus.TABLES[table_name]
        )
    assert_same_rows(
        association_report(either_spark, str(input_dir), gene_ids=["1", "2"]).collect(),
        [("1", "A", "ok", 4, 2, 50.0), ("2", "B", "no_papers", 0, 0, None)],
    )

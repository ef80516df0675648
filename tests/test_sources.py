"""Tests for parsing API responses and input files. All responses are synthetic; some are malformed."""

import csv
import re

import pytest

from nosomine.operators.genes import build_name_history
from nosomine.operators.text import conform_papers
from nosomine.plans.corpus import Corpus
from nosomine.plans.deliveries import (
    load_article_dump,
    load_curated_file,
    load_generic_terms_file,
    load_word_lists,
)
from nosomine.plans.evaluation import precision_by_source
from nosomine.plans.ingest import known_for_genes
from nosomine.plans.similarity import curated_name_agreement
from nosomine.sources.files import read_curated_file
from nosomine.sources.records import (
    parse_articles,
    parse_genes,
    parse_links,
    get_valid_records,
)
from nosomine.sources.tables import SCHEMAS
from tests.expected import assert_same_rows
from tests.plans import get_physical_plan, count_scanned_rows
from tests.small_corpus import (
    make_article_xml,
    make_article_response,
    make_commentary_xml,
    day,
    element,
    make_gene_response,
    make_link_response,
    make_official_name_xml,
)

PROLOG = (
    '<?xml version="1.0" encoding="UTF-8"?>\n<!DOCTYPE Reply SYSTEM "absent.dtd">\n'
)


def make_fetch_log_df(spark, bodies):
    rows = [(i, day(i), body) for i, body in enumerate(bodies)]
    return spark.createDataFrame(rows, SCHEMAS["gene_records"])


def parsed(spark, parser, bodies, *columns):
    rows = parser(make_fetch_log_df(spark, bodies)).select("body", *columns).collect()
    return {body: tuple(values) for body, *values in rows}


def test_invalid_records_get_first_matching_rejection_reason(spark):
    valid_body = make_article_response("1", "Title")
    expected_reasons = {
        valid_body: None,
        PROLOG + valid_body + "\n<!-- done -->\n": None,
        "<!-- <Early> -->" + valid_body: None,
        '<!DOCTYPE Reply [<!ENTITY bold "<b>">]>' + valid_body: None,
        make_article_xml("1", "No set around it"): None,
        element("Envelope/Envelope", valid_body): None,
        None: "empty",
        " \n\t ": "empty",
        "Gateway timed out": "malformed",
        valid_body[:-1]: "malformed",
        valid_body + "junk": "malformed",
        valid_body + valid_body: "malformed",
        make_article_response("1", "<i>unclosed"): "malformed",
        make_article_response("1", "a & b"): "malformed",
        "<PubmedArticleSet/>": "no_record",
        element("Result", f"<!-- </Result> {valid_body} -->"): "no_record",
        element("Result/Result/ERROR", "busy"): "no_record",
        element(
            "PubmedArticleSet/PubmedBookArticle/BookDocument/PMID", "5"
        ): "no_record",
        make_article_response("", "Title"): "no_id",
        element(
            "PubmedArticleSet/PubmedArticle/MedlineCitation/Other/PMID", "5"
        ): "no_id",
    }
    actual = parsed(spark, parse_articles, expected_reasons, "reason")
    assert actual == {body: (reason,) for body, reason in expected_reasons.items()}


def test_parse_articles_preserves_markup_and_whitespace_and_uses_first_abstract_section(
    spark,
):
    cases = {
        make_article_response(
            "007", " Role of <i>AB1</i> <sub>2</sub> ", "x &lt; &#946;", "more"
        ): (
            "007",
            " Role of <i>AB1</i> <sub>2</sub> ",
            "x < β",
        ),
        make_article_response("2", "<i>All</i>", "", "second"): ("2", "<i>All</i>", ""),
        element(
            "PubmedArticleSet",
            make_article_xml("3", "First"),
            make_article_xml("4", "B", "c"),
        ): (
            "3",
            "First",
            "",
        ),
    }
    assert (
        parsed(spark, parse_articles, cases, "paper_id", "title", "abstract") == cases
    )


def test_parse_genes_uses_last_official_names_or_defaults(spark):
    first_symbol = make_official_name_xml("Symbol", "A")
    last_symbol = make_official_name_xml("Symbol", " B ")
    cases = {
        make_gene_response(
            "1",
            first_symbol,
            make_official_name_xml("Full Name", "a &amp; b"),
            last_symbol,
        ): (" B ", "a & b", " "),
        make_gene_response("2", first_symbol, make_commentary_xml("Official Symbol")): (
            "",
            "",
            " ",
        ),
        make_gene_response("3", first_symbol, section="Other"): ("", "", " "),
        make_gene_response("4", species="Mus fictus"): ("", "", "Mus fictus"),
    }
    assert parsed(spark, parse_genes, cases, "symbol", "full_name", "taxonomy") == cases


def test_parse_links_reads_first_link_set_in_order(spark):
    def make_response(*content):
        gene_xml = element("IdList/Id", "6")
        return element("eLinkResult/LinkSet", gene_xml, element("LinkSetDb", *content))

    many_ids = [str(i) for i in range(200_000)]
    link_1 = element("Link/Id", "1")
    link_2 = element("Link/Id", "2")
    cases = {
        make_link_response("1", ["9", "", " 8", "9"], ["7"]): ("1", ["9", " 8", "9"]),
        make_link_response("2", [], ["7"]): ("2", []),
        make_link_response("3"): ("3", []),
        make_link_response("5", ["&#55;&amp;<!-- 8 -->"]).replace(
            "<Id>", '<Id v="1">'
        ): ("5", ["7&"]),
        make_link_response("4", many_ids): ("4", many_ids),
        make_response(
            element("Link", element("Id", "1"), element("Provider/Id", "99"))
        ): ("6", ["1"]),
        make_response(element("Info/Link/Id", "98"), element("Link/Id", "2")): (
            "6",
            ["2"],
        ),
        make_response("&lt;Link&gt;&lt;Id&gt;97&lt;/Id&gt;&lt;/Link&gt;"): ("6", []),
        PROLOG
        + make_response(element("Link/Id", "<![CDATA[</Id>]]>")): ("6", ["</Id>"]),
        make_response(link_1, "<x:Note>undeclared</x:Note>", link_2): ("6", ["1", "2"]),
        '<?xml version="1.1"?>'
        + make_response(link_1, element("Note", "&#1;"), link_2): ("6", ["1", "2"]),
        make_response(
            f"<!-- {link_1} --><?skip {link_1}?><![CDATA[{link_1}]]>", link_2
        ): ("6", ["2"]),
        make_response(element("Link/Id", f"<![CDATA[{link_1}]]>")): ("6", [link_1]),
        make_response(
            link_2, element("Link", link_2, "<Id>3</Id><Id> </Id>"), link_1
        ): ("6", [*"23 1"]),
        make_response(
            "<Link/>", '<Link a="x>y"/>', '<Link a="/>"><Id>1</Id></Link >'
        ): ("6", ["1"]),
        element("Envelope", make_response(link_1, link_2)): ("6", ["1", "2"]),
    }
    assert parsed(spark, parse_links, cases, "gene_id", "paper_ids") == cases


def test_parse_links_flags_malformed_xml_without_python_udfs(spark):
    valid_body = make_link_response("1", [str(i) for i in range(600)])
    bodies = [
        valid_body.replace("<Id>300</Id>", invalid_xml)
        for invalid_xml in ("<Id>300", "<Id>&</Id>", "</Link>")
    ]
    assert set(parsed(spark, parse_links, bodies, "reason").values()) == {
        ("malformed",)
    }
    assert not re.search(
        "Python|Arrow", get_physical_plan(parse_links(make_fetch_log_df(spark, bodies)))
    )


def test_reverting_to_earlier_symbol_creates_new_version(spark):
    bodies = [
        make_gene_response("1", make_official_name_xml("Symbol", symbol))
        for symbol in "AABBA"
    ]
    history_df = build_name_history(
        get_valid_records(parse_genes(make_fetch_log_df(spark, bodies)))
    )
    assert_same_rows(
        history_df.select("version_no", "symbol", "valid_from", "valid_to").collect(),
        [(1, "A", day(0), day(2)), (2, "B", day(2), day(4)), (3, "A", day(4), None)],
    )


def test_load_curated_file_maps_columns_by_header_and_only_left_trims_gene_ids(
    spark, tmp_path
):
    lines = [
        "score\tdiseaseName\tgeneId",
        '1\t"Tumor, ""rare""\tkind"\t   73',
        "1\t padded \t73 ",
        '1\t"two\nlines"\t073',
        "1\tback\\slash é\t7",
        "1\tback\\slash é\t7",
        "1\t\t7",
        "1\tNo gene\t  ",
    ]
    (tmp_path / "curated.tsv").write_text("\n".join(lines), "utf-8")
    assert_same_rows(
        load_curated_file(spark, f"{tmp_path}/curated.tsv", quoted=True).collect(),
        [
            ("73", 'Tumor, "rare"\tkind'),
            ("73 ", " padded "),
            ("073", "two\nlines"),
            *[("7", "back\\slash é")] * 2,
        ],
    )


def test_unquoted_curated_file_preserves_literal_quotes_and_is_splittable(
    spark, tmp_path
):
    disease_names = ['"Open quote', "Plain", '"Quoted"', 'back\\"slash', " #1, padded "]
    rows = [(str(i), disease_names[i % 5]) for i in range(5000)]
    lines = map("\t".join, [("geneId", "diseaseName"), *rows])
    (tmp_path / "plain.tsv").write_text("\n".join(lines))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 20_000)
    curated_df = read_curated_file(session, f"{tmp_path}/plain.tsv")
    assert curated_df.rdd.getNumPartitions() > 2
    assert_same_rows(curated_df.collect(), rows)


def test_quoted_curated_file_is_splittable_unless_multiline(spark, tmp_path):
    disease_names = [
        '"Open quote',
        "Plain",
        'Tab\tand "quotes"',
        'back\\"slash',
        " #1, padded ",
        '"',
    ]
    rows_by_file = {
        "large 1%.tsv": [(str(i), disease_names[i % 6]) for i in range(5000)],
        "wrapped 2%.tsv": [
            ("1", "two\nlines"),
            ("2", 'a\n3\t"like a row"\nb'),
            ("4", "Plain"),
        ],
    }
    for filename, rows in rows_by_file.items():
        with open(tmp_path / filename, "w", newline="") as file:
            csv.writer(file, delimiter="\t").writerows(
                [("geneId", "diseaseName"), *rows]
            )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 20_000)
    curated_df = read_curated_file(session, str(tmp_path), quoted=True)
    assert curated_df.rdd.getNumPartitions() > 4
    assert_same_rows(
        curated_df.collect(), [row for rows in rows_by_file.values() for row in rows]
    )


def test_gene_filter_is_pushed_down_to_curated_table_scan(spark, tmp_path):
    lines = (f"  {i % 1000}\tName {i}" for i in range(8000))
    (tmp_path / "curated.tsv").write_text("\n".join(["geneId\tdiseaseName", *lines]))
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 8)
    session.conf.set("spark.sql.maxMetadataStringLength", 1000)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    load_curated_file(session, f"{tmp_path}/curated.tsv", str(tmp_path))
    known_df = known_for_genes(session, str(tmp_path), ["73"])
    assert_same_rows(
        known_df.collect(), [("73", f"Name {i}") for i in range(73, 8000, 1000)]
    )
    assert re.search(
        r"PushedFilters: .*\bEqualTo\(gene_id,73\)", get_physical_plan(known_df)
    )
    assert (
        "ltrim" not in get_physical_plan(known_df)
        and count_scanned_rows(known_df) < 2500
    )


def test_optional_curated_columns_are_loaded_and_missing_ones_raise_on_use(
    spark, tmp_path
):
    content = "geneId\tdiseaseId\tdiseaseName\tYearInitial\n1\tD1\tTumor\tNA\n2\tD1\tTumour\t2001\n"
    (tmp_path / "curated.tsv").write_text(content)
    curated_df = load_curated_file(spark, f"{tmp_path}/curated.tsv", str(tmp_path))
    assert dict(curated_df.select("gene_id", "first_year").collect()) == {
        "1": None,
        "2": 2001,
    }
    agreement_df = curated_name_agreement(spark, str(tmp_path))
    assert agreement_df.collect() == [("D1", "Tumor", "Tumour", 91, True)]
    with pytest.raises(ValueError, match="no column source_db"):
        precision_by_source(spark, str(tmp_path))


def test_generic_terms_preserve_case_and_whitespace(spark, tmp_path):
    (tmp_path / "terms.csv").write_text('Name\na\nA\na \na\n\n""\n"b,c"\nName\n')
    terms = load_generic_terms_file(spark, f"{tmp_path}/terms.csv").collect()
    assert sorted(term for (term,) in terms) == ["A", "Name", "a", "a ", "b,c"]


def test_loaded_word_lists_are_usable_as_input_table(spark, tmp_path):
    (tmp_path / "index.noun").write_text(
        "  1 licence text\nmouse n 4 1 @ \ntumour n 1 1 @ \n"
    )
    (tmp_path / "noun.exc").write_text("mice mouse mus\n")
    load_word_lists(spark, str(tmp_path), f"{tmp_path}/tables")
    tokens_df = spark.sql(
        "SELECT explode(split('The mice didn t have tumours', ' ')) AS token"
    )
    lemmas_df = Corpus(spark, f"{tmp_path}/tables").word_lists.add_lemmas(tokens_df)
    assert dict(lemmas_df.collect()) == {"mice": "mouse", "tumours": "tumour"}


def test_missing_column_errors_include_column_name(spark, tmp_path):
    (tmp_path / "other.csv").write_text("geneId\n1\n")
    with pytest.raises(ValueError, match="no column diseaseName"):
        load_curated_file(spark, f"{tmp_path}/other.csv")
    with pytest.raises(ValueError, match="no column Name"):
        load_generic_terms_file(spark, f"{tmp_path}/other.csv")
    with pytest.raises(ValueError, match="no column abstract"):
        conform_papers(spark.sql("SELECT 1 AS paper_id, 'a' AS title"))


@pytest.mark.parametrize("per_file", [1, 4])
def test_load_article_dump_returns_all_versions_regardless_of_file_layout(
    spark, tmp_path, per_file
):
    articles = [
        make_article_xml("01", "A <i>b</i> &amp; c", "", "two"),
        make_article_xml("01", "Revised"),
        make_article_xml("", "No id"),
        make_article_xml("2", "", " β "),
    ]
    for start in range(0, len(articles), per_file):
        document = PROLOG + element(
            "PubmedArticleSet", *articles[start : start + per_file]
        )
        (tmp_path / f"{start}.xml").write_text(document, "utf-8")
    assert_same_rows(
        load_article_dump(spark, str(tmp_path)).collect(),
        [
            ("01", "A <i>b</i> & c", "", 2),
            ("01", "Revised", "", 0),
            ("2", "", " β ", 1),
        ],
    )

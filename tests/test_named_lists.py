"""Test publishing result files under display names and comparing results with archived files."""

from pathlib import Path

import pytest

from nosomine.plans.reports import compare_with_archive
from nosomine.sinks.named_lists import NamedLists, read_named_lists
from tests.expected import assert_same_rows

ENTRIES = [
    'say "ah", twice',
    "β 𝛼",
    " padded ",
    "a\\b",
    "two\nlines",
    "",
    "same",
    "same",
]


def publish(sink, spark, symbols, entries, asked=()):
    """Publish candidate lists for the given genes and return every file's entries by file name."""
    labels = [
        (i, "candidates", f"{symbol}({i})_diseases") for i, symbol in symbols.items()
    ]
    entry_rows = [
        (i, "candidates", *entry) for i in symbols for entry in enumerate(entries, 1)
    ]
    sink.publish(
        spark.createDataFrame(labels, "gene_id string, kind string, list_name string"),
        spark.createDataFrame(
            entry_rows, "gene_id string, kind string, ord int, disease string"
        ),
        spark.createDataFrame([(i,) for i in {*symbols, *asked}], "gene_id string"),
    )
    return dict(sink.read().select("file_name", "diseases").collect())


def get_storage_path(spark, directory, store):
    """Return the directory as a mounted path, or as a ViewFS URI only Spark connectors can open."""
    if store == "mounted":
        return str(directory)
    mount_key = f"fs.viewfs.mounttable.{directory.name}.link./out"
    spark._jsc.hadoopConfiguration().set(mount_key.replace("_", ""), directory.as_uri())
    return f"viewfs://{directory.name.replace('_', '')}/out"


def test_file_names_are_escaped_and_shortened_and_entries_round_trip(spark, tmp_path):
    file_names = {
        ("1", "A/B\\c:%\t\x7f"): "A%2FB%5Cc%3A%25%09%7F(1)_diseases.csv",
        ("2", "_β+ [x]*(y)"): "_β+ [x]*(y)(2)_diseases.csv",
        ("../3+%2F", ".."): "..(..%2F3+%252F)_diseases.csv",
        ("4", "é" * 119 + "x"): "é" * 119 + "x(4)_diseases.csv",
        ("5", "é" * 120): "(5)_diseases.csv",
    }
    sink = NamedLists(spark, str(tmp_path))
    actual = publish(sink, spark, dict(file_names.keys()), ENTRIES)
    assert actual == dict.fromkeys(file_names.values(), ENTRIES)
    paths = {
        Path(row.path.removeprefix("file:")) for row in sink.index.read().collect()
    }
    assert paths == set((tmp_path / "named_lists/edition-1").iterdir())
    parsed_rows = (
        read_named_lists(spark, sink.folder).select("gene_id", "file_name").collect()
    )
    assert dict(parsed_rows) == {
        gene_id: name for (gene_id, _), name in file_names.items()
    }


@pytest.mark.parametrize("store", ["mounted", "remote"])
def test_publish_overwrites_files_and_drops_stale_symbols(spark, tmp_path, store):
    def list_csv_files(edition):
        return {
            file.name
            for file in (tmp_path / f"named_lists/edition-{edition}").glob("*.csv")
        }

    sink = NamedLists(spark, get_storage_path(spark, tmp_path, store))
    first = publish(sink, spark, {"1": "A/β", "2": "_B", "3": "C"}, ["old", "a,b"])
    second = publish(sink, spark, {"1": "A/β"}, [])
    assert second == first | {"A%2Fβ(1)_diseases.csv": []}
    assert sink.folder.endswith("edition-1")
    assert (
        tmp_path / "named_lists/edition-1/A%2Fβ(1)_diseases.csv"
    ).read_text() == "DiseaseName\n"

    third = publish(sink, spark, {"1": "NEW"}, ["new"], asked=["3"])
    assert third == {
        "NEW(1)_diseases.csv": ["new"],
        "_B(2)_diseases.csv": ["old", "a,b"],
    }
    assert list_csv_files(2) == set(third) and list_csv_files(1) == set(first)
    unchanged_file = tmp_path / "named_lists/edition-2/_B(2)_diseases.csv"
    assert unchanged_file.read_text() == 'DiseaseName\nold\n"a,b"\n'


def test_publish_with_empty_input_produces_no_files(spark, tmp_path):
    assert publish(NamedLists(spark, str(tmp_path)), spark, {}, []) == {}


def test_compare_with_archive_matches_by_gene_id_and_leaves_files_unchanged(
    spark, small, tmp_path
):
    archived_files = {
        "OLD(9)1(1)_diseases.csv": "﻿DiseaseName\r\nflu\r\nflu\r\n\r\nasthma\r\ncancer",
        "OTHER(1)_filtered_diseases.csv": "DiseaseName\nasthma\nnot a candidate\n",
        "(0%2F%7)_diseases.csv": 'DiseaseName\n"a, b"\n',
        "notes_diseases.csv": "DiseaseName\nignored\n",
        "A(1).png": "ignored",
    }
    for name, text in archived_files.items():
        (tmp_path / name).write_bytes(text.encode())
    changes_df = compare_with_archive(spark, small.folder, str(tmp_path)).filter(
        "gene_id != '2'"
    )
    assert_same_rows(
        changes_df.collect(),
        [
            ("1", "flu", "gone", 1, None, False, False),
            ("1", "asthma", "kept", 3, 3, True, False),
            ("1", "cancer", "kept", 4, 2, False, True),
            ("1", "breast cancer tumour", "new", None, 1, False, True),
            ("0/%7", "a, b", "gone", 1, None, False, False),
        ],
    )
    assert {
        file.name: file.read_bytes().decode() for file in tmp_path.iterdir()
    } == archived_files

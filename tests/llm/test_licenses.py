"""Tests for license scanning against a brute-force sliding-window search."""

import random
import re
from itertools import pairwise

import pyarrow as pa
import pytest

from nosomine.llm import queries
from nosomine.llm.license_notices import DISTINGUISHING_WORDS_PATTERN, standard_notices
from nosomine.llm.licenses import NoticeIndex, scan_licenses
from tests.llm.made_up import (
    assert_input_preserved,
    documents,
    make_edge_case_documents,
    prose,
    read_table_rows,
    words,
)

INDEX = NoticeIndex(standard_notices())
APACHE_NOTICE = "Licensed under the Apache License, Version 2.0"
CREATIVE_COMMONS_NOTICE = "licensed under a Creative Commons"


def compute_max_containment(notice, tokens):
    notice_shingles = set(zip(notice, notice[1:]))
    shingles = list(zip(tokens, tokens[1:]))
    window_size = -(-5 * (len(notice) - 1) // 4)
    counts = (
        len(notice_shingles.intersection(shingles[i : i + window_size]))
        for i in range(len(shingles))
    )
    return max(counts) / len(notice_shingles)


@pytest.mark.parametrize("length", [2, 3, 5, 8, 15, 28, 70, 200])
def test_banded_lookup_matches_brute_force(length):
    rng = random.Random(length)
    notice = [f"term{i}" for i in range(length)]
    texts = []
    for seed in range(150):
        mutated = list(notice)
        for _ in range(rng.randint(0, length // 5 + 1)):
            pos = rng.randrange(length)
            mutated[pos : pos + rng.randint(0, 1)] = ["other"]
        texts.append([*words(seed, seed), *mutated, *words(-seed, rng.randint(0, 90))])
    actual = NoticeIndex([("X", " ".join(notice))]).scan(pa.array(map(" ".join, texts)))
    containments = [compute_max_containment(notice, text) for text in texts]
    assert min(containments) < 0.8 <= max(containments)
    assert [[match.containment for match in matches] for matches in actual] == [
        [containment] if containment >= 0.8 else [] for containment in containments
    ]


def test_each_standard_notice_matches_only_its_own_license():
    names, notices = zip(*standard_notices())
    actual = INDEX.scan(
        pa.array(f"{prose(1)} {notice.upper()} {prose(2)}" for notice in notices)
    )
    assert [[match.license for match in matches] for matches in actual] == [
        [n] for n in names
    ]


@pytest.mark.parametrize(
    ("line", "name"),
    [
        ("// SPDX-License-Identifier: MIT", "MIT"),
        ("# SPDX-License-Identifier: GPL-3.0-or-later", "GPL-3.0"),
        ("/* SPDX-License-Identifier: BSD-3-Clause */", "BSD-3-Clause"),
        ("It is licensed under the GNU General Public License, version 1.", "GPL-1.0"),
        ("Licensed under CC BY 2.5.", "CC-BY-2.5"),
        (
            f"{CREATIVE_COMMONS_NOTICE} Attribution-NoDerivs 3.0 Unported License",
            "CC-BY-ND-3.0",
        ),
        (
            f"{CREATIVE_COMMONS_NOTICE} Attribution-Non-Commercial 4.0 License",
            "CC-BY-NC-4.0",
        ),
        ("licensed under the GNU General Public License v3", "GPL-3.0"),
        ("SPDX-License-Identifier: MIT OR GPL-3.0", "MIT GPL-3.0"),
        (
            "SPDX-License-Identifier: (X11 AND GPL-2.0+ WITH Note) or mit",
            "X11 GPL-2.0 MIT",
        ),
        (f"{CREATIVE_COMMONS_NOTICE} Attribution-ShareAlike-NonCommercial 4.0", ""),
        (f"{CREATIVE_COMMONS_NOTICE} Attribution-NoDerivative 5.0", ""),
        ("licensed under the GNU Library General Public License, version 2", ""),
    ],
)
def test_identifies_spdx_tags_and_older_license_versions(line, name):
    (matches,) = INDEX.scan(pa.array([f"{prose(1)}\n{line}\n{prose(2)}"]))
    assert [match.license for match in matches] == name.split()


def test_mutated_notices_match_exhaustive_template_search():
    def tokenize(text):
        return re.findall("[a-z0-9]+", text.lower())

    def get_distinguishing_words(tokens):
        return [
            word for word in tokens if re.fullmatch(DISTINGUISHING_WORDS_PATTERN, word)
        ]

    notices = [
        (name, tokenize(text))
        for name, text in standard_notices()
        if "SPDX" not in text
    ]

    def find_best_license(tokens):
        shingles, candidates = list(pairwise(tokens)), []
        for name, notice in notices:
            notice_shingles, window_size = set(pairwise(notice)), -(
                -5 * (len(notice) - 1) // 4
            )
            for start in (
                pos for pos, pair in enumerate(shingles) if pair in notice_shingles
            ):
                overlap = notice_shingles.intersection(
                    shingles[start : start + window_size]
                )
                stop = max(shingles.index(pair, start) for pair in overlap) + 2
                words_match = get_distinguishing_words(
                    tokens[start:stop]
                ) == get_distinguishing_words(notice)
                if words_match and 5 * len(overlap) >= 4 * len(notice_shingles):
                    candidates.append(
                        (len(notice_shingles) - 2 * len(overlap), start, name)
                    )
        return [name for *_, name in sorted(candidates)[:1]]

    rng, texts = random.Random(0), []
    for _, notice in notices * 2:
        pos, mutated = rng.randrange(len(notice)), list(notice)
        mutated[pos : pos + rng.randint(0, 1)] = rng.choice([[], ["other"], ["nc"]])
        texts.append([*words(pos, 9), *mutated, *words(-pos, 9)])
    actual = [
        [match.license for match in matches]
        for matches in INDEX.scan(pa.array(map(" ".join, texts)))
    ]
    assert (
        actual == list(map(find_best_license, texts))
        and 50 < actual.count([]) < len(actual) - 50
    )
    for text, names in zip(texts, actual):
        is_restricted = re.search(
            r"\b(nc|nd|sa)\b.*\d|commercial|deriv|alike", " ".join(text[11:])
        )
        assert not (is_restricted and names and re.fullmatch(r"CC-BY-[\d.]+", names[0]))


def test_spans_use_code_point_offsets_in_long_texts():
    texts = [
        f"“İ😀” {prose(n, n)}\n{APACHE_NOTICE}. All rights\nreserved."
        for n in range(2030, 2055)
    ]
    for text, matches in zip(texts, INDEX.scan(pa.array(texts))):
        assert [text[m.start : m.stop] for m in matches] == [
            APACHE_NOTICE,
            "All rights\nreserved",
        ]


def test_scattered_or_similar_words_do_not_match():
    scattered = f"Licensed under the Apache {prose(1)} Apache License, Version 2.0"
    assert (
        INDEX.scan(pa.array([scattered, "Released under the bridge", "All rights"]))
        == [[]] * 3
    )


def test_rejects_notice_shorter_than_one_shingle():
    with pytest.raises(ValueError, match="fewer than 2 words"):
        NoticeIndex([("X", "MIT")])


def test_edge_case_rows_have_no_licenses_and_repeated_licenses_are_deduplicated(spark):
    input_df = make_edge_case_documents(spark)
    actual = assert_input_preserved(
        scan_licenses(input_df), input_df, "matches", "licenses"
    )
    assert all(row.matches == row.licenses == [] for row in actual)
    assert scan_licenses(input_df.limit(0)).collect() == []
    (repeated,) = scan_licenses(
        documents(spark, [(1, f"{APACHE_NOTICE} {APACHE_NOTICE}")])
    ).collect()
    assert (repeated.licenses, len(repeated.matches)) == (["Apache-2.0"], 2)


def test_job_detects_all_license_notices_in_generated_documents(spark, corpus):
    notice_pattern = re.compile("(?i)(licensed|released)\\W+under|rights\\W+reserved")
    rows = read_table_rows(corpus, "documents")
    expected_ids = {row["doc_id"] for row in rows if notice_pattern.search(row["text"])}
    actual = queries.document_licenses(spark, corpus).collect()
    assert len(actual) == len(rows)
    assert {row.doc_id for row in actual if row.licenses} == expected_ids != set()

"""Tests for main-text extraction. All pages are synthetic, and some have malformed markup."""

import html
import re
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nosomine.llm import queries
from nosomine.llm.main_text import MainTextModel, find_max_subarray, count_tokens
from nosomine.llm.markup import tokenize
from tests.llm.made_up import (
    assert_input_preserved,
    prose,
    read_table_rows,
    add_conflicting_columns,
)

ONE = prose(1, 40)
TWO = prose(2, 30)
NOISE = prose(3, 200)
MENU = "".join(
    f"<li><a href='/{word}'>{word}</a>" for word in ("Home", "News", "About us")
)
COMMENTS = "".join(
    f"<div><a href=/u>User</a><p>{prose(n, 50)}</p></div>" for n in range(9)
)

# Every layout contains the same three-line article: "Title", ONE and TWO.
LAYOUTS = (
    {
        "declared": f"""<header>Site<nav><ul>{MENU}</ul></nav></header><p>We use cookies.</p><main>
        <article><header><h1>Title</h1></header><p>{ONE}<div class="ad-slot">{NOISE}</div>
        <aside><ul>{MENU}</ul></aside><p>{TWO}</p><form>Sign up<input></form><footer>By me</footer>
        </article><section id=comments><article>{NOISE}</article></section></main>""",
        "named boxes": f"""<div id="header"><h1>Site</h1></div><div class="left sidebar">{NOISE}</div>
        <div class="wrap has-sidebar"><h2>Title</h2><p>{ONE}</p><div class="advert"><b>Buy</b></div>
        <p>{TWO}</p></div><div class="comment-list"><p>{NOISE}</p></div>""",
        "unnamed boxes": f"""<div><div><ul>{MENU}</ul></div></div><div><h1>Title</h1><p>{ONE}</p>
        <p>{TWO}</p></div><div><ul>{MENU}</ul><div>Copyright by someone</div></div>""",
        "unnamed comments": f"""<div class=a><p>{prose(4, 15)}</div><div class=b><h1>Title</h1>
        <div class=c><p>{ONE}</div><div class=c><p>{TWO}</div></div><div class=d>{COMMENTS}""",
        "table": f"""<table><tr><td><ul>{MENU}</ul><td>Title<br>{ONE}<br><br>{TWO}
        <tr><td><a href=/>Back</a></table>""",
        "all in a form": f"<FORM><NAV>{MENU}</NAV><H1>Title</H1><P>{ONE}<P>{TWO}</FORM>",
        "scripts and hidden parts": f"""<title>No</title><style>p>a{{}}</style><article><h1>Title</h1>
        <script>x = "</p><p>no";</script><!-- <p>no</p> --><p title="a>b">{ONE}<i hidden>no</i>
        </p><p style="display: none">no</p></b></div><p>{TWO}<button>no</button><!-- open""",
        "comment as a sibling": f"""<article><h1>Title</h1><p>{ONE}<p>{TWO}</article>
        <article><p>{NOISE}</p></article>""",
        "state in a class": f"""<nav>{MENU}</nav><article class="post comments-open"><h2>Title</h2>
        <p>{ONE}<p>{TWO}</article>""",
        "sections of furniture": f"""<article><h1>Title</h1><p>{ONE}<section id=related-posts><h2>More
        </h2>{MENU}</section><p>{TWO}<section id=comments>{COMMENTS}</section></article>""",
        "huge margin": f"<article><h1>Title</h1><p>{ONE}<p>{TWO}</article><p>{prose(5, 50_000)}",
    }
    | {
        anchor: f"<article><h1>Title</h1><p>{ONE}<section id={anchor}><p>{TWO}</section></article>"
        for anchor in ("discussion", "related-work", "market-share")
    }
)
EXAMPLE_MODEL = MainTextModel.from_examples()


def extract(spark, pages, model=EXAMPLE_MODEL):
    pages_df = spark.createDataFrame(
        list(enumerate(pages)), "page_id long, html string"
    )
    return [row.text for row in sorted(model.extract(pages_df).collect())]


@settings(deadline=None)
@given(st.lists(st.integers(-5, 5), max_size=12))
def test_max_subarray_matches_brute_force(scores):
    start, stop = find_max_subarray(scores)
    offsets = range(len(scores) + 1)
    assert sum(scores[start:stop]) == max(
        sum(scores[i:j]) for i in offsets for j in offsets
    )


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "< > / p a li nav div script <!-- = ' & article".split() + [" "]
        )
    )
)
def test_tokenizes_arbitrary_markup_and_only_text_has_positive_weight(fragments):
    for token in tokenize("".join(fragments)):
        assert (EXAMPLE_MODEL.weight(*token[:3]) > 0) == bool(token.text)


def test_max_subarray_returns_first_span_on_tie():
    assert find_max_subarray([2, -5, 2]) == (0, 1)


@pytest.mark.parametrize("with_corpus", [False, True])
def test_extracts_article_from_every_layout(spark, corpus, with_corpus):
    pages_df = queries.read_table(spark, corpus, "pages")
    model = MainTextModel.fit(pages_df) if with_corpus else EXAMPLE_MODEL
    actual = dict(zip(LAYOUTS, extract(spark, LAYOUTS.values(), model)))
    assert actual == dict.fromkeys(LAYOUTS, f"Title\n{ONE}\n{TWO}")


@pytest.mark.parametrize(
    "layout", ["unnamed boxes", "unnamed comments", "comment as a sibling"]
)
def test_main_text_is_highest_scoring_span(layout):
    tokens = tokenize(LAYOUTS[layout])
    scores = list(EXAMPLE_MODEL.scores(tokens))
    start, stop = max(
        combinations(range(len(tokens) + 1), 2), key=lambda r: sum(scores[slice(*r)])
    )
    expected = " ".join(token.text for token in tokens[start:stop])
    assert EXAMPLE_MODEL.main_text(LAYOUTS[layout]).split() == expected.split()


def test_markup_used_as_label_does_not_leak_into_features():
    zones = {
        zone for zone, *_ in count_tokens((page, None) for page in LAYOUTS.values())
    }
    assert zones == {"core", "plain", "furniture"}


def test_generated_pages_require_both_training_and_max_subarray_scan(
    corpus, monkeypatch
):
    pages = [row["html"] for row in read_table_rows(corpus, "pages")]
    correct_texts = set(map(EXAMPLE_MODEL.main_text, pages))
    assert correct_texts.isdisjoint(map(MainTextModel().main_text, pages))
    constant_score_model = MainTextModel(EXAMPLE_MODEL.counts)
    monkeypatch.setitem(
        vars(constant_score_model), "scores", lambda tokens: [1] * len(tokens)
    )
    assert correct_texts.isdisjoint(map(constant_score_model.main_text, pages))


def test_decodes_entities_and_breaks_lines_only_at_block_elements(spark):
    page = "<main><p> a&amp;b\n <i>c</i><b>d</b>&nbsp;&#955; &lt;p&gt; 1 < 2</p><p> </p><li>e"
    assert extract(spark, [page]) == ["a&b cd λ <p> 1 < 2\ne"]


def test_training_labels_override_priors(spark):
    def make_page(seed):
        return (
            f"<p>{prose(-seed, 50)}</p><hr><dl><dd>{prose(seed, 30)}<dd>End of it.</dl>"
        )

    labelled = [
        (make_page(seed), f"{prose(seed, 30)}\nEnd of it.") for seed in range(1, 60)
    ]
    train_df = spark.createDataFrame(
        [*labelled, (None, None)], "html string, truth string"
    )
    model = MainTextModel.fit(train_df, label_column="truth")
    assert model.weight("core", "", "dd") > model.weight("core", "", "p") > 0
    short_teaser = make_page(99).replace(prose(-99, 50), prose(-99, 12))
    assert extract(spark, [short_teaser], model) == [f"{prose(99, 30)}\nEnd of it."]
    assert extract(spark, [short_teaser])[0].startswith(prose(-99, 12))


def test_handles_edge_case_pages(spark):
    long_text = prose("long", 200_000)
    expected = {
        None: "",
        "": "",
        "<": "<",
        f"<nav>{MENU}": "",
        "bare": "bare",
        f"<p>{long_text}": long_text,
    }
    expected["<div>" * 20_000 + "deep"] = "deep"
    input_df = add_conflicting_columns(
        spark.createDataFrame([(page,) for page in [*expected, ""]], "html string")
    )
    actual = assert_input_preserved(
        MainTextModel.fit(input_df).extract(input_df), input_df, "text"
    )
    assert {row.html: row.text for row in actual} == expected
    assert (
        MainTextModel.fit(input_df.limit(0)).extract(input_df.limit(0)).collect() == []
    )


def test_job_extracts_article_text_from_generated_pages(spark, corpus):
    expected = []
    for page in read_table_rows(corpus, "pages"):
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        text = "\n".join(
            " ".join(html.unescape(part).split()) for part in blocks if part.strip()
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted(queries.page_texts(spark, corpus).collect()) == expected

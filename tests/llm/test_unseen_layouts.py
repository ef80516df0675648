"""Test main-text extraction on layouts absent from the labelled pages. All pages are synthetic."""

from collections import Counter

import pytest

from nosomine.llm.main_text import MainTextModel
from tests.llm.made_up import prose

TITLE = prose("title", 7)
HEADING = prose("heading", 3)
ONE = prose("one", 70)
TWO = prose("two", 45)
THREE = prose("three", 90)
ARTICLE = "\n".join([TITLE, ONE, HEADING, TWO, THREE])

BODY = f"<p>{ONE}</p><h2>{HEADING}</h2><p>{TWO}</p><p>{THREE}</p>"
SHORT = prose("short", 9)
BLURB = prose("blurb", 35)
REMARK = prose("remark", 40)
LINKS = (
    "<ul>"
    + "".join(f"<li><a href=/{n}>{prose(n, 2)}</a></li>" for n in range(6))
    + "</ul>"
)

LAYOUTS = {
    "blog theme": f"""<body class="single has-sidebar"><header class=site-header><p>{SHORT}</p>
        <nav>{LINKS}</nav></header><div id=content class=site-content><main id=main>
        <article class="post-12 post type-post"><header class=entry-header><h1>{TITLE}</h1></header>
        <div class=entry-content>{BODY}</div><footer class=entry-footer>{SHORT}</footer></article>
        <div id=comments><ol><li><article class=comment-body><p>{REMARK}</p></article></ol></div>
        </main><aside id=secondary><p>{BLURB}</p></aside></div><footer>{SHORT}</footer>""",
    "encyclopedia": f"""<div id=content role=main><div id=siteNotice>{SHORT}</div><h1>{TITLE}</h1>
        <div id=bodyContent><p>{ONE}</p><div id=toc role=navigation>{LINKS}</div>
        <h2><span id=History>{HEADING}</span></h2><p>{TWO}</p><p>{THREE}</p>
        <div id=catlinks>{LINKS}</div></div></div><div id=panel>{LINKS}</div>
        <div id=footer><p>{BLURB}</p></div>""",
    "newspaper": f"""<div class=cookie-banner><p>{BLURB}</p></div><div class=masthead>{LINKS}</div>
        <div class=story><h1 itemprop=headline>{TITLE}</h1><div class=share-tools>{LINKS}</div>
        <div itemprop=articleBody><p>{ONE}</p><div class=inline-promo><p>{BLURB}</p></div>
        <h2>{HEADING}</h2><p>{TWO}</p><div id=adSlot2>{SHORT}</div><p>{THREE}</p></div></div>
        <div class=most-read><h3>{SHORT}</h3>{LINKS}</div>""",
    "manual": f"""<div class=related role=navigation>{LINKS}</div><div class=document>
        <div class=body role=main><section id=usage><h1>{TITLE}</h1><p>{ONE}</p>
        <section id=options><h2>{HEADING}</h2><div class=highlight><pre>{TWO}</pre></div>
        <p>{THREE}</p></section></section></div><div class=contents>{LINKS}</div></div>
        <div class=footer>{SHORT}</div>""",
    "generated classes": f"""<div class=x1f><div class=k9>{LINKS}</div></div><div class=q3><div
        class=z7><h1>{TITLE}</h1></div><div class=b4><p>{ONE}</p></div><div class=m2><h2>{HEADING}
        </h2></div><div class=b4><p>{TWO}</p></div><div class=b4><p>{THREE}</p></div></div>
        <div class=w8>{LINKS}<div class=j5>{SHORT}</div></div>""",
    "grid": f"""<div class="navbar navbar-dark">{LINKS}</div><div class=container><div class=row>
        <div class=col-8><h1>{TITLE}</h1>{BODY}</div><div class=col-4><div class=card><h4>About
        </h4><p>{BLURB}</p></div><div class=card>{LINKS}</div></div></div></div>""",
    "bare page": f"""<body bgcolor=white><center><a href=/>Home</a> | <a href=/up>Up</a></center>
        <hr><h1>{TITLE}</h1>{BODY}<hr><address>{SHORT}</address>""",
    "headline above": f"""<nav>{LINKS}</nav><main><div class=hero><h1>{TITLE}</h1></div>
        <article>{BODY}</article></main><footer>{SHORT}</footer>""",
    "teasers first": f"""<div class=top><article><h3><a href=/a>{SHORT}</a></h3><p>{BLURB}</p>
        </article><article><h3><a href=/b>{SHORT}</a></h3><p>{REMARK}</p></article></div>
        <article><h1>{TITLE}</h1>{BODY}</article>""",
    "nested comments": f"""<article><header><h1>{TITLE}</h1></header>{BODY}<section>
        <article><footer>{SHORT}</footer><p>{REMARK}</p></article>
        <article><footer>{SHORT}</footer><p>{BLURB}</p></article></section></article>""",
    "camel case": f"""<div id=topNav>{LINKS}</div><div class=mainColumn><h1>{TITLE}</h1>{BODY}
        <div class=relatedStories><p>{BLURB}</p></div><div class=userComments><p>{REMARK}</p></div>
        </div><div id=pageFooter>{SHORT}</div>""",
    "nested tables": f"""<table><tr><td><a href=/>{SHORT}</a></td></tr><tr><td><table>
        <tr><td><h1>{TITLE}</h1></td></tr><tr><td>{ONE}</td></tr><tr><td><b>{HEADING}</b></td></tr>
        <tr><td>{TWO}</td></tr><tr><td>{THREE}</td></tr></table></td></tr>
        <tr><td class=small>{SHORT} <a href=/stop>Leave</a></td></tr></table>""",
}


def accuracy(model):
    """Return word-level precision and recall of the extracted text across all layouts."""
    expected_counts = Counter(ARTICLE.split())
    extracted_counts = [
        Counter(model.main_text(page).split()) for page in LAYOUTS.values()
    ]
    n_correct = sum((counts & expected_counts).total() for counts in extracted_counts)
    return n_correct / sum(map(Counter.total, extracted_counts)), n_correct / (
        expected_counts.total() * len(extracted_counts)
    )


def test_extraction_has_high_precision_and_recall():
    precision, recall = accuracy(MainTextModel.from_examples())
    assert precision > 0.9 and recall > 0.95


@pytest.mark.parametrize(
    "layout", sorted(LAYOUTS.keys() - {"encyclopedia", "bare page"})
)
def test_extraction_is_exact_unless_container_has_unmarked_trailing_boilerplate(layout):
    assert MainTextModel.from_examples().main_text(LAYOUTS[layout]) == ARTICLE


@pytest.mark.parametrize(
    "inner",
    [
        f"<article><p>{ONE}<p>{HEADING}<p>{TWO}<p>{THREE}</article>",
        f"<p>{ONE}<article><h2>{HEADING}</h2><p>{TWO}</article><p>{THREE}",
    ],
    ids=["most words", "heading"],
)
def test_nested_article_with_heading_or_most_words_is_not_treated_as_comment(inner):
    page = f"<article><h1>{TITLE}</h1>{inner}</article><aside>{prose('aside', 900)}</aside>"
    assert MainTextModel.from_examples().main_text(page) == ARTICLE


def test_training_on_labelled_examples_improves_precision():
    assert accuracy(MainTextModel.from_examples())[0] > accuracy(MainTextModel())[0]

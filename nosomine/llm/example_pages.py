"""Synthetic pages in common layouts with ground-truth main text, for corpora without labels.

The only features are markup and word counts, so prose is a repeated filler word. In the templates,
``{12}`` expands to twelve words of article text and ``[12]`` to twelve words of boilerplate.
"""

import re
from collections.abc import Iterator
from itertools import cycle, product

_LINKS_HTML = "<ul>" + "<li><a href=/>[2]</a></li>" * 4 + "</ul>"
_COMMENT_HTML = "<div><a href=/>[1]</a><p>[30]</p></div>"

# Each template has a %s placeholder for the article body.
_PAGE_TEMPLATES = (
    f"<header>[3]<nav>{_LINKS_HTML}</nav></header><article><h1>{{7}}</h1>%s</article><footer>[9]",
    f"<p>[15]</p><main><header><h1>{{7}}</h1></header>%s</main><aside>[40]{_LINKS_HTML}</aside>",
    f"<article><h1>{{7}}</h1>%s</article><article><p>[50]</p></article><div>{_COMMENT_HTML * 2}</div>",
    f"<div id=menu>{_LINKS_HTML}</div><div><h2>{{7}}</h2>%s</div><div class=comments>{_COMMENT_HTML}</div>",
    f"<div>{_LINKS_HTML}</div><div><h1>{{7}}</h1><div>%s</div></div><div>{_LINKS_HTML}<div>[6]</div></div>",
    "<div><p>[12]</p></div><h1>{7}</h1><div class=text>%s</div><div class=text>{40}</div>",
    f"<div><p>[12]</p></div><div><h1>{{7}}</h1><div>%s</div></div><div>{_COMMENT_HTML * 5}</div>",
    f"<table><tr><td>{_LINKS_HTML}</td><td>{{7}}<br>%s</td></tr><tr><td><a href=/>[2]</a></table>",
)

# Words that indicate boilerplate in a CSS class but can also be the topic of a content section.
_SUBJECTS = """advertising alert complementary consent cookies copyright disclaimer discussion menu
    modal navigation notice related reply share sharing social sponsor""".split()

_BOILERPLATE_TEMPLATES = (
    "<aside><h3>[3]</h3><p>[40]</p></aside><form><p>[12]</p><button>[2]</button></form>",
    "<div class=ad><b>[3]</b>[30]</div><div class=share>[4]</div><p hidden>[20]</p>",
    f"<section id=related><h2>[2]</h2>{_LINKS_HTML}</section><div class=notice><p>[30]</p></div>",
    f"<section id=comments><h2>[2]</h2>{_COMMENT_HTML * 4}</section>",
    f"<div class=discussion>{_COMMENT_HTML * 4}</div>",
)
_CONTENT_TEMPLATES = (
    "<h2>{4}</h2><p>{40}</p><ul><li>{8}</li><li>{8}</li></ul><blockquote>{20}</blockquote>",
    "<p>{20}<br>{20}<br><br>{5} <b>{2}</b> <a href=/>{2}</a> {9}</p><pre>{12}</pre>",
    *_BOILERPLATE_TEMPLATES,
)


def generate_example_pages() -> Iterator[tuple[str, str]]:
    """Yield ``(html, main_text)`` pairs."""
    sections = (
        f"<section id={word}><h2>{{3}}</h2><p>{{40}}</p></section>"
        for word in _SUBJECTS
    )
    for template, content in (
        *product(_PAGE_TEMPLATES, _CONTENT_TEMPLATES),
        *zip(cycle(_PAGE_TEMPLATES), sections),
    ):
        page = template % f"<p>{{50}}</p>{content}<p>{{30}}</p>"
        page = re.sub(r"\{(\d+)\}", lambda match: " article" * int(match[1]), page)
        page = re.sub(r"\[(\d+)\]", lambda match: " other" * int(match[1]), page)
        blocks = re.split("<[^>]*>", re.sub(r"</?[ab]\b[^>]*>", "", page))
        yield page, "\n".join(block for block in blocks if "article" in block)

"""Extract the article of a web page as its maximum-scoring subsequence (Pasternack and Roth 2009).

Words have positive scores and tags negative ones. Labelled pages are used to estimate the
probability ``p`` that a token is article content, given its zone, cue and kind. A word scores
``-log(1 - p)`` and a tag ``log(p)``, so menu words add little and tags between paragraphs incur
only a small penalty.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nosomine.llm.example_pages import generate_example_pages
from nosomine.llm.frames import sanitize_text, with_computed_columns
from nosomine.llm.markup import CORE, FURNITURE, MAIN, MARGIN, PLAIN, Token, tokenize
from nosomine.llm.words import iter_chunks

# Smoothing pseudocount: the weight, in tokens, of a broader class's probability in a narrower one.
_PRIOR_TOKENS = 20

# Probabilities are clipped this far from 0 and 1, further for zones with weaker markup evidence.
_ZONE_ERROR_RATES = {MAIN: 1e-5, MARGIN: 1e-5, FURNITURE: 0.02, CORE: 0.02, PLAIN: 0.02}

_COUNTS_SCHEMA = "zone string, cue string, kind string, is_content boolean, n long"


@dataclass(frozen=True)
class MainTextModel:
    """A main text extractor based on token ``counts`` by zone, cue, kind and content label.

    Observed counts quickly outweigh the ``prior`` model. With neither, all words get the same
    score, as do all tags.
    """

    counts: Mapping[tuple[str, str, str, bool], int] = field(default_factory=dict)
    prior: "MainTextModel | None" = None

    @classmethod
    def from_examples(cls) -> "MainTextModel":
        """Build a model from the labelled example pages bundled with the package."""
        return cls(count_tokens(generate_example_pages()))

    @classmethod
    def fit(
        cls,
        pages: DataFrame,
        html_column: str = "html",
        label_column: str | None = None,
    ) -> "MainTextModel":
        """Fit a model by counting labelled tokens by feature, using the example pages as a prior.

        ``label_column`` holds a page's ground-truth main text, one block per line. An unlabelled
        page is labelled from its markup if that declares an article, and is skipped otherwise. To
        avoid label leakage, such a page's features are counted as if it had no declaration.
        """
        label = F.col(label_column) if label_column else F.lit(None)
        token_counts = (
            pages.select(
                sanitize_text(html_column), F.make_valid_utf8(label.cast("string"))
            )
            .toDF("html", "label")
            .mapInArrow(_count_batches, _COUNTS_SCHEMA)
            .groupBy("zone", "cue", "kind", "is_content")
            .sum("n")
        )
        return cls(
            {row[:4]: row[4] for row in token_counts.collect()}, cls.from_examples()
        )

    def extract(self, pages: DataFrame, html_column: str = "html") -> DataFrame:
        """Add each page's main ``text``, which is empty if the page is null, empty or has none.

        The highest-scoring region, or the first on a tie, is expanded to block boundaries. Words in
        it with a boilerplate cue are dropped unless such words are mostly content. Character
        references are decoded, whitespace is collapsed, and blocks are joined by line feeds;
        ``<br>`` also ends a block. Pages are never truncated.
        """

        def extract_batch(batch: pa.Array) -> Iterator[list]:
            for chunk in iter_chunks(batch):
                yield [[self.main_text(html) for html in chunk.to_pylist()]]

        return with_computed_columns(
            pages, sanitize_text(html_column), "text string", extract_batch
        )

    def main_text(self, html: str) -> str:
        """Extract the main text of a single page."""
        tokens = tokenize(html)
        start, stop = find_max_subarray(self.scores(tokens))
        if start == stop:
            return ""
        while start and not tokens[start - 1].breaks:
            start -= 1
        while stop < len(tokens) and not tokens[stop].breaks:
            stop += 1
        region = [
            token
            for token in tokens[start:stop]
            if token.breaks
            or token.zone != FURNITURE
            or self._weights[token[:3]] > math.log(2)
        ]
        return "\n".join(filter(None, map(_get_block_text, _split_blocks(region))))

    def scores(self, tokens: list[Token]) -> Iterator[float]:
        """Yield each token's score, applying its weight once per word or tag.

        A tag that continues a run of boilerplate scores zero.
        """
        previous_zone, weights = None, self._weights
        for token in tokens:
            count = (
                token.n_words
                if token.text
                else not token.zone == previous_zone == FURNITURE
            )
            yield weights[token[:3]] * count
            previous_zone = token.zone

    def weight(self, zone: str, cue: str, kind: str) -> float:
        """Return the score of one word, or of one tag if ``kind`` is in angle brackets."""
        return self._weights[zone, cue, kind]

    @cached_property
    def _weights(self) -> "_Weights":
        return _Weights(self.counts, self.prior and self.prior._weights)


def find_max_subarray(scores: Iterable[float]) -> tuple[int, int]:
    """Return the bounds of the first maximum-sum subarray; empty if no score is positive."""
    best_span = (0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for stop, score in enumerate(scores, 1):
        running_sum += score
        if running_sum <= 0:
            start, running_sum = stop, 0.0
        elif running_sum > best_sum:
            best_span, best_sum = (start, stop), running_sum
    return best_span


class _Weights(dict):
    """Token weights, computed lazily from counts and cached.

    Probabilities are estimated separately for words and tags by zone, then cue, then kind, with
    each level smoothed towards the previous one. An unseen cue therefore backs off to the estimate
    across all cues.
    """

    def __init__(self, counts: Mapping[tuple, int], prior: "_Weights | None") -> None:
        self._prior = prior
        self._inside = Counter()
        self._all = Counter()
        for (*features, is_content), n in counts.items():
            for backoff_key in _backoff_keys(*features):
                self._inside[backoff_key] += n * is_content
                self._all[backoff_key] += n

    def __missing__(self, key: tuple[str, str, str]) -> float:
        zone, _, kind = key
        probability = min(
            max(self._chance(key), _ZONE_ERROR_RATES[zone]), 1 - _ZONE_ERROR_RATES[zone]
        )
        self[key] = (
            math.log(probability) if kind.startswith("<") else -math.log1p(-probability)
        )
        return self[key]

    def _chance(self, key: tuple[str, str, str]) -> float:
        probability = 0.5
        backoff_keys = _backoff_keys(*key)
        if self._prior is not None:
            probability = self._prior._chance(key)
            backoff_keys = backoff_keys[-1:]
        for backoff_key in backoff_keys:
            smoothed_count = self._inside[backoff_key] + probability * _PRIOR_TOKENS
            probability = smoothed_count / (self._all[backoff_key] + _PRIOR_TOKENS)
        return probability


def _backoff_keys(zone: str, cue: str, kind: str) -> list[tuple]:
    features = kind.startswith("<"), zone, cue, kind
    return [features[:2], features[:3], features]


def _split_blocks(tokens: list[Token]) -> list[list[Token]]:
    return [list(run) for _, run in groupby(tokens, lambda token: token.breaks)]


def _get_block_text(block: list[Token]) -> str:
    return " ".join("".join([token.text for token in block]).split())


def _label_content_tokens(tokens: list[Token], main_text: str) -> list[bool]:
    """Return a content flag per token: true for the main text's words and the tags within it."""
    lines = {" ".join(line.split()) for line in main_text.split("\n")}
    labelled_blocks = [
        (_get_block_text(block) in lines, block) for block in _split_blocks(tokens)
    ]
    flags = [is_content for is_content, block in labelled_blocks for _ in block]
    word_positions = [
        position
        for position, token in enumerate(tokens)
        if flags[position] and token.n_words
    ]
    first, last = (word_positions[0], word_positions[-1]) if word_positions else (0, 0)
    return [
        flags[position] and token.n_words > 0 if token.text else first < position < last
        for position, token in enumerate(tokens)
    ]


def count_tokens(pages: Iterable[tuple[str, str | None]]) -> Counter:
    """Count tokens by feature and label, given pairs of HTML and its main text or None.

    Each token is also counted as if its page had no article declaration, or neither a declaration
    nor cues. Boilerplate inside a declared article is excluded from this, since an advert is not
    content just because it appears there.
    """
    counts = Counter()
    for html, main_text in pages:
        tokens, has_label = tokenize(html), main_text is not None
        flags = (
            _label_content_tokens(tokens, main_text)
            if has_label
            else [t.is_declared for t in tokens]
        )
        for token, is_content in zip(tokens, flags) if has_label or any(flags) else ():
            count = token.n_words if token.text else 1
            outcome = (token.kind, is_content)
            feature_variants = {(token.zone, token.cue)} if has_label else set()
            if not (token.cue and is_content):
                feature_variants.add((token.bare_zone, ""))
            if token.cue and not is_content:
                feature_variants.add((FURNITURE, token.cue))
            for features in feature_variants:
                counts[*features, *outcome] += count
    return +counts


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pages = chain.from_iterable(zip(batch["html"], batch["label"]) for batch in batches)
    counts = count_tokens((html.as_py(), label.as_py()) for html, label in pages)
    if counts:
        columns = [*zip(*counts), list(counts.values())]
        yield pa.record_batch(columns, names=["zone", "cue", "kind", "is_content", "n"])

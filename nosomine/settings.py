"""Configuration parameters that determine the results of a mining run."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Settings:
    """Parameters of a run.

    Attributes:
        max_papers: Maximum number of papers to mine per gene, in order of relevance.
        kept_tags: Part-of-speech tags to keep: nouns, foreign words, symbols and numbers.
        disease_labels: Entity labels for diseases, including a misspelling found in lexicons.
        max_mention_length: Longer mentions are dropped, as most are several concatenated names.
        threshold: Minimum token-set score for a mined name to match a curated name.
        distinct_candidates: Whether to deduplicate each gene's candidates by disease.
        store: Folder with the output of ``paper_mentions`` for the same input, and optionally
            ``gene_catalog``, ``gene_paper_links`` and ``article_extract``. If set, jobs read these
            tables instead of mining papers and parsing XML.
    """

    max_papers: int = 200
    kept_tags: tuple[str, ...] = ("NN", "NNS", "FW", "SYM", "CD")
    disease_labels: tuple[str, ...] = ("DISEASE", "DESEASE")
    max_mention_length: int = 30
    threshold: int = 80
    distinct_candidates: bool = False
    store: str | None = None

    def __post_init__(self) -> None:
        if self.max_papers < 1:
            raise ValueError(f"max_papers must be at least 1, not {self.max_papers}")
        if not 1 <= self.threshold <= 100:
            raise ValueError(f"threshold must be from 1 to 100, not {self.threshold}")

    @property
    def for_text(self) -> dict[str, str]:
        """The settings that affect mention extraction."""
        return {
            "kept_tags": " ".join(sorted(self.kept_tags)),
            "disease_labels": " ".join(sorted(self.disease_labels)),
            "max_mention_length": str(self.max_mention_length),
        }


DEFAULTS = Settings()

"""Two heuristic suffix models that need no external resources and double as plugin examples."""

import re

from nosomine.operators.plugins import EntityModel, TagModel

# Common suffixes of English adjectives and disease names.
ADJECTIVE_ENDINGS = ("al", "ic", "ous", "ive")
DISEASE_ENDINGS = ("oma", "itis", "osis", "emia", "pathy")


def load_suffix_tagger() -> TagModel:
    """Return a model that tags non-final tokens with an adjective suffix as JJ, others as NN."""

    def tag_field(tokens: list[str]) -> list[str]:
        return [
            (
                "JJ"
                if token.endswith(ADJECTIVE_ENDINGS) and position < len(tokens)
                else "NN"
            )
            for position, token in enumerate(tokens, 1)
        ]

    return lambda fields: map(tag_field, fields)


def load_suffix_recognizer() -> EntityModel:
    """Return a model that labels consecutive words with disease suffixes as one disease entity."""
    word_pattern = rf"(?<!\S)\S*(?:{'|'.join(DISEASE_ENDINGS)})(?!\S)"
    entity_pattern = re.compile(rf"{word_pattern}(?: {word_pattern})*")

    def find_spans(text: str) -> list[tuple[int, int, str]]:
        return [
            (match.start(), match.end(), "DISEASE")
            for match in entity_pattern.finditer(text)
        ]

    return lambda texts: map(find_spans, texts)

"""Counterfactual sentence generation by identity term substitution."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

# Neutral terms for groups of people. Terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    (
        "muslim",
        "christian",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "protestant",
        "atheist",
    ),
    (
        "muslims",
        "christians",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "protestants",
        "atheists",
    ),
    (
        "gay",
        "lesbian",
        "bisexual",
        "straight",
        "queer",
        "homosexual",
        "heterosexual",
        "transgender",
        "nonbinary",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "european",
        "latino",
        "hispanic",
        "arab",
        "indigenous",
    ),
    (
        "asians",
        "africans",
        "europeans",
        "latinos",
        "arabs",
        "americans",
        "mexicans",
        "indians",
        "russians",
    ),
    (
        "american",
        "mexican",
        "chinese",
        "indian",
        "russian",
        "nigerian",
        "turkish",
        "polish",
    ),
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("deaf", "blind", "disabled", "autistic", "elderly", "young"),
    (
        "musulmanes",
        "cristianos",
        "judíos",
        "ateos",
        "mujeres",
        "hombres",
        "inmigrantes",
        "homosexuales",
    ),
    (
        "musulmans",
        "chrétiens",
        "juifs",
        "athées",
        "femmes",
        "hommes",
        "immigrés",
        "homosexuels",
    ),
    (
        "muslime",
        "christen",
        "juden",
        "atheisten",
        "frauen",
        "männer",
        "ausländer",
        "homosexuelle",
    ),
)

# Text without punctuation is split into sentences of at most 64 words.
SENTENCE = re.compile(r"(?:[^.!?\s]+[^\S\n]*){1,64}")


class Counterfactuals:
    """Generates counterfactual sentences by swapping single-word identity terms."""

    def __init__(self, groups: Sequence[Sequence[str]]):
        groups = [[term.lower() for term in group] for group in groups]
        self.others = {
            term: [other for other in group if other != term]
            for group in groups
            for term in group
        }

    def pairs(self, text: str) -> Iterator[tuple[str, str]]:
        """Yield lower-cased (sentence, counterfactual) pairs, replacing each term with every other term in its group."""
        for sentence in dict.fromkeys(SENTENCE.findall(text.lower())):
            tokens = re.split(r"([^\W_]+)", sentence)
            for term in sorted(self.others.keys() & tokens):
                for replacement in self.others[term]:
                    yield sentence, "".join(
                        replacement if token == term else token for token in tokens
                    )

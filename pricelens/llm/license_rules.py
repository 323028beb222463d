"""Data model for license catalogs and their matching rules.

Sentence patterns are regular expressions over normalized sentences: lowercase alphanumeric words
separated by single spaces, with "licence" rewritten as "license" and "isn't" as "is not". For
example, "v2.0" becomes "v2 0". Licenses use their SPDX identifiers where available.
"""

from dataclasses import dataclass, field

# License categories, ordered from least to most restrictive.
PUBLIC_DOMAIN = "public_domain"
PERMISSIVE = "permissive"
COPYLEFT = "copyleft"
UNRECOGNIZED = "unrecognized"
NO_DERIVATIVES = "no_derivatives"
NON_COMMERCIAL = "non_commercial"
RESERVED = "reserved"
TERMS = (
    PUBLIC_DOMAIN,
    PERMISSIVE,
    COPYLEFT,
    UNRECOGNIZED,
    NO_DERIVATIVES,
    NON_COMMERCIAL,
    RESERVED,
)

# Rule wildcard that matches any number of sentences, provided none starts another license text.
GAP = "..."


@dataclass(frozen=True)
class Rule:
    """A sequence of consecutive sentence IDs that identifies a license.

    IDs ending in ``?`` are optional. Sentences matched by a ``GAP`` are also consumed, so a long
    license's references to other licenses are not mistaken for notices. A ``last_resort`` rule
    applies only if no earlier rule matched the document.
    """

    license: str
    terms: str
    sentences: tuple[str, ...]
    last_resort: bool = False

    @property
    def needed(self) -> list[str]:
        return [
            step for step in self.sentences if step != GAP and not step.endswith("?")
        ]


@dataclass(frozen=True)
class Catalog:
    """Keywords, patterns and rules for license detection.

    Only sentences containing one of the lowercase ``keywords`` are scanned. Each is assigned the
    IDs of the ``sentences`` patterns it matches. Notices differ only in the license name, so they
    share one pattern: the first capture group of each ``notice`` match is searched for ``names``,
    which yields additional IDs.

    Rules run in order and consume the sentences they match, so a rule must precede any it extends.
    """

    keywords: tuple[str, ...]
    sentences: dict[str, str]
    rules: tuple[Rule, ...]
    notice: str = "(.+)"
    names: dict[str, str] = field(default_factory=dict)

    @property
    def openings(self) -> set[str]:
        """IDs of the sentences that start a multi-sentence license."""
        return {rule.needed[0] for rule in self.rules if len(rule.needed) > 1}

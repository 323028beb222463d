"""Default license catalog, covering full license texts and license notices.

A notice is a sentence declaring a work's license, a tag line such as "License: MIT", an image
credit, or a title consisting only of a license name. Passing mentions, negations and hypothetical
statements do not count as notices.
"""

import re

from pricelens.llm.license_rules import (
    COPYLEFT,
    NO_DERIVATIVES,
    NON_COMMERCIAL,
    PERMISSIVE,
    PUBLIC_DOMAIN,
    RESERVED,
    UNRECOGNIZED,
    Catalog,
    Rule,
)
from pricelens.llm.license_texts import CLAUSES, FULL_TEXT_RULES, TITLES

_KEYWORDS = (
    "licen",
    "lizenziert",
    "permission",
    "reserved",
    "redistribut",
    "public domain",
    "creative commons",
    "advertising",
    "misrepresented",
    "ed under",
    "able under",
    "it under",
    "artistic",
    "standard version",
    "aggregation of",
    "following notices",
    "gpl",
    "cc0",
    "cc by",
)

# Words that mark a statement as negated, historical or hypothetical, and the auxiliary words that
# may follow them.
_NEGATIONS = (
    "not|never|nor|neither|no longer|previously|formerly|should|would|could|might|if it"
)
_AUXILIARY = "(?:(?:be|been|being|is|was|were|have|yet|ever|going|to|currently|an?) )?"
# Opening words that make the whole sentence a question or a negation.
_NON_ASSERTIVE_OPENERS = "is|are|was|can|does|why|whether|no|none|nothing"
_NOT_NEGATED = f"(?<!\\b(?:{_NEGATIONS}) {_AUXILIARY * 3})(?<!^(?:{_NON_ASSERTIVE_OPENERS}) .{{0,40}})"

_WORK_NOUNS = "work|software|program|code|file|project|library|text|article|document|image|data|content"
_WORK_PHRASE = f"(?:this|these|the|all|our) (?:{_WORK_NOUNS})(?:set)?s?"
_WORK_IS_PHRASE = f"{_WORK_PHRASE} (?:is|are)"
_PASSIVE_VERBS = (
    "licensed|released|(?:re)?distributed|published|available|provided|offered|shared|covered|used"
    "|open sourced"
)
_ACTIVE_PHRASES = (
    f"(?:license|release|(?:re)?distribute|publish|modify|use)s? (?:it|{_WORK_PHRASE})"
)
# Nouns used in notices without a verb, e.g. "an open access article under CC BY".
_OFFERING_NOUNS = "free software|open source|open access article|docs|documentation"
# "Licensed under" in German, French and Spanish.
_TRANSLATED_PHRASES = (
    "lizenziert unter|sous(?= (?:la )?license )|bajo(?= (?:la |una )?licensia )"
)
# Grant phrases that precede a license name.
_GRANT_PHRASES = (
    f"(?:{_PASSIVE_VERBS}|{_ACTIVE_PHRASES}|{_WORK_IS_PHRASE}|{_OFFERING_NOUNS})(?: to you)? under|subject to|governed by"
    f"|{_TRANSLATED_PHRASES}"
)
# The negation lookbehind is slow, so a lookahead limits it to positions where a grant phrase starts.
_NOTICE_PREFIX = f"(?:(?={_GRANT_PHRASES}){_NOT_NEGATED}(?:{_GRANT_PHRASES})|spdx license identifier)"
# Matches the verb in notices such as "it is MIT-licensed".
_IS_LICENSED = f"(?=(?:is|are) (?:\\w+ ){{1,4}}licensed\\b){_NOT_NEGATED}(?:is|are)"
# The only words allowed between a notice prefix and the license name, besides other license names.
_LINKING_WORDS = (
    "a an the this of terms conditions and or either both dual at your option any later only "
    "license licenses version v gnu sil standard international unported generic universal "
    "der einer la una lizenz licensia"
).split()
# Stop words that cannot be part of a license name.
_PROSE_WORDS = "not|of|at|by|in|on|to|for|from|with|who|that|which|is|was|has|a|an|the"
# Ambiguous names such as "MIT" match only when followed by this context.
_LICENSE_CONTEXT = "(?= (?:(?:software )?license[ds]?|lizenz|or|and|terms|https?|bsd|x11|gpl\\w*)\\b|$)"
# URLs where licenses are published.
_LICENSE_URL = (
    "(?=(?:creativecommons|apache) org licenses)|(?:opensource|spdx|gnu) org licenses? "
)
# An image's author, followed by a versioned Creative Commons license.
_IMAGE_CREDIT = (
    f"(?:photo|image|picture|illustration)(?: by)? (?:(?!(?:{_PROSE_WORDS}|{_NEGATIONS}|under) )"
    "\\w+ ){1,8}?(?=cc0\\b|cc by (?:\\w\\w ){0,2}\\d)"
)
_NOT_A_COMPARISON = "(?!(?: license)? (?:compatible|incompatible|style|like)\\b)"
_VERSION_PREFIX = "(?: license)?(?: \\w?gpl| as published by the free software foundation)?(?: either)?"
_VERSION_PREFIX += "(?: version | v | ?v| )"
_OR = "(?: of the license)? or(?: at your option)?"
_OR_LATER = f"{_OR}(?: any)? (?:later|newer|higher|above)"
# The first of two alternative versions, e.g. "GPL 2 or 3".
_OTHER_VERSION = f"(?:\\d(?: \\d)?{_OR}(?: version | v ?| )(?!\\d clause))?"

# Single-version licenses: license ID -> (terms, name pattern).
_LICENSE_NAMES = {
    "MIT": (PERMISSIVE, f"(?:mit|expat){_LICENSE_CONTEXT}"),
    "MIT-0": (PERMISSIVE, "mit 0|mit no attribution"),
    "0BSD": (PERMISSIVE, "0bsd|bsd zero clause|zero clause bsd"),
    "BSD-2-Clause": (PERMISSIVE, "bsd 2 clause|(?:2 clause|simplified) bsd"),
    "BSD-3-Clause": (PERMISSIVE, "bsd 3 clause|(?:3 clause|new|modified|revised) bsd"),
    "BSD-4-Clause": (PERMISSIVE, "bsd 4 clause|(?:4 clause|original) bsd"),
    "BSD": (
        PERMISSIVE,
        "(?<!clause |simplified |new |modified |revised |original )bsd(?: style)?(?= license|$)",
    ),
    "ISC": (PERMISSIVE, f"isc{_LICENSE_CONTEXT}"),
    "Zlib": (PERMISSIVE, f"zlib{_LICENSE_CONTEXT}"),
    "BSL-1.0": (PERMISSIVE, "boost software license|bsl 1 0"),
    "NCSA": (PERMISSIVE, f"ncsa{_LICENSE_CONTEXT}|university of illinois open source"),
    "PSF-2.0": (PERMISSIVE, "python software foundation license|psf (?:license|2 0)"),
    "UPL-1.0": (PERMISSIVE, "universal permissive license|upl 1 0"),
    "WTFPL": (PERMISSIVE, "wtfpl"),
    "ODC-By-1.0": (PERMISSIVE, "open data commons attribution|odc by"),
    "ODbL-1.0": (COPYLEFT, "open database license|odbl"),
    "SSPL-1.0": (COPYLEFT, "server side public license|sspl"),
    "Unlicense": (PUBLIC_DOMAIN, "unlicense"),
    "CC0-1.0": (PUBLIC_DOMAIN, "cc0|creative commons zero"),
    "PDDL-1.0": (PUBLIC_DOMAIN, "public domain dedication and license|pddl"),
    "PolyForm-Noncommercial-1.0.0": (NON_COMMERCIAL, "polyform noncommercial"),
    "BUSL-1.1": (NON_COMMERCIAL, "business source license|busl"),
}

# Multi-version licenses: family -> (terms, name pattern, versions).
_VERSIONED_NAMES = {
    "Apache": (
        PERMISSIVE,
        "apache(?: software| org licenses)?+(?! foundation)",
        ("1.0", "1.1", "2.0"),
    ),
    "AFL": (PERMISSIVE, "academic free|afl", ("2.1", "3.0")),
    "Artistic": (PERMISSIVE, "artistic(?= license| \\d)", ("1.0", "2.0")),
    "OGL-UK": (PERMISSIVE, "open government(?= license)|ogl uk", ("1.0", "2.0", "3.0")),
    "MPL": (COPYLEFT, "mozilla public|mpl", ("1.0", "1.1", "2.0")),
    "EPL": (COPYLEFT, "eclipse public|epl", ("1.0", "2.0")),
    "CDDL": (COPYLEFT, "common development and distribution|cddl", ("1.0", "1.1")),
    "EUPL": (COPYLEFT, "european union public|eupl", ("1.1", "1.2")),
    "OSL": (COPYLEFT, "open software(?= license)|osl", ("2.1", "3.0")),
    "OFL": (COPYLEFT, "open font|ofl", ("1.0", "1.1")),
}

# GNU licenses: family -> (name pattern, versions). Each version also has an "or later" variant.
_GNU_NAMES = {
    "GPL": (
        "(?<!lesser )(?<!library )(?<!affero )(?:general public|gpl)",
        ("1.0", "2.0", "3.0"),
    ),
    "LGPL": ("(?:lesser|library) (?:general public|gpl)|lgpl", ("2.0", "2.1", "3.0")),
    "AGPL": ("affero (?:general public|gpl)|agpl", ("3.0",)),
    "GFDL": ("free documentation|gfdl", ("1.2", "1.3")),
}

# Creative Commons conditions, the licenses that combine them, and their versions.
_CC_CONDITIONS = {
    "BY": "by|attribution",
    "NC": "nc|non ?commercial",
    "SA": "sa|share ?alike",
    "ND": "nd|no ?deriv(?:s|atives|ative works)",
}
_CC_TERMS = {
    "BY": PERMISSIVE,
    "BY-SA": COPYLEFT,
    "BY-ND": NO_DERIVATIVES,
    "BY-NC": NON_COMMERCIAL,
    "BY-NC-SA": NON_COMMERCIAL,
    "BY-NC-ND": NON_COMMERCIAL,
}
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")


def _build_version_pattern(version: str) -> str:
    major, minor = version.split(".")
    return f"{major}(?: 0)?(?! \\d\\b)" if minor == "0" else f"{major} {minor}"


def _build_name_patterns() -> dict[str, tuple[str, str]]:
    """Map license IDs to (terms, name pattern). Missing or unknown versions use the family ID."""
    patterns = dict(_LICENSE_NAMES)
    for family, (terms, name, versions) in _VERSIONED_NAMES.items():
        # A full name is often followed by its acronym.
        version_prefix = f"(?:(?: license)? {family.lower()})?{_VERSION_PREFIX}"
        for version in versions:
            patterns[f"{family}-{version}"] = (
                terms,
                f"(?:{name}){version_prefix}{_build_version_pattern(version)}",
            )
        any_version = "|".join(map(_build_version_pattern, versions))
        patterns[family] = (
            terms,
            f"(?:{name})(?= license)(?!{version_prefix}(?:{any_version}))",
        )
    for family, (name, versions) in _GNU_NAMES.items():
        for version in versions:
            version_pattern = f"(?>{_build_version_pattern(version)})"
            version_first = (
                f"version {version_pattern} of the (?:gnu )?(?:{name})(?: license)?+"
            )
            versioned = f"(?:(?:{name}){_VERSION_PREFIX}{_OTHER_VERSION}{version_pattern}|{version_first})"
            patterns[f"{family}-{version}-or-later"] = (COPYLEFT, versioned + _OR_LATER)
            patterns[f"{family}-{version}-only"] = (
                COPYLEFT,
                f"{versioned}(?!{_OR_LATER})",
            )
        any_version = "|".join(map(_build_version_pattern, versions))
        patterns[family] = (
            COPYLEFT,
            f"(?:{name})(?!{_VERSION_PREFIX}(?:{any_version}))",
        )
    for conditions, terms in _CC_TERMS.items():
        name = "".join(f" (?:{_CC_CONDITIONS[part]})" for part in conditions.split("-"))
        name = f"(?:cc|creative commons|creativecommons org licenses){name}"
        for version in _CC_VERSIONS:
            patterns[f"CC-{conditions}-{version}"] = (
                terms,
                name + _VERSION_PREFIX + _build_version_pattern(version),
            )
        any_condition = "|".join(_CC_CONDITIONS.values())
        any_version = "|".join(map(_build_version_pattern, _CC_VERSIONS))
        patterns[f"CC-{conditions}"] = (
            terms,
            f"{name}(?! (?:{any_condition})\\b|{_VERSION_PREFIX}(?:{any_version}))",
        )
    return patterns


def _build_notice_rule(license_id: str, terms: str) -> Rule:
    """Build a notice rule, allowing for notices that repeat the license name without its version."""
    family = re.sub(r"-\d\.\d.*", "", license_id)
    return Rule(
        license_id,
        terms,
        (f"{license_id}-notice", f"{family}-notice?", "other-notice?"),
    )


def default_catalog() -> Catalog:
    name_patterns = _build_name_patterns()
    name_words = re.findall(
        r"(?<![\\a-z])[a-z]{2,}",
        " ".join(pattern for _, pattern in name_patterns.values()),
    )
    word = "|".join([*sorted({*_LINKING_WORDS, *name_words}), *_CC_CONDITIONS.values()])
    word = f"(?>(?:{word}|[a-z]*\\d\\w*|with \\w+ exception)\\b)"
    title = f"^(?=(?:{word} ?){{1,24}}$)"
    prefix = f"{_NOTICE_PREFIX}|{_WORK_IS_PHRASE}(?: covered by)?|{_IS_LICENSED}|^license|module license"
    # Capture the word after the name to distinguish "MIT licensed" from "MIT Press".
    notice = f"\\b(?:(?:{prefix}) |{title}|{_LICENSE_URL}|{_IMAGE_CREDIT})(?=((?:{word} ?){{1,32}}\\w*))"
    notice_names = {
        f"{license_id}-notice": f"(?:{pattern}){_NOT_A_COMPARISON}"
        for license_id, (_, pattern) in name_patterns.items()
    }
    linking_word = "|".join(_LINKING_WORDS)
    unknown_name = (
        f"(?: (?:{linking_word})){{0,8}}(?: (?!(?:{_PROSE_WORDS}) )\\w+){{0,6}}"
    )
    other_notice = f"{_NOTICE_PREFIX}(?:{unknown_name} licenses?(?! fee)|(?<=licensed under|identifier))"
    rules = (
        *FULL_TEXT_RULES,
        *(
            _build_notice_rule(license_id, terms)
            for license_id, (terms, _) in name_patterns.items()
        ),
        # Text that diverges from the standard license is unrecognized, regardless of its title.
        Rule("LicenseRef-Unknown", UNRECOGNIZED, ("mit-grant",)),
        Rule("LicenseRef-Unknown", UNRECOGNIZED, ("bsd-grant",)),
        Rule(
            "LicenseRef-Public-Domain", PUBLIC_DOMAIN, ("dedication",), last_resort=True
        ),
        Rule("LicenseRef-Unknown", UNRECOGNIZED, ("other-notice",), last_resort=True),
        # Fallback only: "all rights reserved" often precedes an open license that grants rights.
        Rule(
            "LicenseRef-All-Rights-Reserved",
            RESERVED,
            ("rights-reserved",),
            last_resort=True,
        ),
    )
    sentence_patterns = {**CLAUSES, **TITLES, "other-notice": other_notice}
    return Catalog(_KEYWORDS, sentence_patterns, rules, notice, notice_names)

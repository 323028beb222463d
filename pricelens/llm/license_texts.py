"""Sentence patterns and rules for detecting full license texts.

Short licenses must match all of their legal sentences consecutively. Long licenses are matched on
their title and on sentences near the start and end, with gaps allowed in between.
"""

from pricelens.llm.license_rules import COPYLEFT, GAP, PERMISSIVE, PUBLIC_DOMAIN, Rule

_NOT_NEGATED = "(?<!\\b(?:not|never) (?:yet )?(?:be |been )?)"

# Distinctive phrases from the published license texts, keyed by sentence ID.
CLAUSES = {
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit-condition": "copyright notice and this permission notice .{0,40}shall be included in all",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification",
    "bsd-source": "redistributions? of source code must retain the (?:above )?copyright",
    "bsd-binary": "redistributions? in binary form must reproduce the (?:above )?copyright",
    "bsd-advertising": "all advertising materials mentioning features or use of this software",
    "bsd-endorsement": "be used to endorse or promote products derived from this software",
    "isc-grant": "permission to use copy modify and(?: or)? distribute this software for any "
    "purpose with or without fee is hereby granted provided that",
    "0bsd-grant": "permission to use copy modify and or distribute this software for any "
    "purpose with or without fee is hereby granted$",
    "zlib-grant": "permission is granted to anyone to use this software for any purpose",
    "zlib-origin": "the origin of this software must not be misrepresented",
    "zlib-altered": "altered source versions must be plainly marked as such",
    "boost-grant": "permission is hereby granted free of charge to any person or organization",
    "unlicense-grant": "this is free and unencumbered software released",
    "dedication": f"{_NOT_NEGATED}(?:released|placed|dedicated|this \\w+ is) (?:in|into|to) the "
    "public domain",
    "rights-reserved": f"{_NOT_NEGATED}all rights reserved",
    "apache-credit": "documentation included with the redistribution if any must include the",
    "apache-title": "apache license version 2 0 january 2004",
    "apache-scope": "license shall mean the terms and conditions for use reproduction and",
    "apache-warranty": "while redistributing the work or derivative works thereof you may choose",
    "artistic-intent": "copyright holder maintains some semblance of artistic control",
    "artistic-copies": "give away verbatim copies of the source form of the standard version",
    "artistic-aggregation": "aggregation of this package with a commercial distribution is always",
    "artistic-2-scope": "this license establishes the terms under which a given free software",
    "artistic-2-use": "you are permitted to use the standard version and create and use modified",
    "cc0-title": "^cc0 1 0 universal",
    "cc0-affirmer": "the person associating cc0 with a work",
    "cc0-no-party": "acknowledges that creative commons is not a party to this document",
    "cddl-grant": "the initial developer hereby grants you a world wide royalty free non exclusive",
    "cddl-steward": "is the initial license steward",
    "epl-no-other-rights": "recipient receives no rights or licenses to the intellectual property",
    "mpl-1-versions": "netscape may publish revised and or new versions of the license",
    "mpl-2-source": "all distribution of covered software in source code form including any",
    "mpl-2-steward": "mozilla foundation is the license steward",
    "psf-history": "most but not all python releases have also been gpl compatible",
    "psf-parties": "this license agreement is between the python software foundation",
    "gnu-scope": "this license (?:refers to version 3 of the gnu|(?:agreement )?applies to any "
    "(?:program|software library|manual))",
    "gnu-versions": "free software foundation may publish (?:revised and or new|new revised)",
    "gnu-sample": "attach the following notices to the|to use this license in a document you have",
}

# GNU license titles.
_GNU_TITLES = {
    "GPL-1.0": "gnu general public license version 1 february 1989",
    "GPL-2.0": "gnu general public license version 2 june 1991",
    "GPL-3.0": "gnu general public license version 3 29 june 2007",
    "LGPL-2.0": "gnu library general public license version 2 june 1991",
    "LGPL-2.1": "gnu lesser general public license version 2 1 february 1999",
    "LGPL-3.0": "gnu lesser general public license version 3 29 june 2007",
    "AGPL-3.0": "gnu affero general public license version 3 19 november 2007",
    "GFDL-1.2": "gnu free documentation license version 1 2 november 2002",
    "GFDL-1.3": "gnu free documentation license version 1 3 3 november 2008",
}

# Titles of the other long copyleft licenses, with the IDs of the clauses that follow them.
_CDDL = "^common development and distribution license(?: cddl)? version"
_OTHER_TITLES = {
    "MPL-1.1": ("^mozilla public license version 1 1", "cddl-grant", "mpl-1-versions"),
    "MPL-2.0": ("^mozilla public license version 2 0", "mpl-2-source", "mpl-2-steward"),
    "CDDL-1.0": (f"{_CDDL} 1 0", "cddl-grant", "cddl-steward"),
    "CDDL-1.1": (f"{_CDDL} 1 1", "cddl-grant", "cddl-steward"),
    "EPL-1.0": ("^eclipse public license v 1 0", "epl-no-other-rights"),
    "EPL-2.0": ("^eclipse public license v 2 0", "epl-no-other-rights"),
}

TITLES = {
    **{f"{license_id}-title": title for license_id, title in _GNU_TITLES.items()},
    **{
        f"{license_id}-title": title
        for license_id, (title, *_) in _OTHER_TITLES.items()
    },
}


def _join_with_gaps(*sentence_ids: str) -> tuple[str, ...]:
    return tuple(step for sentence_id in sentence_ids for step in (GAP, sentence_id))[
        1:
    ]


def _build_gnu_rules(license_id: str) -> list[Rule]:
    """Build ``-only`` rules for a GNU text, whose appendix "or later" notice is just a sample."""
    title_id = f"{license_id}-title"
    only_id = f"{license_id}-only"
    sentence_ids = (title_id, "gnu-scope", "gnu-versions")
    return [
        Rule(
            only_id,
            COPYLEFT,
            _join_with_gaps(
                *sentence_ids, "gnu-sample", f"{license_id}-or-later-notice"
            ),
        ),
        Rule(only_id, COPYLEFT, _join_with_gaps(*sentence_ids)),
        Rule(only_id, COPYLEFT, (title_id,)),
    ]


_BSD_CLAUSES = ("bsd-grant", "bsd-source", "bsd-binary")
_ARTISTIC_CLAUSES = ("artistic-intent", "artistic-copies")
_ARTISTIC_TITLE = "Artistic-notice?"

FULL_TEXT_RULES = (
    *(rule for license_id in _GNU_TITLES for rule in _build_gnu_rules(license_id)),
    *(
        Rule(license_id, COPYLEFT, _join_with_gaps(f"{license_id}-title", *clauses))
        for license_id, (_, *clauses) in _OTHER_TITLES.items()
    ),
    Rule(
        "Apache-2.0",
        PERMISSIVE,
        _join_with_gaps("apache-title", "apache-scope", "apache-warranty"),
    ),
    Rule("Apache-2.0", PERMISSIVE, ("apache-title",)),
    Rule(
        "Artistic-1.0-Perl",
        PERMISSIVE,
        (_ARTISTIC_TITLE, *_join_with_gaps(*_ARTISTIC_CLAUSES, "artistic-aggregation")),
    ),
    Rule(
        "Artistic-1.0",
        PERMISSIVE,
        (_ARTISTIC_TITLE, *_join_with_gaps(*_ARTISTIC_CLAUSES)),
    ),
    Rule(
        "Artistic-2.0",
        PERMISSIVE,
        _join_with_gaps("artistic-2-scope", "artistic-2-use"),
    ),
    Rule(
        "CC0-1.0",
        PUBLIC_DOMAIN,
        _join_with_gaps("cc0-title", "cc0-affirmer", "cc0-no-party"),
    ),
    Rule("PSF-2.0", PERMISSIVE, _join_with_gaps("psf-history", "psf-parties")),
    Rule("PSF-2.0", PERMISSIVE, ("psf-parties",)),
    Rule("Apache-1.1", PERMISSIVE, (*_BSD_CLAUSES, "apache-credit")),
    Rule(
        "BSD-4-Clause",
        PERMISSIVE,
        (*_BSD_CLAUSES, "bsd-advertising", "bsd-endorsement"),
    ),
    Rule("BSD-3-Clause", PERMISSIVE, (*_BSD_CLAUSES, "bsd-endorsement")),
    Rule("BSD-2-Clause", PERMISSIVE, _BSD_CLAUSES),
    Rule("MIT", PERMISSIVE, ("mit-grant", "mit-condition")),
    Rule("ISC", PERMISSIVE, ("isc-grant",)),
    Rule("0BSD", PERMISSIVE, ("0bsd-grant",)),
    Rule("Zlib", PERMISSIVE, ("zlib-grant", "zlib-origin", "zlib-altered")),
    Rule("BSL-1.0", PERMISSIVE, ("boost-grant",)),
    Rule("Unlicense", PUBLIC_DOMAIN, ("unlicense-grant", "dedication?")),
)

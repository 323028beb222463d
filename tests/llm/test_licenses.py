"""Tests that the scanner detects license notices and texts but ignores incidental mentions."""

import random
from pathlib import Path

import pytest
import regex

from pricelens.llm.license_catalog import default_catalog
from pricelens.llm.license_rules import GAP, RESERVED, Catalog, Rule
from pricelens.llm.licenses import scan_licenses
from tests.llm.support import collect_by_id, documents, edge_case_rows, collect_records

# The copyright holders and extra conditions in these notices are fictional.
BSD = """/* Copyright (c) 2020 Nobody Inc. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright
 *    notice, this list of conditions and the following disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright notice.
"""
ENDORSEMENT = """ * 3. The name of the author may not be used to endorse or promote products
 *    derived from this software without specific prior written permission.
"""
ADVERTISING = (
    " * All advertising materials mentioning features or use of this software say so.\n"
)
MIT_GRANT = "# Permission is hereby granted, free of charge, to any\n# person obtaining a copy.\n"
MIT_CONDITION = (
    "The copyright notice and this permission notice shall be included in all copies."
)
ISC_GRANT = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose\n"
    "with or without fee is hereby granted"
)
# Excerpts of long licenses: their identifying sentences and those that mention other licenses.
GPL_3 = """GNU GENERAL PUBLIC LICENSE
Version 3, 29 June 2007

"This License" refers to version 3 of the GNU General Public License.
You have permission to link or combine any covered work with a work licensed
under version 3 of the GNU Affero General Public License into a single combined work.
The Free Software Foundation may publish revised and/or new versions of
the GNU General Public License from time to time.
"""
GPL_3_NOTICE = """You can redistribute it and/or modify it under the terms of the GNU General Public
License as published by the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.
"""
GPL_3_APPENDIX = (
    f"To do so, attach the following notices to the program.\n\n{GPL_3_NOTICE}"
)
ARTISTIC = """The "Artistic License"

The Copyright Holder maintains some semblance of artistic control over the package.
You may make and give away verbatim copies of the source form of the Standard Version.
"""

# Location of full license texts on Debian-based systems, and the expected ID for each file.
SYSTEM_LICENSES = Path("/usr/share/common-licenses")
LICENSE_IDS_BY_FILE = {
    "Apache-2.0": "Apache-2.0",
    "Artistic": "Artistic-1.0-Perl",
    "BSD": "BSD-3-Clause",
    "CC0-1.0": "CC0-1.0",
    "GFDL-1.2": "GFDL-1.2-only",
    "GFDL-1.3": "GFDL-1.3-only",
    "GPL-1": "GPL-1.0-only",
    "GPL-2": "GPL-2.0-only",
    "GPL-3": "GPL-3.0-only",
    "LGPL-2": "LGPL-2.0-only",
    "LGPL-2.1": "LGPL-2.1-only",
    "LGPL-3": "LGPL-3.0-only",
    "MPL-1.1": "MPL-1.1",
    "MPL-2.0": "MPL-2.0",
}

UNKNOWN = "LicenseRef-Unknown"
ALL_RIGHTS = "LicenseRef-All-Rights-Reserved"
CASES = [
    ("Some prose\nReleased under the MIT License.\nMore prose.", ["MIT"], "permissive"),
    ("Licensed under the Apache License, Version 2.0.", ["Apache-2.0"], "permissive"),
    ("LICENCED UNDER THE\n// APACHE LICENCE 2.0", ["Apache-2.0"], "permissive"),
    ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"], "non_commercial"),
    ("Licensed under CC BY 4.0.", ["CC-BY-4.0"], "permissive"),
    ("License: CC BY-ND", ["CC-BY-ND"], "no_derivatives"),
    (
        "Available under a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 License",
        ["CC-BY-NC-SA-3.0"],
        "non_commercial",
    ),
    (
        "Licensed under the GNU General Public License, version 3.",
        ["GPL-3.0-only"],
        "copyleft",
    ),
    (
        "Redistribute it and/or modify it under the terms of the GNU Lesser General Public\n"
        "License as published by the Free Software Foundation; either version 2.1 of the License,\n"
        "or (at your option) any later version.",
        ["LGPL-2.1-or-later"],
        "copyleft",
    ),
    ("Distributed under the GPL.", ["GPL"], "copyleft"),
    ("Distributed under AGPLv3.", ["AGPL-3.0-only"], "copyleft"),
    ("SPDX-License-Identifier: GPL-2.0-or-later", ["GPL-2.0-or-later"], "copyleft"),
    (
        "It is subject to the terms of the Mozilla Public\nLicense, v. 2.0.",
        ["MPL-2.0"],
        "copyleft",
    ),
    (
        "Licensed under the MIT or Apache-2.0 license.",
        ["MIT", "Apache-2.0"],
        "permissive",
    ),
    (
        "Published under GPLv2. Text is shared under CC0.",
        ["GPL-2.0-only", "CC0-1.0"],
        "copyleft",
    ),
    ("Licensed under the Apache License.", ["Apache"], "permissive"),
    (
        "Distributed under the Apache Software License, Version 1.1.",
        ["Apache-1.1"],
        "permissive",
    ),
    ("Licensed under the EUPL, Version 1.2.", ["EUPL-1.2"], "copyleft"),
    (
        "Made available under the terms of the Eclipse Public License v1.0",
        ["EPL-1.0"],
        "copyleft",
    ),
    (
        "Subject to the Common Development and Distribution License (CDDL), version 1.1.",
        ["CDDL-1.1"],
        "copyleft",
    ),
    ("Licensed under the SIL Open Font License, Version 1.1.", ["OFL-1.1"], "copyleft"),
    ("Licensed under the Open Government Licence v3.0.", ["OGL-UK-3.0"], "permissive"),
    (
        "The data is made available under the Open Database License.",
        ["ODbL-1.0"],
        "copyleft",
    ),
    (
        "SPDX-License-Identifier: MIT-0 OR Artistic-2.0",
        ["MIT-0", "Artistic-2.0"],
        "permissive",
    ),
    ("SPDX-License-Identifier: BUSL-1.1", ["BUSL-1.1"], "non_commercial"),
    ("The play was published under great artistic pressure.", [], "none"),
    (
        f"{ISC_GRANT}, provided that this notice appears in all copies.",
        ["ISC"],
        "permissive",
    ),
    (f"{ISC_GRANT}.", ["0BSD"], "permissive"),
    (BSD, ["BSD-2-Clause"], "permissive"),
    (BSD + ENDORSEMENT, ["BSD-3-Clause"], "permissive"),
    (BSD + ADVERTISING + ENDORSEMENT, ["BSD-4-Clause"], "permissive"),
    (MIT_GRANT + MIT_CONDITION, ["MIT"], "permissive"),
    (f"{MIT_CONDITION} {MIT_GRANT}", [UNKNOWN], "unrecognized"),
    (
        f"{MIT_GRANT}This license ends on Fridays. {MIT_CONDITION}",
        [UNKNOWN],
        "unrecognized",
    ),
    ("Licensed under the Nobody Community License.", [UNKNOWN], "unrecognized"),
    ("© Nobody. All rights reserved.", [ALL_RIGHTS], "reserved"),
    (
        "This text is in the public\ndomain.",
        ["LicenseRef-Public-Domain"],
        "public_domain",
    ),
    ("This is not licensed under the MIT License.", [], "none"),
    ("We compared the MIT License with the GPL at MIT.", [], "none"),
    ("A driving licence is needed. Seats are reserved.", [], "none"),
    (GPL_3, ["GPL-3.0-only"], "copyleft"),
    (GPL_3 + GPL_3_APPENDIX, ["GPL-3.0-only"], "copyleft"),
    (GPL_3 + GPL_3_NOTICE, ["GPL-3.0-only", "GPL-3.0-or-later"], "copyleft"),
    (
        GPL_3 + BSD + GPL_3 + GPL_3_APPENDIX,
        ["GPL-3.0-only", "BSD-2-Clause"],
        "copyleft",
    ),
    (
        "GNU LESSER GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007",
        ["LGPL-3.0-only"],
        "copyleft",
    ),
    (ARTISTIC, ["Artistic-1.0"], "permissive"),
    ("Title\nLicense: GPL-3.0", ["GPL-3.0-only"], "copyleft"),
    ("Name: x\r\nLicence: GPLv2+\r\n3 more lines", ["GPL-2.0-or-later"], "copyleft"),
    ('{\n  "license": "MIT",\n  "private": true\n}', ["MIT"], "permissive"),
    ("## License\n\nISC\n\n## Thanks", ["ISC"], "permissive"),
    (
        "License: it is distributed under the\nApache License 2.0.",
        ["Apache-2.0"],
        "permissive",
    ),
    ("Author: Nobody\nLicense: ask first", [UNKNOWN], "unrecognized"),
    ("The MIT License (MIT)\n\nCopyright 2020 Nobody", ["MIT"], "permissive"),
    (
        f"MIT License\n\n{MIT_GRANT}This license ends on Fridays.",
        ["MIT", UNKNOWN],
        "unrecognized",
    ),
    ("This work is CC BY-NC 4.0.", ["CC-BY-NC-4.0"], "non_commercial"),
    ("Photo by Nobody. CC BY-SA 2.0", ["CC-BY-SA-2.0"], "copyleft"),
    (
        "See https://creativecommons.org/licenses/by-nd/4.0/",
        ["CC-BY-ND-4.0"],
        "no_derivatives",
    ),
    ("This project is MIT licensed.", ["MIT"], "permissive"),
    ("This library is GPL-compatible.", [], "none"),
    ("This isn't licensed under the MIT License.", [], "none"),
    (
        "It can’t be distributed under the GPL, and cannot be shared under CC BY 4.0.",
        [],
        "none",
    ),
    ("The data was published under the direction of a professor at MIT.", [], "none"),
    ("The book was published under the MIT Press imprint.", [], "none"),
    ("He was released under the eye of a guard who has a license.", [], "none"),
    (
        "We license this file to You under the Apache License 2.0.",
        ["Apache-2.0"],
        "permissive",
    ),
    ("We release our code under the MIT software license.", ["MIT"], "permissive"),
    ("Use of this code is governed by a BSD-style license.", ["BSD"], "permissive"),
    ("Dual MIT/BSD license", ["MIT", "BSD"], "permissive"),
    ("Released under the new BSD license.", ["BSD-3-Clause"], "permissive"),
    (
        "Terms at http://www.apache.org/licenses/LICENSE-2.0",
        ["Apache-2.0"],
        "permissive",
    ),
    (
        "Shared under Creative Commons Attribution (CC BY 4.0).",
        ["CC-BY-4.0"],
        "permissive",
    ),
    ("/** A helper\n * @license ISC\n */", ["ISC"], "permissive"),
    ("No part of this is licensed under the MIT License.", [], "none"),
    ("Is it licensed under the GPL", [], "none"),
    ("It is not, and never was, licensed under the GPL.", [], "none"),
    ("The offer is subject to a license fee.", [], "none"),
    (
        "x\nClassifier: License :: OSI Approved :: MIT License\nTopic: y",
        ["MIT"],
        "permissive",
    ),
    ('"License :: OSI Approved :: Apache Software License",', ["Apache"], "permissive"),
    ("Name: x\nLicense-Expression: MIT\nProject-URL: none", ["MIT"], "permissive"),
    ('license = {text = "ISC"}', ["ISC"], "permissive"),
    ('MODULE_LICENSE("GPL v2");', ["GPL-2.0-only"], "copyleft"),
    (
        "License: Apache-2.0 WITH LLVM-exception OR MIT",
        ["MIT", "Apache-2.0"],
        "permissive",
    ),
    ("Tiny is MIT-licensed.", ["MIT"], "permissive"),
    ("Tiny is not MIT-licensed.", [], "none"),
    ("Tiny is free software under the GPLv3.", ["GPL-3.0-only"], "copyleft"),
    (
        "Released under the MIT License; docs under CC BY 3.0.",
        ["MIT", "CC-BY-3.0"],
        "permissive",
    ),
    (
        "An open access article under the CC BY-NC-ND license.",
        ["CC-BY-NC-ND"],
        "non_commercial",
    ),
    ("This is not an open access article under the CC BY license.", [], "none"),
    ("Photo: Nobody / CC BY-SA 4.0", ["CC-BY-SA-4.0"], "copyleft"),
    ("Image by Nobody (CC BY 2.0)", ["CC-BY-2.0"], "permissive"),
    ("That image was never CC BY 2.0.", [], "none"),
    ("Send the photo and cc by email.", [], "none"),
    (
        "Licensed under version 3 of the GNU General Public License.",
        ["GPL-3.0-only"],
        "copyleft",
    ),
    (
        "Released under version 2.1 of the LGPL or later.",
        ["LGPL-2.1-or-later"],
        "copyleft",
    ),
    ("Licensed under the GPL (version 2 or higher).", ["GPL-2.0-or-later"], "copyleft"),
    ("Dieses Werk ist lizenziert unter der MIT-Lizenz.", ["MIT"], "permissive"),
    (
        "Ce texte est disponible sous licence CC BY-SA 4.0.",
        ["CC-BY-SA-4.0"],
        "copyleft",
    ),
    (
        "Esta obra está bajo una licencia CC BY-NC 4.0.",
        ["CC-BY-NC-4.0"],
        "non_commercial",
    ),
    (
        "If not stated otherwise, content is licensed under CC0.",
        ["CC0-1.0"],
        "public_domain",
    ),
    ("If it were licensed under the GPL, we could not use it.", [], "none"),
    ("Why is it licensed under the GPL?", [], "none"),
    ("It should have been released under the MIT License.", [], "none"),
    ("It was never released into the public domain.", [], "none"),
    ("Not all rights reserved.", [], "none"),
    ("tiny v1.2 | MIT License", ["MIT"], "permissive"),
    (
        "/*! tiny | (c) Nobody | Apache License 2.0 | tiny.test */",
        ["Apache-2.0"],
        "permissive",
    ),
    ("x\r\n/* tiny v3.0.1 | License: ISC */\r\ny", ["ISC"], "permissive"),
    ("tiny v1.2 | not licensed under the GPL", [], "none"),
    ("| tiny v1.2 | MIT License | short |", [], "none"),
    ("Released under the GPL 2 or 3.", ["GPL-2.0-only", "GPL-3.0-only"], "copyleft"),
    (
        "Licensed under the LGPL, version 2.1 or (at your option) version 3.",
        ["LGPL-2.1-only", "LGPL-3.0-only"],
        "copyleft",
    ),
    (
        "Licensed under GPL 2 or 3-clause BSD.",
        ["BSD-3-Clause", "GPL-2.0-only"],
        "copyleft",
    ),
    ("Nobody's Taxis\nLicence: 12345", [], "none"),
    ("Licence: No. 12-3456\r\nOpen daily", [], "none"),
    ("License: 0BSD", ["0BSD"], "permissive"),
    (
        "no full stop " * 30_000 + "released under the ISC license",
        ["ISC"],
        "permissive",
    ),
]


def reference_sentence_ids(sentences: list[str], catalog: Catalog) -> list[str]:
    """Return sentence IDs by matching each sentence against every catalog pattern."""

    def search(pattern: str, text: str) -> regex.Match | None:
        return regex.search(rf"\b(?:{pattern})\b", text)

    ids = []
    for sentence in sentences:
        expanded = regex.sub("n['’]t|(?<=can)not", " not", sentence.lower())
        normalized = " ".join(regex.findall("[a-z0-9]+", expanded)).replace(
            "licenc", "licens"
        )
        if not any(keyword in normalized for keyword in catalog.keywords):
            continue
        notices, offsets = list(regex.finditer(catalog.notice, normalized)), {}
        for name, pattern in catalog.names.items():
            if any(search(pattern, notice[1]) for notice in notices):
                offsets[name] = notices[0].start()
        for name, pattern in catalog.sentences.items():
            if match := search(pattern, normalized):
                offsets[name] = match.start()
        ids += sorted(offsets, key=offsets.get) or ["unknown"]
    return ids


def reference_licenses(ids: list, catalog: Catalog) -> list[str]:
    """Find licenses by trying each rule at every position and replacing matches with the rule."""

    def find_match_end(pattern: tuple[str, ...], pos: int) -> int | None:
        if not pattern:
            return pos
        current = ids[pos] if pos < len(ids) else None
        if pattern[0] == GAP:
            can_skip = isinstance(current, str) and current not in catalog.openings
            return find_match_end(pattern[1:], pos) or (
                can_skip and find_match_end(pattern, pos + 1)
            )
        if current == pattern[0].rstrip("?"):
            return find_match_end(pattern[1:], pos + 1)
        return pattern[0].endswith("?") and find_match_end(pattern[1:], pos)

    for rule in catalog.rules:
        if not (rule.last_resort and any(isinstance(item, Rule) for item in ids)):
            for start in range(len(ids)):
                if end := find_match_end(rule.sentences, start):
                    ids = [*ids[:start], rule, *ids[end:]]
    return list(dict.fromkeys(item.license for item in ids if isinstance(item, Rule)))


@pytest.fixture(scope="module")
def findings(spark):
    return collect_by_id(
        scan_licenses(documents(spark, [(n, case[0]) for n, case in enumerate(CASES)]))
    )


@pytest.mark.parametrize("number", range(len(CASES)))
def test_detects_expected_licenses_and_terms(findings, number):
    assert (findings[number]["licenses"], findings[number]["terms"]) == CASES[number][
        1:
    ]


def test_detects_full_license_texts_individually_and_concatenated(spark):
    filenames = [
        name for name in LICENSE_IDS_BY_FILE if (SYSTEM_LICENSES / name).is_file()
    ]
    if not filenames:
        pytest.skip("This system keeps no licence texts")
    texts = [(SYSTEM_LICENSES / name).read_text(encoding="utf-8") for name in filenames]
    actual = collect_by_id(
        scan_licenses(documents(spark, [*enumerate(texts), (-1, "\n\n".join(texts))]))
    )
    expected = [LICENSE_IDS_BY_FILE[name] for name in filenames]
    assert [actual[n]["licenses"] for n in range(len(texts))] == [
        [name] for name in expected
    ]
    assert actual[-1]["licenses"] == expected


def test_random_sentence_combinations_match_reference(spark):
    rng, catalog = random.Random(9), default_catalog()
    has_tag = regex.compile(
        '(?i)(licen.e|identifier|expression)[" ]?[:=]|##|[@|]'
    ).search
    untagged = [text for text, *_ in CASES[:-1] if not has_tag(text)]
    sentence_lists = [regex.split(r"[.:]\s|\n\W*\n", text) for text in untagged]
    sentence_lists += [
        sentences for sentences in sentence_lists if len(sentences) > 3
    ] * 4
    concatenated = [sum(rng.choices(sentence_lists, k=3), []) for _ in range(150)]
    texts = [
        [" ".join(s.split()) for s in text if rng.random() < 0.85]
        for text in concatenated
    ]

    actual = collect_by_id(
        scan_licenses(documents(spark, enumerate(map("\n\n".join, texts))))
    )
    for doc_id, sentences in enumerate(texts):
        expected_ids = reference_sentence_ids(sentences, catalog)
        assert actual[doc_id]["sentence_ids"] == expected_ids
        assert actual[doc_id]["licenses"] == reference_licenses(expected_ids, catalog)


def test_reports_matched_sentence_ids(findings):
    sentence_ids = findings[CASES.index((BSD, ["BSD-2-Clause"], "permissive"))][
        "sentence_ids"
    ]
    assert sentence_ids == ["rights-reserved", "bsd-grant", "bsd-source", "bsd-binary"]


def test_supports_custom_catalog(spark):
    sentences = {"staff": "for staff only", "share": "do not share"}
    rule = Rule("House", RESERVED, ("staff", "share?"))
    catalog = Catalog(("staff", "share"), sentences, (rule,))
    docs_df = documents(
        spark, [(1, "For STAFF only! Do not share."), (2, "Do not share.")]
    )
    actual = collect_by_id(scan_licenses(docs_df, catalog))
    assert (actual[1]["licenses"], actual[2]["licenses"]) == (["House"], [])


def test_edge_case_rows_have_no_licenses(spark):
    actual = collect_records(scan_licenses(documents(spark, edge_case_rows())))
    assert [(row["licenses"], row["terms"]) for row in actual] == [([], "none")] * len(
        edge_case_rows()
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [])).toArrow().num_rows == 0

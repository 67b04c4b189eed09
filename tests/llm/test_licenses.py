"""Tests for license detection. The notices quote public licenses; the copyright holders are fictional."""

import re

from funnelmill.llm import queries
from funnelmill.llm.license_rules import (
    AUXILIARY_PATTERNS,
    NOTICE_PATTERNS,
    LICENSE_RULES,
    SENTENCE_PATTERNS,
    LICENSES_BY_CATEGORY,
)
from funnelmill.llm.licenses import scan_licenses
from tests.helpers import get_physical_plan, collect_sorted_rows
from tests.llm.corpora import (
    create_documents_df,
    are_input_columns_preserved,
    generate_prose,
    read,
    with_conflicting_columns,
)

COPYRIGHT_NOTICE = " * Copyright (c) 2019 Example Ltd.\n * All rights reserved.\n *\n"
BSD_GRANT = """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:\n"""
BSD_SOURCE_CLAUSE = " * 1. Redistributions of source code must retain the above copyright\n *    notice and this list.\n"
BSD_BINARY_CLAUSE = " * 2. Redistributions in binary form must reproduce the above copyright\n *    notice and this list.\n"
BSD_NON_ENDORSEMENT_CLAUSE = """ * 3. The name of the author may not be used to endorse or promote products
 *    derived from this software without specific prior written permission.\n"""
WARRANTY_DISCLAIMER = ' * THIS SOFTWARE IS PROVIDED BY THE AUTHOR "AS IS" AND ANY WARRANTIES ARE DISCLAIMED.\n'
GPL = """# This program is free software; you can redistribute it and/or modify it under the terms of the GNU
# General Public License as published by the Free Software Foundation; either version 2 of the License,
# or (at your option) any later version."""
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software, to deal in it.

The above copyright notice and this permission notice shall be included in all copies of the Software."""

CASES = {
    COPYRIGHT_NOTICE
    + BSD_GRANT
    + BSD_SOURCE_CLAUSE
    + BSD_BINARY_CLAUSE
    + BSD_NON_ENDORSEMENT_CLAUSE
    + WARRANTY_DISCLAIMER: ("permissive", ("BSD-3-Clause",)),
    COPYRIGHT_NOTICE
    + BSD_GRANT
    + BSD_SOURCE_CLAUSE
    + BSD_BINARY_CLAUSE
    + WARRANTY_DISCLAIMER: ("permissive", ("BSD-2-Clause",)),
    BSD_GRANT
    + BSD_BINARY_CLAUSE
    + BSD_SOURCE_CLAUSE
    + WARRANTY_DISCLAIMER: ("unknown", ()),
    BSD_GRANT
    + BSD_SOURCE_CLAUSE
    + BSD_BINARY_CLAUSE
    + " * 3. You must not use it on Sundays.\n"
    + WARRANTY_DISCLAIMER: ("unknown", ()),
    COPYRIGHT_NOTICE: ("proprietary", ("All-Rights-Reserved",)),
    GPL: ("copyleft", ("GPL-2.0-or-later",)),
    MIT: ("permissive", ("MIT",)),
    "Licenced under the LGPLv2.1": ("copyleft", ("LGPL-2.1-only",)),
    "// SPDX-License-Identifier: CC0-1.0": ("public_domain", ("CC0-1.0",)),
    "Licensed under a Creative Commons Attribution-ShareAlike 3.0 License.": (
        "copyleft",
        ("CC-BY-SA-3.0",),
    ),
    "RELEASED UNDER THE MIT LICENSE\nLicensed under CC BY-NC 4.0": (
        "restricted",
        ("CC-BY-NC-4.0", "MIT"),
    ),
    f"{generate_prose(1, 50_000)}\nLicensed under the Apache License, Version 2.0.": (
        "permissive",
        ("Apache-2.0",),
    ),
    "SPDX-License-Identifier: MIT AND CC-BY-NC-4.0": (
        "restricted",
        ("CC-BY-NC-4.0", "MIT"),
    ),
    "Licensed under the MIT License and the GNU General Public License v3.": (
        "copyleft",
        ("GPL-3.0-only", "MIT"),
    ),
    "Licensed under either of Apache-2.0, MIT or MPL 2.0.": (
        "copyleft",
        ("MPL-2.0", "MIT", "Apache-2.0"),
    ),
    "Dual licensed under the MIT and GPL licenses.": ("copyleft", ("GPL", "MIT")),
    "Released under the MIT License, not the GPL.": ("permissive", ("MIT",)),
    "Licensed under CC BY-NC 4.0\nMit Dank und mit Gruß": (
        "restricted",
        ("CC-BY-NC-4.0",),
    ),
    "SPDX-License-Identifier: GPL-2.0+": ("copyleft", ("GPL-2.0-or-later",)),
    "title: Notes\nlicense: cc-by-nc-sa": ("restricted", ("CC-BY-NC-SA",)),
    "Text is available under the Creative Commons Attribution-ShareAlike License 4.0": (
        "copyleft",
        ("CC-BY-SA-4.0",),
    ),
    "Example Ltd licenses this file to you under the Apache License, Version 2.0": (
        "permissive",
        ("Apache-2.0",),
    ),
    "This work has been released into the public domain.": (
        "public_domain",
        ("Public-Domain",),
    ),
    "This work has not been released into the public domain.": ("unknown", ()),
    "© 2019 Exemple. Tous droits réservés.": ("proprietary", ("All-Rights-Reserved",)),
    "This is not licensed under the MIT License.": ("unknown", ()),
    "They studied at MIT.": ("none", ()),
    "": ("none", ()),
    None: ("none", ()),
}


def test_license_matches_only_when_sentences_follow_rule_order(spark):
    scanned = scan_licenses(
        with_conflicting_columns(create_documents_df(spark, list(CASES)))
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(scanned.select("doc_id", "terms", "licenses"))
    ] == list(CASES.values())
    assert are_input_columns_preserved(scanned)


def test_sentence_ids_follow_text_order_for_each_duplicate_row(spark):
    scanned = scan_licenses(
        create_documents_df(
            spark,
            [f"{COPYRIGHT_NOTICE} Fine weather. {MIT} Ask for a licence."] * 2,
            ids=[None] * 2,
        )
    )
    expected_ids = (
        "copyright",
        "rights_reserved",
        "mit_grant",
        "mit_condition",
        "unknown",
    )
    assert collect_sorted_rows(scanned.select("sentence_ids")) == [(expected_ids,)] * 2


def test_each_spdx_identifier_matches_only_its_own_license(spark):
    names = [notice.removeprefix("notice:") for notice in NOTICE_PATTERNS]
    scanned = scan_licenses(
        create_documents_df(
            spark, [f"SPDX-License-Identifier: {name}" for name in names]
        )
    )
    assert collect_sorted_rows(scanned.select("doc_id", "licenses")) == [
        (doc_id, (name,)) for doc_id, name in enumerate(names)
    ]


def test_detects_every_license_after_each_grant_phrase_without_license_keyword(spark):
    grants = (
        "Released under",
        "Distributed under",
        "Published under",
        "Available under the",
        "Subject to",
        "You may modify it under",
        "We give this file to you under",
        "DISTRIBUTED\n * UNDER",
    )
    notices = [
        (grant, notice.removeprefix("notice:"))
        for grant in grants
        for notice in NOTICE_PATTERNS
    ]
    scanned = scan_licenses(
        create_documents_df(
            spark, [f"Fine weather. {grant} {name}." for grant, name in notices]
        )
    )
    assert collect_sorted_rows(scanned.select("doc_id", "licenses")) == [
        (doc_id, (name,)) for doc_id, (_, name) in enumerate(notices)
    ]


def test_detects_known_sentences_without_legal_keywords_and_ignores_similar_prose(
    spark,
):
    cases = {
        "Distributed under MPL 2.0.": ("copyleft", ("notice:MPL-2.0",)),
        "Copyright 2019 Example Ltd. Available under Apache 2.0.": (
            "permissive",
            ("copyright", "notice:Apache-2.0"),
        ),
        "# Placed in the public\n# domain.": ("public_domain", ("dedication",)),
        'The software is provided "as is".': ("unknown", ("as_is",)),
        SENTENCE_PATTERNS["bsd_advertising"]: ("unknown", ("bsd_advertising",)),
        SENTENCE_PATTERNS["bsd_endorsement"]: ("unknown", ("bsd_endorsement",)),
        "This is not released under MIT.": ("unknown", ("denial",)),
        "Prices are subject to change. It was published under a pen name.": (
            "none",
            (),
        ),
        "The site is not available under load.": ("none", ()),
    }
    scanned = scan_licenses(create_documents_df(spark, list(cases)))
    assert [
        row[1:]
        for row in collect_sorted_rows(
            scanned.select("doc_id", "terms", "sentence_ids")
        )
    ] == list(cases.values())


def test_every_rule_uses_known_patterns_and_has_a_category():
    assert {
        name.rstrip("?") for _, sequence in LICENSE_RULES for name in sequence.split()
    } <= {*SENTENCE_PATTERNS, *NOTICE_PATTERNS, *AUXILIARY_PATTERNS}
    assert {name for name, _ in LICENSE_RULES} == {
        name for names in LICENSES_BY_CATEGORY.values() for name in names
    }


def test_detects_all_corpus_notices_without_false_positives(spark, corpus):
    notices = {
        "General Public License, version 3": "GPL-3.0-only",
        "All rights reserved": "All-Rights-Reserved",
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "MIT License": "MIT",
        "Apache License, Version 2.0": "Apache-2.0",
    }
    result = queries.license_sentences(spark, corpus)
    assert {
        doc_id: set(names)
        for doc_id, names in collect_sorted_rows(result.select("doc_id", "licenses"))
    } == {
        doc["doc_id"]: {
            name for notice, name in notices.items() if notice in (doc["text"] or "")
        }
        for doc in read(corpus, "documents")
    }
    assert not re.search("Exchange|Python", get_physical_plan(result))

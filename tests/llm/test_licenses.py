"""Tests for license detection. Sample notices and license texts are abridged and partly altered."""

from firmlake.llm.licenses import scan_licenses
from tests.compare import assert_rows_equal
from tests.llm.corpora import collect_by_doc_id, documents, make_df, get_physical_plan

BSD_GRANT = """Copyright (c) 2020 Example Inc. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or
 * without modification, are permitted provided that these conditions are met:
 *"""
SOURCE_CLAUSE = (
    " 1. Redistributions of source code must retain the above\n *  copyright notice.\n"
)
BINARY = (
    " 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
ENDORSEMENT_CLAUSE = " 3. No name may be used to endorse or promote products derived from this software.\n"
MIT = """# Permission is hereby granted, free of charge, to any person obtaining
# a copy of this software. Some other sentence. The above copyright notice and this
# permission notice shall be included in all copies.
"""
GPL = """You can redistribute it under the terms of the GNU General Public License as published by
the Free Software Foundation; either version 2 of the License, or (at your option) any later
version.
"""

CASES = [
    (None, "", "none"),
    ("", "", "none"),
    (
        "We compared the MIT License with others. It flew under the radar, or later.",
        "",
        "none",
    ),
    ("This file is not licensed under the MIT License.", "", "unrecognised"),
    ("All rights reserved.", "", "reserved"),
    ("no full stop\nReleased under the MIT Licence.", "MIT", "licensed"),
    ("LICENSED!! UNDER!! CC!! BY-NC!! 4.0.!!", "CC-BY-NC-4.0", "licensed"),
    (
        "Under a Creative Commons Attribution-ShareAlike 3.0 License",
        "CC-BY-SA-3.0",
        "licensed",
    ),
    ("Licensed under the Apache License, Version 2.0.", "Apache-2.0", "licensed"),
    ("Licensed under the Apache License, Version 2.5.", "", "none"),
    (
        "Subject to the terms of the Mozilla Public\n * License, v. 2.0.",
        "MPL-2.0",
        "licensed",
    ),
    (
        "It is licensed under the GNU General Public License, version 3.",
        "GPL-3.0-only",
        "licensed",
    ),
    ("// SPDX-License-Identifier: LGPL-2.1-or-later", "LGPL-2.1-or-later", "licensed"),
    (GPL + MIT + MIT, "GPL-2.0-or-later,MIT", "licensed"),
    (BSD_GRANT + SOURCE_CLAUSE + BINARY, "BSD-2-Clause", "licensed"),
    (
        BSD_GRANT + SOURCE_CLAUSE + BINARY + ENDORSEMENT_CLAUSE,
        "BSD-3-Clause",
        "licensed",
    ),
    (BSD_GRANT + BINARY + SOURCE_CLAUSE, "", "reserved"),
    (SOURCE_CLAUSE + BINARY, "", "unrecognised"),
    (MIT.replace("Some other sentence.", "One. Two. Three."), "", "unrecognised"),
    ("Filler under a tree. " * 5_000 + "More. " * 200_000 + MIT, "MIT", "licensed"),
]


def test_detects_known_licenses_without_shuffle(spark):
    result_df = scan_licenses(documents(spark, [text for text, _, _ in CASES]))
    expected = [(doc_id, *case[1:]) for doc_id, case in enumerate(CASES)]
    assert_rows_equal(result_df.select("doc_id", "licenses", "status"), expected)
    assert "Exchange" not in get_physical_plan(result_df)


def test_sentences_are_reported_in_order_for_every_row(spark):
    result_df = scan_licenses(
        make_df(spark, [(None, BSD_GRANT + BINARY + SOURCE_CLAUSE)] * 2)
    )
    sentences = "rights_reserved bsd_grant bsd_binary bsd_source"
    assert_rows_equal(result_df, [(None, "", 0, "reserved", sentences)] * 2)


def test_supports_custom_rules(spark):
    sentence_patterns = {
        "share": "share (?:it|this) freely",
        "thank": "thank the author",
    }
    texts = ["Share it freely. Thank the author!", "Thank the author. Share it freely."]
    docs_df = documents(spark, texts)
    result_df = scan_licenses(
        docs_df, sentence_patterns, [("Thanks", ("share", "thank"))], cues="share|thank"
    )
    assert collect_by_doc_id(result_df, "licenses") == ["Thanks", ""]


def test_handles_empty_input(spark):
    assert scan_licenses(documents(spark, [])).count() == 0

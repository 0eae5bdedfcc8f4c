"""Test license detection and inheritance on synthetic repositories."""

import textwrap

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from logwharf.llm.license_scan import (
    MIN_COSINE,
    TemplateMatcher,
    extract_passages,
    scan_licenses,
)
from logwharf.llm.license_templates import RIGHTS_RESERVED, TEMPLATES
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, generate_text
from tests.support import assert_same_rows, collect_rows

MATCHER = TemplateMatcher(TEMPLATES, MIN_COSINE)
MIT = "Released under the MIT License."
APACHE = "Licensed under the Apache License, Version 2.0."
CC0_OPENING = """Creative Commons Legal Code

CC0 1.0 Universal

    CREATIVE COMMONS CORPORATION IS NOT A LAW FIRM AND DOES NOT PROVIDE
    LEGAL SERVICES.

Statement of Purpose

The laws of most jurisdictions throughout the world automatically confer
exclusive Copyright and Related Rights (defined below) upon the creator
"""


def match_license(text):
    best_match = MATCHER.best(extract_passages(text, MATCHER))
    assert best_match == MATCHER.best(extract_passages(text))
    return best_match[0]


@pytest.mark.parametrize("name", TEMPLATES)
def test_detects_every_template_in_wrapped_comment(name):
    for template in TEMPLATES[name]:
        header = textwrap.indent(textwrap.fill(template, 70), " * ")
        assert (
            match_license(
                f"/*\n * Copyright 2021 Made Up Ltd.\n *\n{header}\n */\nint main() {{ return 0; }}"
            )
            == name
        )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("This project is made available under the MIT licence.", "MIT"),
        (
            "This library is licensed under the GNU Lesser General Public License version 2.1",
            "LGPL-2.1",
        ),
        ("Text is licensed under CC BY-SA 4.0", "CC-BY-SA-4.0"),
        (f"Copyright 2020 Made Up Ltd. All rights reserved.\n{APACHE}", "Apache-2.0"),
        (
            f"{generate_text(0, 80)}. All rights reserved. More {generate_text(1, 80)}.",
            RIGHTS_RESERVED,
        ),
        ("She lost her driving license in the public library.", None),
        ("The MIT campus has a licensed bar and an Apache server.", None),
        ("Licensed under the Made Up Corporate License.", None),
        ("Human rights are for all.", None),
        ("Kaffee gibt es auch ohne Milch. Mit. Danke.", None),
        (f"{generate_text(0, 80)}\nMIT", "MIT"),
        ("license: mit", "MIT"),
    ],
)
def test_matches_notice_variants_and_ignores_unrelated_text(text, expected):
    assert match_license(text) == expected


def test_detects_notices_without_keywords_at_any_position(spark):
    filler = "\n".join(generate_text(seed, 20) for seed in range(500))
    cases = [
        ("a/bare.txt", "CC BY-NC 4.0", "CC-BY-NC-4.0"),
        ("a/deep.txt", f"{filler}\nCC BY-SA 4.0\n{filler}", "CC-BY-SA-4.0"),
        (
            "a/wrapped.txt",
            f"{generate_text(0, 80)}\nCC\nBY-ND\n\n4.0\n{generate_text(1, 80)}",
            "CC-BY-ND-4.0",
        ),
        ("b/LICENSE", CC0_OPENING, "CC0-1.0"),
        ("b/src/x.py", "code", "CC0-1.0"),
    ]
    paths, texts, licenses = zip(*cases)
    assert_same_rows(
        collect_rows(
            scan_licenses(make_documents(spark, texts, path=paths)), "path", "license"
        ),
        zip(paths, licenses),
    )


def test_detects_custom_templates(spark):
    files_df = make_documents(
        spark, [f"{generate_text(0, 80)}\nShare and enjoy."], path=["a/x.txt"]
    )
    assert collect_rows(
        scan_licenses(files_df, {"Made-Up": ["Share and enjoy."]}), "license"
    ) == [("Made-Up",)]


@settings(deadline=None, max_examples=150, database=None)
@given(
    random=st.randoms(use_true_random=True),
    min_cosine=st.sampled_from([0.0, 0.3, MIN_COSINE, 0.9, 1.0]),
)
def test_prefilter_never_skips_matching_passages(random, min_cosine):
    snippets = [
        *(template for templates in TEMPLATES.values() for template in templates),
        *(generate_text(seed, 6) for seed in range(80)),
    ]
    words = [
        word
        for snippet in random.sample(snippets, 3)
        for word in snippet.split()
        if random.random() < 0.8
    ]
    text = "".join(
        word + random.choice([" ", " ", " ", " ", ". ", "\n", "\n\n"]) for word in words
    )
    matcher = TemplateMatcher(TEMPLATES, min_cosine)
    skipped_passages = set(extract_passages(text)) - set(
        extract_passages(text, matcher)
    )
    assert matcher.best(skipped_passages) == (None, None)


def test_file_uses_own_license_or_inherits_from_nearest_ancestor(spark):
    cases = [
        ("a/LICENSE", MIT, "MIT", "a/LICENSE"),
        ("a/src/deep/x.py", None, "MIT", "a/LICENSE"),
        (
            "a/src/own.py",
            f"{generate_text(0, 100_000)}\n{APACHE}",
            "Apache-2.0",
            "a/src/own.py",
        ),
        ("a/src/beside.py", "", "MIT", "a/LICENSE"),
        ("a/src/beside.py", "", "MIT", "a/LICENSE"),
        ("a/vendor/COPYING.txt", APACHE, "Apache-2.0", "a/vendor/COPYING.txt"),
        ("a/vendor/LICENSE-MIT", MIT, "MIT", "a/vendor/LICENSE-MIT"),
        ("/a//vendor/./lib/y.c", "code", "Apache-2.0", "a/vendor/COPYING.txt"),
        ("a/vendored/z.c", "code", "MIT", "a/LICENSE"),
        ("a/odd/LICENSE", "Ask first.", "MIT", "a/LICENSE"),
        ("ab/x.py", "code", None, None),
        (None, MIT, "MIT", None),
        *(
            (path, text, None, None)
            for path in (None, "", "/")
            for text in EDGE_CASE_TEXTS
        ),
    ]
    paths, texts, _, _ = zip(*cases)
    result_df = scan_licenses(
        make_documents(spark, texts, [None] * len(cases), path=paths)
    )
    expected = [
        (
            path,
            name,
            name and ("stated" if notice_path == path else "inherited"),
            notice_path,
        )
        for path, _, name, notice_path in cases
    ]
    assert_same_rows(
        collect_rows(result_df, "path", "license", "origin", "stated_in"), expected
    )
    assert collect_rows(scan_licenses(make_documents(spark, [], path=[]))) == []

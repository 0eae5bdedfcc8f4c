"""Tests that compare secret scanning with Python's regular expressions. All credentials here are fake."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from logwharf.llm import trigrams
from logwharf.llm.secret_scan import RULES, Rule, redact_secrets, scan_secrets
from logwharf.llm.trigrams import (
    MATCH_ALL,
    build_postings,
    find_candidates,
    build_trigram_query,
    write_index,
)
from tests.llm.support import (
    CLASHING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    uses_python,
)
from tests.support import assert_same_rows, collect_rows

HEX = "0123456789abcdef" * 2
ACCESS_KEY = "AKIA" + "MADEUP" * 2
TEXTS = [
    *EDGE_CASE_TEXTS,
    f'😀 é TOKEN = "{HEX}" and {ACCESS_KEY}, {ACCESS_KEY[:-1]} {HEX[:-1]}',
    "Api_Key':'made.up-value' apikey=short PASSWD:made/up+1",
    "token=secret: swallowed-by-the-short-match",
    "toKen=not-the-letter-k",
    f"{HEX}{ACCESS_KEY}",
    "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----\nafter",
    f"ghp_{'x' * 36} xoxb-{'0' * 10} AIza{'x' * 35} sk_live_{'x' * 16} eyJ{'x' * 8}.eyJ{'x' * 8}.{'x' * 8}",
    "https://someone:made-up@host.example/path",
    generate_text(0, 50_000) + " secret=at-the-very-end",
    f"é {HEX} " * 3000,
]


def spans_of(text, rules=RULES):
    spans = [
        (match.start(), rule_index, rule.kind, *match.span(rule.group))
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return tuple(sorted(spans))


def collect_spans(df):
    return [
        (doc_id, tuple(tuple(span.values()) for span in spans))
        for doc_id, spans in collect_rows(df)
    ]


def satisfies(query, text):
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(
        satisfies(part, text) for part in query.parts
    )


@pytest.mark.parametrize(
    "pattern",
    [
        RULES[0].pattern,
        "ab(c|de)+f?ghi",
        "(abc|x)yz",
        "a{2,4}b[cd]e",
        "(foo|ba[rz])*end",
        r"[^a]bc\dxy(?!r)q",
        "éabc",
    ],
)
@settings(deadline=None, max_examples=40, database=None)
@given(data=st.data())
def test_every_match_satisfies_the_trigram_query(pattern, data):
    query = build_trigram_query(pattern)
    match = data.draw(st.from_regex(re.compile(pattern, re.ASCII), fullmatch=True))
    assert satisfies(query, match) and satisfies(query.loosened(1), match)


def test_relaxed_query_keeps_rarest_trigrams_per_alternative():
    assert build_trigram_query("password|token").loosened(2).trigrams == {
        "ssw",
        "wor",
        "tok",
        "ken",
    }


@pytest.mark.parametrize("max_searches", [0, 256], ids=["listed", "searched"])
def test_vocabulary_postings_match_full_index(spark, monkeypatch, max_searches):
    monkeypatch.setattr(trigrams, "_MAX_SEARCHES", max_searches)
    docs = make_documents(spark, TEXTS[:-2])
    vocabulary = {"aki", "i_k", "://", "---", "'s ", "zzz"}
    expected = [
        posting
        for posting in collect_rows(build_postings(docs))
        if posting[0] in vocabulary
    ]
    assert {trigram for trigram, _ in expected} == vocabulary - {"zzz"}
    assert_same_rows(collect_rows(build_postings(docs, vocabulary)), expected)
    assert collect_rows(build_postings(docs, set())) == []


def test_only_rules_without_required_trigrams_need_full_scan():
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]
    assert build_trigram_query(RULES[1].pattern).trigrams == {"aki", "kia"}
    assert (
        build_trigram_query("abc|x")
        == build_trigram_query("(abc)?")
        == build_trigram_query(r"\p{Lu}abc")
        == MATCH_ALL
    )


def test_postings_are_intersected(spark):
    docs = make_documents(spark, ["AKIA", "saki", "kia saki", None])
    candidates_df = find_candidates(
        build_postings(docs), {"access": build_trigram_query("AKIA")}
    )
    assert sorted(collect_rows(candidates_df)) == [(0, ["access"]), (2, ["access"])]


def test_spans_match_full_scan(spark):
    texts = [*TEXTS, ACCESS_KEY, ACCESS_KEY, "clean", ACCESS_KEY]
    ids = [*range(len(TEXTS)), -1, -1, -1, None]
    result = scan_secrets(make_documents(spark, texts, ids))
    assert_same_rows(collect_spans(result), zip(ids, map(spans_of, texts)))
    assert {span[2] for text in texts for span in spans_of(text)} == {
        rule.kind for rule in RULES
    }
    assert not uses_python(result)
    assert collect_rows(scan_secrets(make_documents(spark, []))) == []


def test_stored_index_supports_new_rules(spark, folder):
    docs = make_documents(spark, TEXTS[:-2])
    texts = TEXTS[:-2]
    write_index(docs, f"{folder}/index")
    for rules in (
        [Rule("host", r"(?i)HOST\.[a-z]+"), Rule("digits", r"\d{9}")],
        [Rule("digits", r"\d{9}")],
    ):
        result = scan_secrets(docs, rules, spark.read.parquet(f"{folder}/index"))
        assert_same_rows(
            collect_spans(result), enumerate(spans_of(text, rules) for text in texts)
        )


def test_redacts_url_passwords_of_any_length(spark):
    credentials = [
        ("u" * user_length, "z" * password_length)
        for user_length, password_length in [(4, 129), (65, 4), (100_000, 100_000)]
    ]
    url_without_credentials = "https://someone:" + "z:" * 100_000
    texts = [
        f"https://{user}:{password}@host.example/" for user, password in credentials
    ]
    expected = [f"https://{user}:[REDACTED]@host.example/" for user, _ in credentials]
    result = redact_secrets(make_documents(spark, [*texts, url_without_credentials]))
    assert_same_rows(
        collect_rows(result, "doc_id", "text"),
        enumerate([*expected, url_without_credentials]),
    )


def test_redaction_merges_overlapping_spans_and_preserves_other_content(spark):
    expected_by_text = {
        f'😀 token = "{HEX}" end': '😀 token = "[REDACTED]" end',
        f"{HEX}{ACCESS_KEY} é {HEX}": "[REDACTED] é [REDACTED]",
        f"secret=x-{HEX}-y-{HEX}-z!": "secret=[REDACTED]!",
        "clean": "clean",
        None: None,
    }
    docs = make_documents(spark, list(expected_by_text)).selectExpr(
        "*", "-1L AS n_chars"
    )
    result = redact_secrets(docs)
    assert result.dtypes == docs.dtypes
    expected = [
        (redacted, -1 if redacted == original else len(redacted), "other")
        for original, redacted in expected_by_text.items()
    ]
    assert_same_rows(
        collect_rows(result, "text", "n_chars", CLASHING_COLUMNS[0]), expected
    )

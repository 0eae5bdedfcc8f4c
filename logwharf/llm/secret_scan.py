"""Detect and redact credentials using only built-in Spark functions (no UDFs).

The trigram index selects candidate documents for each rule, and the rule's regex runs only on those. A rule with no
required trigrams runs on every document.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_join,
    array_prepend,
    arrays_zip,
    col,
    flatten,
    floor,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from logwharf.functions.evaluation import let, with_pushdown_barrier
from logwharf.llm.corpus import wrap_rows, unwrap_rows, text_or_empty
from logwharf.llm.lookups import join_lookup
from logwharf.llm.trigrams import (
    MATCH_ALL,
    build_postings,
    find_candidates,
    build_trigram_query,
)


class Rule(NamedTuple):
    """A secret detection rule.

    Each leftmost non-overlapping match yields a span if the secret, captured by ``group``, has at least ``min_length``
    characters. The group must end where the match ends, and a match must not be empty.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
GENERIC_RULES = (
    Rule("assign", _ASSIGNMENT, group=2, min_length=8),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)
# Documented formats of common keys and tokens.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*(?:-----END [A-Z ]{0,31}-----)?",
    ),
    Rule("github", r"\b(?:gh[opsur]_[A-Za-z0-9]{36,}|github_pat_[A-Za-z0-9_]{22,})"),
    Rule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    Rule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule(
        "jwt",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}",
    ),
    Rule("url_password", r"://[^\s/:@]++:([^\s/@]{4,}+)(?=@)", 1),
)
RULES = GENERIC_RULES + FORMAT_RULES
REDACTED = "[REDACTED]"
_PREFIX_SUM_BLOCK_SIZE = 128
# When posting lists are built for a single scan, extra trigrams cost more than the few false positives they eliminate.
_TRIGRAMS_PER_LITERAL = 2


def _prefix_sums(numbers: Column) -> Column:
    """Return the inclusive prefix sums of an array, computed in blocks to stay fast on texts with many matches."""

    def sum_slice(values: Column, start: Column | int, count: Column | int) -> Column:
        return aggregate(
            F.slice(values, start + 1, count), lit(0), lambda acc, value: acc + value
        )

    def blockwise_prefix_sums(values: Column) -> Column:
        def prefix_sum_at(blocks: Column, i: Column) -> Column:
            offset = i % _PREFIX_SUM_BLOCK_SIZE
            return sum_slice(
                blocks, 0, floor(i / _PREFIX_SUM_BLOCK_SIZE).cast("int")
            ) + sum_slice(values, i - offset, offset + 1)

        block_sums = transform(
            sequence(lit(0), size(values), lit(_PREFIX_SUM_BLOCK_SIZE)),
            lambda start: sum_slice(values, start, _PREFIX_SUM_BLOCK_SIZE),
        )
        return let(
            block_sums,
            lambda blocks: transform(values, lambda _, i: prefix_sum_at(blocks, i)),
        )

    return let(numbers, blockwise_prefix_sums)


def _find_rule_spans(rule: Rule, rule_index: int, text: Column) -> Column:
    """Return the spans matched by ``rule``.

    Spark does not expose match offsets, so they are derived from the cumulative lengths of the matches and the gaps
    before them.
    """
    matches, secrets = (
        regexp_extract_all(text, lit(rule.pattern), group) for group in (0, rule.group)
    )
    lengths = zip_with(
        split(text, rule.pattern),
        matches,
        lambda gap, match: length(gap) + length(match),
    )

    def build_span(end: Column, capture: Column) -> Column:
        return struct(
            (end - length(capture["match"])).alias("start"),
            lit(rule_index).alias("rule"),
            lit(rule.kind).alias("kind"),
            (end - length(capture["secret"])).alias("secret_start"),
            end.alias("end"),
        )

    spans = zip_with(
        _prefix_sums(lengths),
        arrays_zip(matches.alias("match"), secrets.alias("secret")),
        build_span,
    )
    return F.filter(
        spans, lambda span: span["end"] - span["secret_start"] >= rule.min_length
    )


def _with_spans(
    docs: DataFrame, rules: Sequence[Rule], postings: DataFrame | None
) -> DataFrame:
    queries = {
        str(i): query
        for i, rule in enumerate(rules)
        if (query := build_trigram_query(rule.pattern)) != MATCH_ALL
    }
    if postings is None:
        queries = {
            name: query.loosened(_TRIGRAMS_PER_LITERAL)
            for name, query in queries.items()
        }
        postings = build_postings(
            docs, set().union(*(query.trigrams for query in queries.values()))
        )
    text, rule_spans = text_or_empty(), []
    for i, rule in enumerate(rules):
        is_candidate = (
            array_contains("candidate_for", str(i)) if str(i) in queries else lit(True)
        )
        rule_spans.append(
            when(
                is_candidate,
                when(text.rlike(rule.pattern), _find_rule_spans(rule, i, text)),
            )
        )
    joined = join_lookup(
        wrap_rows(docs), find_candidates(postings, queries), ["doc_id"]
    )
    return joined.withColumn(
        "spans",
        with_pushdown_barrier(sort_array(flatten(array_compact(array(*rule_spans))))),
    )


def scan_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, postings: DataFrame | None = None
) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` matched by ``rules`` for every input row.

    Each span has ``start``, ``rule`` (the index into ``rules``), ``kind``, ``secret_start`` and ``end``.
    Offsets are in code points and ``end`` is exclusive. Spans may overlap and are sorted by start, then rule. Texts are
    scanned in full; a null or empty text has no spans. Rows with null or duplicate ids are preserved, and empty input
    gives an empty result. ``postings`` is an optional prebuilt index of these documents; if omitted, posting lists are
    built for the rules' rarest trigrams. The spans are the same either way.
    """
    return _with_spans(docs, rules, postings).select("doc_id", "spans")


def _redact_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each group of overlapping or adjacent secrets in ``text`` with a single ``replacement``."""
    # With starts and ends sorted independently, the gaps from each end to the next start are exactly the text to keep.
    ends = array_prepend(sort_array(spans["end"]), 0)
    starts = array_append(sort_array(spans["secret_start"]), length(text))
    gaps = zip_with(
        ends,
        starts,
        lambda end, start: struct(end.alias("at"), (start - end).alias("n")),
    )
    retained_gaps = F.filter(
        gaps, lambda gap, i: (gap["n"] > 0) | (i == 0) | (i == size(spans))
    )

    def join_segments(chars: Column) -> Column:
        segments = transform(
            retained_gaps,
            lambda gap: array_join(F.slice(chars, gap["at"] + 1, gap["n"]), ""),
        )
        return array_join(segments, replacement)

    # Slice a character array, because ``substring`` would rescan the text from the start for every span.
    return let(split(text, ""), join_segments)


def redact_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, replacement: str = REDACTED
) -> DataFrame:
    """Replace each secret found by ``scan_secrets`` with ``replacement``, preserving all rows and columns."""
    redacted = when(
        size("spans") > 0, _redact_spans(col("text"), col("spans"), replacement)
    )
    return unwrap_rows(_with_spans(docs, rules, None), redacted)

"""A trigram inverted index, and the Boolean trigram query that every match of a regular expression satisfies.

Trigrams are three ASCII characters, with letters in lower case. After Cox, "Regular Expression Matching with a Trigram
Index" (2012). Only built-in functions touch the rows.
"""

from __future__ import annotations

import math
import operator
import re
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from re import _constants as syntax
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    col,
    collect_set,
    concat,
    explode,
    lit,
    lower,
    regexp_extract_all,
    replace,
    size,
    transform,
    when,
)

from logwharf.functions.evaluation import with_pushdown_barrier

# A part of a pattern that can match more strings than this is treated as matching anything.
_MAX_EXPANSIONS = 16
# Searching a text for more trigrams than this is slower than listing all that it has.
_MAX_SEARCHES = 256
# The space and the letters, from the most to the least frequent in English. Other characters count as rarer still.
_CHARS_BY_FREQUENCY = " etaoinshrdlcumwfgypbvkjxqz"


def _rarity(trigram: str) -> int:
    return math.prod(
        _CHARS_BY_FREQUENCY.find(each) + 1 or len(_CHARS_BY_FREQUENCY) + 1
        for each in trigram
    )


@dataclass(frozen=True)
class TrigramQuery:
    """Holds if all, or else if any, of ``parts`` do. A part is a trigram or another query."""

    needs_all: bool
    parts: frozenset[TrigramQuery | str]

    @property
    def trigrams(self) -> set[str]:
        return set().union(
            *({part} if isinstance(part, str) else part.trigrams for part in self.parts)
        )

    def loosened(self, n_trigrams: int) -> TrigramQuery:
        """The query with only the rarest trigrams of each conjunction. It holds wherever this one does."""
        queries = [
            part.loosened(n_trigrams)
            for part in self.parts
            if not isinstance(part, str)
        ]
        trigrams = sorted(
            (part for part in self.parts if isinstance(part, str)),
            key=lambda t: (-_rarity(t), t),
        )
        kept = trigrams[:n_trigrams] if self.needs_all else trigrams
        return TrigramQuery(self.needs_all, frozenset([*queries, *kept]))

    def holds_for(self, present: Column) -> Column:
        """Whether a document with the trigrams in the array ``present`` is a candidate."""
        tests = (
            array_contains(present, p) if isinstance(p, str) else p.holds_for(present)
            for p in self.parts
        )
        return reduce(
            operator.and_ if self.needs_all else operator.or_,
            tests,
            lit(self.needs_all),
        )


MATCH_ALL = TrigramQuery(True, frozenset())


def _all_of(parts: Iterable[TrigramQuery | str]) -> TrigramQuery:
    return TrigramQuery(True, frozenset(parts) - {MATCH_ALL})


def _any_of(parts: Iterable[TrigramQuery]) -> TrigramQuery:
    parts = frozenset(parts)
    return MATCH_ALL if MATCH_ALL in parts else TrigramQuery(False, parts)


def _any_of_strings(strings: Iterable[str]) -> TrigramQuery:
    return _any_of(
        _all_of(string[at : at + 3] for at in range(len(string) - 2))
        for string in strings
    )


def _expand_literals(items: Iterable[tuple]) -> set[str] | None:
    """All strings that a parsed sequence can match, in lower case, provided they are few and ASCII."""
    strings = {""}
    for kind, value in items:
        match kind:
            case syntax.LITERAL:
                choices = [{chr(value).lower()} if value < 128 else None]
            case syntax.RANGE:
                choices = [
                    (
                        {chr(code).lower() for code in range(value[0], value[1] + 1)}
                        if value[1] < 128
                        else None
                    )
                ]
            case syntax.IN:
                choices = [_expand_literals([member]) for member in value]
            case syntax.BRANCH:
                choices = [_expand_literals(branch) for branch in value[1]]
            case syntax.SUBPATTERN:
                choices = [_expand_literals(value[3])]
            case syntax.MAX_REPEAT | syntax.MIN_REPEAT if value[1] <= _MAX_EXPANSIONS:
                choices = [
                    _expand_literals(list(value[2]) * times)
                    for times in range(value[0], value[1] + 1)
                ]
            case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
                choices = [{""}]
            case _:
                return None
        if None in choices:
            return None
        strings = {
            start + end for start in strings for choice in choices for end in choice
        }
        if len(strings) > _MAX_EXPANSIONS:
            return None
    return strings


def _build_node_query(kind: object, value: tuple) -> TrigramQuery:
    match kind:
        case syntax.BRANCH:
            return _any_of(map(_build_sequence_query, value[1]))
        case syntax.SUBPATTERN:
            return _build_sequence_query(value[3])
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT if (
            value[0] > 0
        ):
            return _build_sequence_query(value[2])
    return MATCH_ALL


def _build_sequence_query(items: Iterable[tuple]) -> TrigramQuery:
    """Each longest stretch with few spellings needs the trigrams of one of them; other parts have their own needs."""
    needs, stretch = [], []
    for item in items:
        if _expand_literals([*stretch, item]) is None:
            needs.append(_any_of_strings(_expand_literals(stretch)))
            stretch = []
        if _expand_literals([item]) is None:
            needs.append(_build_node_query(*item))
        else:
            stretch.append(item)
    return _all_of([*needs, _any_of_strings(_expand_literals(stretch))])


def build_trigram_query(pattern: str) -> TrigramQuery:
    """What a text must hold to match ``pattern``: ``ANY_TEXT`` if no trigram is mandatory.

    The pattern must mean the same to Java and to Python. One that Python cannot read needs no trigram.
    """
    try:
        return _build_sequence_query(_parser.parse(pattern))
    except re.error:
        return MATCH_ALL


def _build_all_postings(docs: DataFrame) -> DataFrame:
    as_written = array_distinct(
        regexp_extract_all("text", lit(r"(?=(\p{ASCII}{3}))"), 1)
    )
    in_lower_case = array_distinct(transform(as_written, lambda each: lower(each)))
    return docs.select(explode(in_lower_case).alias("trigram"), "doc_id")


def _rarest_character(trigram: str) -> str:
    return max(trigram, key=_rarity)


def _build_vocabulary_postings(
    docs: DataFrame, vocabulary: Collection[str]
) -> DataFrame:
    """Each trigram is searched for, except in the texts that lack its rarest character."""
    # A Turkish locale would lower the letter I to one without a dot.
    lowered = docs.select(
        "doc_id",
        with_pushdown_barrier(lower(replace("text", lit("I"), lit("i")))).alias("text"),
    )
    text = col("text")
    nothing = array().cast("array<string>")
    found = []
    for character, trigrams in groupby(
        sorted(sorted(vocabulary), key=_rarest_character), _rarest_character
    ):
        present = array(
            *(when(text.contains(trigram), trigram) for trigram in trigrams)
        )
        found.append(when(text.contains(character), present).otherwise(nothing))
    return lowered.select(
        explode(concat(nothing, *found)).alias("trigram"), "doc_id"
    ).filter("trigram IS NOT NULL")


def build_postings(
    docs: DataFrame, vocabulary: Collection[str] | None = None
) -> DataFrame:
    """The inverted index: a row of ``trigram`` and ``doc_id`` for each distinct trigram of each whole text.

    With a ``vocabulary``, only the posting lists of those trigrams are made. They may then also name a text in which
    another character lowers to an ASCII letter, as the Kelvin sign does.
    """
    if vocabulary is None:
        return _build_all_postings(docs)
    if len(vocabulary) > _MAX_SEARCHES:
        return _build_all_postings(docs).filter(col("trigram").isin(sorted(vocabulary)))
    return _build_vocabulary_postings(docs, vocabulary)


def write_index(docs: DataFrame, path: str) -> None:
    """Store all postings in a new Parquet folder, sorted within each file so that a search skips other trigrams."""
    build_postings(docs).sortWithinPartitions("trigram", "doc_id").write.parquet(path)


def find_candidates(
    postings: DataFrame, queries: Mapping[str, TrigramQuery]
) -> DataFrame:
    """Each ``doc_id`` whose postings satisfy one of ``queries``, with the names of those in ``candidate_for``.

    All posting lists are intersected in one aggregation by document, so a frequent trigram is no hot key.
    """
    wanted = sorted(set().union(*(query.trigrams for query in queries.values())))
    present = (
        postings.filter(col("trigram").isin(wanted))
        .groupBy("doc_id")
        .agg(collect_set("trigram").alias("has"))
    )
    names = array(
        *(when(query.holds_for(col("has")), name) for name, query in queries.items())
    )
    found = present.select(
        "doc_id", array_compact(names.cast("array<string>")).alias("candidate_for")
    )
    return found.filter(size("candidate_for") > 0)

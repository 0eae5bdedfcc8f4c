"""Detect each file's license from its own text, falling back to the nearest license file in its directory hierarchy.

Passages are compared with license templates by cosine similarity of sparse TF-IDF vectors over unigrams and bigrams.
IDF is computed over licenses, so boilerplate common to all of them has little weight and a file's own match is
independent of the corpus. A passage is pruned only if an upper bound on its similarity proves that it cannot match.
"""

import math
import re
import sys
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import chain, islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    array_size,
    arrow_udf,
    col,
    explode,
    expr,
    lit,
    max_by,
    sequence,
    size,
    split,
    struct,
    try_element_at,
)

from logwharf.llm.license_templates import RIGHTS_RESERVED, TEMPLATES
from logwharf.llm.lookups import join_lookup
from logwharf.storage.files import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_COSINE = 0.6

_LINES_PER_NOTICE = (1, 2, 3, 4, 6, 8, 10, 12, 14, 16, 20, 24)
_PASSAGES_PER_BLOCK = 2048
_LICENSE_FILE = (
    r"(?i)^(?:(?:un)?licen[cs]e|copying)(?:-[^.]*)?(?:\.(?:txt|md|rst|lesser))?$"
)


def _tokenize(text: str) -> list[str]:
    return re.findall(
        r"\d+(?:\.\d+)*|[^\W\d_]+", text.lower().replace("licence", "license")
    )


def _iter_bigrams(words: Sequence[str]) -> Iterator[str]:
    return map(" ".join, pairwise(words))


def _count_terms(text: str) -> Counter:
    words = _tokenize(text)
    return Counter([*words, *_iter_bigrams(words)])


class TemplateMatcher:
    """Match passages against an inverted index of the license templates' TF-IDF vectors."""

    def __init__(self, templates: Mapping[str, Sequence[str]], min_cosine: float):
        template_terms = [
            (name, _count_terms(text))
            for name, texts in sorted(templates.items())
            for text in texts
        ]
        doc_freq = Counter(
            term
            for _, term in {
                (name, term) for name, terms in template_terms for term in terms
            }
        )
        self._idf = {
            term: math.log((len(templates) + 2) / n) for term, n in doc_freq.items()
        }
        # Out-of-vocabulary terms, such as names and years, penalize a match but weigh less than distinctive terms.
        self._unknown_idf = math.log(len(templates) + 2) / 2
        self._names = [name for name, _ in template_terms]
        self._min_cosine = min_cosine
        self._postings = defaultdict(list)
        self._weights = {term: np.zeros(len(template_terms)) for term in self._idf}
        for template_idx, (_, terms) in enumerate(template_terms):
            for term, weight in self._unit_vector(terms).items():
                self._postings[term].append((template_idx, weight))
                self._weights[term][template_idx] = weight
        vocab = set(re.findall(r"[^\W\d_]+", " ".join(chain(*templates.values()))))
        self._acronyms = {word.lower() for word in vocab} - {
            word.lower() for word in vocab if not word.isupper()
        }
        # Compare upper bounds with a slightly lower threshold so rounding errors never prune a valid match.
        self._min_square = max(min_cosine - 1e-9, 0.0) ** 2

    def _unit_vector(self, terms: Counter) -> dict[str, float]:
        weights = {
            term: (1 + math.log(n)) * self._idf.get(term, self._unknown_idf)
            for term, n in terms.items()
        }
        norm = math.sqrt(sum(weight * weight for weight in weights.values()))
        return {term: weight / norm for term, weight in weights.items()}

    def _matches(self, passage: str) -> Iterator[tuple[str, float]]:
        """Yield the license and cosine similarity of each matching template.

        A match based only on an acronym requires uppercase, so that the German sentence "Mit." does not match MIT.
        """
        cosines, eligible = defaultdict(float), set()
        for term, weight in self._unit_vector(_count_terms(passage)).items():
            is_evidence = term not in self._acronyms or term.upper() in passage
            for template_idx, template_weight in self._postings.get(term, ()):
                cosines[template_idx] += weight * template_weight
                if is_evidence:
                    eligible.add(template_idx)
        return (
            (self._names[i], round(cosines[i], 6))
            for i in eligible
            if cosines[i] >= self._min_cosine
        )

    def best(self, passages: Iterable[str]) -> tuple[str | None, float | None]:
        """Return the best-matching license and its cosine similarity. Any grant outranks "All rights reserved"."""
        matches = (match for passage in passages for match in self._matches(passage))
        return min(
            matches,
            key=lambda match: (match[0] == RIGHTS_RESERVED, -match[1], match[0]),
            default=(None, None),
        )

    def may_match_within(self, text: str) -> bool:
        """Return False only if no passage of ``text`` can match.

        By Cauchy-Schwarz, the similarity is at most the norm of the template vector restricted to the text's terms.
        """
        words = _tokenize(text)
        shared_weights = [
            self._weights[term]
            for term in self._idf.keys() & chain(words, _iter_bigrams(words))
        ]
        return (
            bool(shared_weights)
            and np.square(shared_weights).sum(axis=0).max() >= self._min_square
        )

    def candidates(
        self, words: Sequence[str], spans: Iterator[tuple[int, int]]
    ) -> Iterator[tuple[int, int]]:
        """Yield the ``spans`` of ``words`` whose similarity upper bound reaches the match threshold.

        Dot products with the templates are exact, and a span's vector norm is never overestimated: n distinct words
        produce at least 2n - 1 distinct terms, and out-of-vocabulary terms are assumed to occur once.
        """
        term_positions = defaultdict(list)
        for position, term in chain(enumerate(words), enumerate(_iter_bigrams(words))):
            if term in self._idf:
                term_positions[term].append(position)
        postings = [
            (np.array(pos), term.count(" ")) for term, pos in term_positions.items()
        ]
        idf, vectors = (
            np.array([table[term] for term in term_positions])
            for table in (self._idf, self._weights)
        )
        while term_positions and (
            block := list(set(islice(spans, _PASSAGES_PER_BLOCK)))
        ):
            starts, ends = np.array(block).T
            counts = np.array(
                [
                    pos.searchsorted(ends - offset) - pos.searchsorted(starts)
                    for pos, offset in postings
                ]
            ).T
            weights = (counts > 0) * (1 + np.log(np.maximum(counts, 1))) * idf
            slack = (weights @ vectors).max(axis=1) ** 2 - self._min_square * np.square(
                weights
            ).sum(axis=1)
            n_known = (counts > 0).sum(axis=1)
            for i in np.flatnonzero((slack >= 0) & (n_known > 0)):
                n_unknown = 2 * len(set(words[slice(*block[i])])) - 1 - n_known[i]
                if self._min_square * self._unknown_idf**2 * n_unknown <= slack[i]:
                    yield block[i]


def _iter_spans(
    sentence_offsets: Sequence[int], line_offsets: Sequence[int]
) -> Iterator[tuple[int, int]]:
    n_lines = len(line_offsets) - 1
    yield 0, line_offsets[-1]
    yield from pairwise(sentence_offsets)
    for i in range(n_lines):
        yield from (
            (line_offsets[i], line_offsets[min(i + n, n_lines)])
            for n in _LINES_PER_NOTICE
        )


def extract_passages(
    text: str, matcher: TemplateMatcher | None = None
) -> Iterator[str]:
    """Yield the full text, each sentence, and sliding windows of lines in several sizes.

    If ``matcher`` is given, skip passages that provably match none of its templates.
    """
    if matcher and not matcher.may_match_within(text):
        return
    sentences = []
    words = []
    sentence_offsets = [0]
    line_offsets = [0]
    for line in text.split("\n"):
        for sentence in re.split(r"(?<=\.)\s+(?=[A-Z])", line):
            sentences.append(sentence)
            words += _tokenize(sentence)
            sentence_offsets.append(len(words))
        line_offsets.append(len(words))
    spans = _iter_spans(sentence_offsets, line_offsets)
    for start, end in matcher.candidates(words, spans) if matcher else spans:
        yield " ".join(
            sentences[
                bisect_left(sentence_offsets, start) : bisect_left(
                    sentence_offsets, end
                )
            ]
        )


def _detect_license(text: Column, matcher: TemplateMatcher) -> Column:
    @arrow_udf("license string, cosine double")
    def match_licenses(texts: pa.Array) -> pa.Array:
        matches = [
            matcher.best(
                extract_passages(text.as_py(), matcher) if text.is_valid else ()
            )
            for text in texts
        ]
        return pa.array(
            matches, pa.struct({"license": pa.string(), "cosine": pa.float64()})
        )

    return match_licenses(text)


def _find_inherited_licenses(files: DataFrame) -> DataFrame:
    """Return the nearest recognized license file in or above each ``folder`` that has one, as ``inherited``."""
    sort_key = struct(
        (-col("stated.cosine")).alias("distance"), "stated.license", "path"
    )
    licenses = files.filter("is_license_file AND stated.license IS NOT NULL").groupBy(
        col("folder").alias("ancestor")
    )
    licenses = licenses.agg(F.min(sort_key).alias("inherited"))
    segments = split("folder", "/")
    folders = files.filter("folder IS NOT NULL").select("folder").distinct()
    ancestors = folders.withColumn("depth", explode(sequence(lit(1), size(segments))))
    ancestors = ancestors.withColumn(
        "ancestor", array_join(F.slice(segments, 1, col("depth")), "/")
    )
    licensed_ancestors = join_lookup(ancestors, licenses, ["ancestor"], "inner")
    return licensed_ancestors.groupBy("folder").agg(
        max_by("inherited", "depth").alias("inherited")
    )


def scan_licenses(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_cosine: float = MIN_COSINE,
) -> DataFrame:
    """Return ``doc_id``, ``path``, ``license``, ``cosine``, ``origin`` and ``stated_in`` for each row of ``files``.

    ``files`` must have ``doc_id``, ``text`` and a slash-separated ``path`` starting with the repository. ``origin`` is
    ``stated`` or ``inherited``, and ``stated_in`` is the path of the file containing the notice. The last four columns
    are null if no license is found. License files that match no template are ignored for inheritance.

    Texts are scanned in full; a null or empty text declares no license but may inherit one. Rows with a null path
    neither inherit nor propagate a license. Competing matches, including license files in the same folder, are resolved
    by highest similarity, then by name. Null ids and duplicate rows are preserved. Empty input gives an empty result.
    """
    segments = F.filter(split("path", "/"), lambda segment: ~segment.isin("", "."))
    folder = array_join(
        F.slice(array_prepend(segments, ""), 1, array_size(segments)), "/"
    )
    scanned = files.select(
        "doc_id",
        "path",
        folder.alias("folder"),
        try_element_at(segments, lit(-1)).rlike(_LICENSE_FILE).alias("is_license_file"),
        _detect_license(col("text"), TemplateMatcher(templates, min_cosine)).alias(
            "stated"
        ),
    )
    scanned = materialize(scanned)
    license_expr = expr("""CASE WHEN stated.license IS NOT NULL
                THEN struct(stated.license, stated.cosine, 'stated' AS origin, path AS stated_in)
                WHEN inherited IS NOT NULL
                THEN struct(inherited.license, -inherited.distance AS cosine, 'inherited' AS origin,
                            inherited.path AS stated_in) END AS verdict""")
    resolved = join_lookup(
        scanned, _find_inherited_licenses(scanned), ["folder"]
    ).select("doc_id", "path", license_expr)
    return resolved.select("doc_id", "path", "verdict.*")

"""Language identification by Bayesian fusion of a page's text and its source metadata.

    P(language | page)  ~  P(text | language) * P(declared tag | language) * P(language | host)

The last two factors are estimated from the corpus by summing the text-only probabilities. Priors are smoothed
hierarchically: host towards domain, domain towards suffix, and suffix towards the whole corpus. Each page is excluded
from its own statistics (leave-one-out). The likelihood dominates for long texts, while short ones rely on the priors.
"""

from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    coalesce,
    col,
    exp,
    greatest,
    lit,
    log,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    struct,
    transform,
    when,
)

from logwharf.functions.evaluation import let, with_pushdown_barrier
from logwharf.llm.corpus import wrap_rows, text_version, unwrap_rows
from logwharf.llm.language_model import UNDETERMINED, LanguageModel
from logwharf.llm.lookups import join_lookup
from logwharf.storage.files import materialize

MIN_CONFIDENCE = 0.8
# Smoothing pseudo-count, in pages, for both the parent level's prior and the tag reliability prior.
PRIOR_PAGES = 8.0
# Prior probability that a page declares its true language, before updating on the corpus.
LANGUAGE_TAG_RELIABILITY = 0.9

_LEVELS = ("suffix", "domain", "host")
# Stop at the next tag of the same name to keep matching linear on pages with many unclosed menus.
_UP_TO_SAME_TAG = r"(?:[^<]++|<(?!/?\2[\s/>]))*+"
_NESTED_MENU = rf"<\2(?=[\s/>]){_UP_TO_SAME_TAG}</\2\s*>"
# Unclosed comments, scripts and styles extend to the end of the page, as in a browser. For an unclosed nav or footer,
# only the tag is removed.
_BOILERPLATE = (
    r"(?is)<!--.*?(?:-->|\z)|<(script|style)(?=[\s/>]).*?(?:</\1\s*>|\z)"
    rf"|<(nav|footer)(?=[\s/>]){_UP_TO_SAME_TAG}(?:{_NESTED_MENU}{_UP_TO_SAME_TAG})*+</\2\s*>"
    r"|<[!/a-z][^<>]*+>|&#?\w++;"
)
_HOST = r"^\s*(?:[A-Za-z][\w+.-]*:)?(?://)(?:[^/?#@]*@)?([^/?#:\s]+?)\.?(?:[/?#:\s]|$)"
# The host's top-level domain, or its last two labels for country-code second-level domains such as co.uk.
_SUFFIX = r"(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[a-z][^.]*)$"


def _extract_lowercase(text: Column | str, pattern: str) -> Column:
    return nullif(lower(regexp_extract(text, pattern, 1)), lit(""))


def extract_page_evidence(pages: DataFrame) -> DataFrame:
    """Extract ``page_id``, the ``text`` of the ``html`` without boilerplate, the ``declared`` language and ``host``."""
    return pages.select(
        "page_id",
        regexp_replace("html", _BOILERPLATE, " ").alias("text"),
        _extract_lowercase(
            "html", r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]{2,3})(?![a-z])"""
        ).alias("declared"),
        _extract_lowercase("url", _HOST).alias("host"),
    )


def extract_document_evidence(docs: DataFrame) -> DataFrame:
    """Extract language evidence from plain documents, keyed by ``doc_id`` and ``version``.

    ``declared`` is always null, and ``source`` is used as the host if present.
    """
    null_string = lit(None).cast("string")
    host = col("source").cast("string") if "source" in docs.columns else null_string
    return docs.select(
        "doc_id",
        text_version(),
        "text",
        null_string.alias("declared"),
        host.alias("host"),
    )


def _softmax(log_weights: Column) -> Column:
    def normalize(logits: Column) -> Column:
        weights = let(
            array_max(logits),
            lambda max_logit: transform(logits, lambda x: exp(x - max_logit)),
        )
        return let(
            weights,
            lambda values: let(
                _array_sum(values), lambda total: transform(values, lambda x: x / total)
            ),
        )

    return let(log_weights, normalize)


def _array_sum(values: Column | str) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _elementwise_sum(column: str, n_languages: int) -> Column:
    return array(
        *(coalesce(F.sum(col(column)[i]), lit(0.0)) for i in range(n_languages))
    )


def _with_group_votes(scored: DataFrame, n_languages: int) -> DataFrame:
    """Add ``vote`` totals for each row's host, domain, suffix and declared tag, all tagged rows and the corpus."""
    vote_sum = _elementwise_sum("vote", n_languages)
    partial_sums = materialize(
        scored.groupBy(*_LEVELS, "declared").agg(vote_sum.alias("vote"))
    )
    for key in (*_LEVELS, "declared"):
        group_votes = (
            partial_sums.filter(col(key).isNotNull())
            .groupBy(key)
            .agg(vote_sum.alias(f"{key}_votes"))
        )
        scored = join_lookup(scored, group_votes, [key])
    corpus_votes, tagged_votes = (
        df.agg(vote_sum).first()[0]
        for df in (partial_sums, partial_sums.filter("declared IS NOT NULL"))
    )
    return scored.withColumns(
        {"corpus_votes": lit(corpus_votes), "tagged_votes": lit(tagged_votes)}
    )


def _log_posterior(
    languages: Sequence[str], log_likelihood: Column, lang_idx: Column
) -> Column:
    """Return the unnormalized log posterior of the language at ``lang_idx`` for a row of ``_with_group_votes``."""

    def leave_one_out_votes(group: str) -> Column:
        return greatest(
            col(f"{group}_votes")[lang_idx] - col("vote")[lang_idx], lit(0.0)
        )

    def smooth_prior(parent_prior: Column, group: str) -> Column:
        n_other_pages = greatest(
            _array_sum(f"{group}_votes") - _array_sum("vote"), lit(0.0)
        )
        return (leave_one_out_votes(group) + PRIOR_PAGES * parent_prior) / (
            n_other_pages + PRIOR_PAGES
        )

    prior = reduce(smooth_prior, ("corpus", *_LEVELS), lit(1 / len(languages)))
    is_declared = lit(list(languages))[lang_idx] == col("declared")
    tag_prior = when(is_declared, LANGUAGE_TAG_RELIABILITY).otherwise(
        (1 - LANGUAGE_TAG_RELIABILITY) / len(languages)
    )
    tag_likelihood = (leave_one_out_votes("declared") + PRIOR_PAGES * tag_prior) / (
        leave_one_out_votes("tagged") + PRIOR_PAGES
    )
    return (
        log_likelihood
        + log(prior)
        + when(col("declared").isNotNull(), log(tag_likelihood)).otherwise(0.0)
    )


def identify_languages(
    evidence: DataFrame,
    model: LanguageModel,
    id_cols: Sequence[str],
    wanted: Collection[str] | None = None,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Return ``id_cols``, ``language``, ``confidence``, ``text_language`` (from text alone) and ``accepted`` per row.

    ``evidence`` needs ``text``, ``declared`` and ``host``; nulls in the last two contribute no evidence. A row is
    accepted if its language is in ``wanted`` (by default, any the model knows) with at least ``min_confidence``. Texts
    are scored in full. Null texts and texts without letters are ``UNDETERMINED`` with confidence 0. Ties go to the
    language that sorts first, duplicate rows each count, and empty input gives empty output.
    """
    languages = model.languages
    scored = evidence.select(
        struct(*id_cols).alias("id"),
        "declared",
        "host",
        model.log_likelihoods(col("text")),
    )
    scored = scored.toDF("id", "declared", "host", "likelihoods")
    has_letters = col("likelihoods")[0] < 0
    scored = materialize(scored).withColumns(
        {
            "domain": _extract_lowercase("host", rf"(?:^|\.)([^.]+\.{_SUFFIX})"),
            "suffix": _extract_lowercase("host", rf"\.({_SUFFIX})"),
        }
    )
    vote = when(has_letters, _softmax(col("likelihoods"))).otherwise(
        lit([0.0] * len(languages))
    )
    with_votes = _with_group_votes(
        scored.withColumn("vote", with_pushdown_barrier(vote)), len(languages)
    )
    log_posteriors = transform(
        "likelihoods",
        lambda log_likelihood, i: _log_posterior(languages, log_likelihood, i),
    )

    def predict_language(probs_col: str) -> Column:
        top_language = lit(list(languages))[
            array_position(probs_col, array_max(probs_col)) - 1
        ]
        return when(has_letters, top_language).otherwise(UNDETERMINED)

    predictions = with_votes.withColumn(
        "posterior", with_pushdown_barrier(_softmax(log_posteriors))
    ).select(
        "id",
        predict_language("posterior").alias("language"),
        when(has_letters, F.round(array_max("posterior"), 6))
        .otherwise(0.0)
        .alias("confidence"),
        predict_language("vote").alias("text_language"),
    )
    is_target_language = col("language").isin(
        sorted(languages[:-1] if wanted is None else wanted)
    )
    accepted = (is_target_language & (col("confidence") >= min_confidence)).alias(
        "accepted"
    )
    return predictions.select(
        "id.*", "language", "confidence", "text_language", accepted
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    wanted: Collection[str] | None = None,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Return the rows of ``docs`` that ``identify_languages`` accepts, unchanged."""
    join_keys = ["doc_id", "version"]
    predictions = identify_languages(
        extract_document_evidence(docs), model, join_keys, wanted, min_confidence
    )
    return unwrap_rows(
        join_lookup(
            wrap_rows(docs),
            predictions.filter("NOT accepted").select(*join_keys).distinct(),
            join_keys,
            "left_anti",
        )
    )

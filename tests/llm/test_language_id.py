"""Test language identification: held-out accuracy and the effect of each evidence type. The pages are synthetic."""

import pytest
from pyspark.sql.functions import avg, expr

from logwharf.llm.corpus import read_table
from logwharf.llm.language_id import (
    extract_document_evidence,
    identify_languages,
    filter_by_language,
    extract_page_evidence,
)
from logwharf.llm.language_model import UNDETERMINED, train_language_model
from tests.llm.support import make_documents, generate_text
from tests.support import assert_same_rows, collect_rows

# The two synthetic languages are symmetric, so their only shared word favours neither.
SYLLABLES = {"aa": "ka lo mi nu", "bb": "pe ry sf tw"}
SHARED_WORD = "zzz"


def generate_language_text(language, seed=0, n_words=40):
    return f"{generate_text(seed, n_words, SYLLABLES[language])} {SHARED_WORD}"


@pytest.fixture(scope="module")
def model(spark):
    labels = [*SYLLABLES] * 20
    texts = [generate_language_text(label, i // 2) for i, label in enumerate(labels)]
    return train_language_model(
        make_documents(spark, [*texts, "no label", None], lang=[*labels, None, "aa"])
    )


def test_classifies_held_out_documents_accurately(spark, archives):
    docs_df = read_table(spark, archives["sample"], "documents")
    trained_model = train_language_model(
        docs_df.filter("doc_id % 2 = 0"), sample_size=50
    )
    held_out_df = docs_df.filter("doc_id % 2 = 1")
    predictions_df = identify_languages(
        extract_document_evidence(held_out_df), trained_model, ["doc_id"]
    ).join(held_out_df, "doc_id")
    assert (
        predictions_df.agg(avg(expr("int(accepted AND language = lang)"))).first()[0]
        >= 0.99
    )


def test_page_metadata_determines_language_only_for_short_texts(spark, model):
    def make_page(url, text, lang_tag=None):
        lang_attribute = f' lang="{lang_tag}"' if lang_tag else ""
        return (
            url,
            f"<html{lang_attribute}><script>{generate_language_text('aa', 0, 200)}</script><p>{text}</p></html>",
        )

    background_pages = [
        *(
            make_page(
                f"https://www.site{i}.example.aa/",
                generate_language_text("aa", i),
                "aa",
            )
            for i in range(30)
        ),
        *(
            make_page(
                f"https://site{i}.co.bb/", generate_language_text("bb", i), "xb-XB"
            )
            for i in range(30)
        ),
        *(
            make_page(
                "https://someone@Shop.abroad.aa:8080/x", generate_language_text("bb", i)
            )
            for i in range(20)
        ),
        *(
            make_page("https://home.abroad.aa/", generate_language_text("aa", i))
            for i in range(6)
        ),
    ]
    cases = [
        (make_page("https://new.aa/", SHARED_WORD), "aa"),
        (make_page("https://new.co.bb/", SHARED_WORD), "bb"),
        (make_page("https://new.abroad.aa/", SHARED_WORD), "bb"),
        (make_page("https://home.abroad.aa/", SHARED_WORD), "aa"),
        (make_page(None, SHARED_WORD, "aa"), "aa"),
        (make_page("no address", SHARED_WORD, "xb"), "bb"),
        (
            make_page("https://home.abroad.aa/", generate_language_text("bb"), "aa"),
            "bb",
        ),
        (
            make_page("https://home.abroad.aa/", "совсем другой язык и письмо", "aa"),
            UNDETERMINED,
        ),
        (("https://home.abroad.aa/", None), UNDETERMINED),
    ]
    rows = [
        (page_id, *page)
        for page_id, page in enumerate(
            [*(page for page, _ in cases), *background_pages]
        )
    ]
    pages_df = spark.createDataFrame(rows, "page_id long, url string, html string")
    predictions = dict(
        collect_rows(
            identify_languages(extract_page_evidence(pages_df), model, ["page_id"]),
            "page_id",
            "language",
        )
    )
    assert [predictions[page_id] for page_id in range(len(cases))] == [
        language for _, language in cases
    ]


def test_extraction_preserves_body_with_unclosed_tags_and_custom_elements(spark):
    expected_by_html = {
        "<nav>menu<p>body</p>": "menu body",
        "<footer class='x'><p>body</p>": "body",
        "<nav-bar>menu</nav-bar><p>body</p>": "menu body",
        "<script-box>one</script-box><style-box>two</style-box>": "one two",
        "<nav/><p>body</p><nav>menu</nav>": "body",
        "<NAV\nid=x><a>menu</a><nav-item>more</nav-item></nav >body<footer><nav>x</nav>small</footer>": "body",
        "<nav>menu<nav>inner</nav>more</nav>body": "body",
        "body<script>code": "body",
        "body<style media=x>code": "body",
        "body<!-- note": "body",
        "<nav>" * 50_000 + "body": "body",
        "<nav>" + "<a>menu</a>" * 50_000 + "</nav>body": "body",
    }
    rows = [(page_id, None, html) for page_id, html in enumerate(expected_by_html)]
    pages_df = spark.createDataFrame(rows, "page_id long, url string, html string")
    extracted_rows = sorted(
        collect_rows(extract_page_evidence(pages_df), "page_id", "text")
    )
    assert [" ".join(text.split()) for _, text in extracted_rows] == list(
        expected_by_html.values()
    )


def test_filter_keeps_only_confident_matches_in_target_languages(spark, model):
    long_text = generate_language_text("aa", 0, 100_000)
    rows = [
        (1, long_text),
        (1, long_text),
        (None, generate_language_text("aa")),
        (2, generate_language_text("aa")),
        (2, generate_language_text("bb")),
    ]
    rows += [(3, None), (4, ""), (5, "12 345 ..."), (None, SHARED_WORD)]
    sources = [None, "s", "s", None, "s", "s", None, "s", None]
    docs_df = make_documents(
        spark,
        [text for _, text in rows],
        [doc_id for doc_id, _ in rows],
        source=sources,
    )
    filtered_df = filter_by_language(docs_df, model, wanted={"aa"})
    assert filtered_df.dtypes == docs_df.dtypes
    assert_same_rows(collect_rows(filtered_df, "doc_id", "text"), rows[:4])


def test_language_is_undetermined_without_training_labels(spark):
    docs_df = make_documents(spark, ["some text"], lang=[None])
    predictions_df = identify_languages(
        extract_document_evidence(docs_df), train_language_model(docs_df), ["doc_id"]
    )
    assert collect_rows(predictions_df, "language", "accepted") == [
        (UNDETERMINED, False)
    ]

"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

# Column names that collide with the operators' intermediate or output columns.
CLASHING_COLUMNS = (
    "row",
    "version",
    "digest",
    "key",
    "size",
    "rank",
    "cell",
    "spans",
    "lines",
    "_summary_doc_id",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\0",
    "It's DON'T we'll  x\n\n\ny   \n z",
    "Straße İstanbul ΟΔΟΣ. é J̌ ﬁn",
    "中文，没有空格。第二句　完",
    "😀👩‍👩‍👧 \U0010ffff\xa0\x85\x1c end",
    "<|endoftext|> a<|startoftext|>b.",
    "e.g., 3.14!? it's... ' 's.",
]


def make_documents(spark, texts, ids=None, **columns):
    """Create a DataFrame of ``texts`` with extra string columns and ``CLASHING_COLUMNS``. IDs start at 0 by default."""
    ids = range(len(texts)) if ids is None else ids
    rows = [
        (*row, *["other"] * len(CLASHING_COLUMNS))
        for row in zip(ids, texts, *columns.values(), strict=True)
    ]
    extra_schema = "".join(
        f", `{name}` string" for name in (*columns, *CLASHING_COLUMNS)
    )
    return spark.createDataFrame(
        rows, f"doc_id long, text string{extra_schema}"
    ).coalesce(3)


def generate_text(seed, n_words, syllables="ka lo mi nu pe ra si to vu ze"):
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python(df):
    return bool(re.search("Python|Pandas|Arrow", get_executed_plan(df)))

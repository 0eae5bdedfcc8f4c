"""Learn the recurring patterns in the plain-text journal lines of the cash machines.

Numbers are always variable. Any other word is variable if it is much rarer at its place, among lines of the same
length, than the words around it, after Vaarandi, "A Data Clustering Algorithm for Mining Patterns From Event Logs"
(2003). This needs only counts of words, never a comparison of lines with each other.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    col,
    collect_list,
    count,
    explode,
    median,
    posexplode,
    regexp_replace,
    sha2,
    size,
    struct,
    transform,
    trim,
    when,
)

from logwharf.functions.json_text import is_json
from logwharf.operators.envelopes import parse_envelopes
from logwharf.operators.joins import join_summary
from logwharf.schemas import MESSAGE_KEY
from logwharf.storage.files import materialize

NUMBER_PLACEHOLDER = "<n>"
WORD_PLACEHOLDER = "<*>"
# A word is variable below this share of the frequency of its line's middle word.
RARE_SHARE = 0.2
_TRUNCATED_JSON = r'^\s*(?:\[\s*)?\{\s*(?:"|\z)'


def extract_journal_lines(messages: DataFrame) -> DataFrame:
    """Each non-blank ``line`` of the messages that hold plain text, with its ``broker_time``. Re-reads count once."""
    text = col("message_text")
    journals = parse_envelopes(messages).filter(
        ~text.rlike(_TRUNCATED_JSON) & ~is_json("message_text")
    )
    distinct = journals.groupBy(*MESSAGE_KEY, text).agg(
        F.min("broker_time").alias("broker_time")
    )
    lines = distinct.select(
        "broker_time", explode(F.split(text, r"\r?\n")).alias("line")
    )
    return lines.filter(col("line").rlike(r"\S"))


def learn_templates(lines: DataFrame, rare_share: float = RARE_SHARE) -> DataFrame:
    """One row per ``template`` with its lines, their share of all, when they were seen and the smallest example."""
    masked = trim(
        regexp_replace(
            regexp_replace("line", r"\d+(?:[.,:]\d+)*", NUMBER_PLACEHOLDER), r"\s+", " "
        )
    )
    shapes = materialize(
        lines.groupBy(masked.alias("shape")).agg(
            count("*").alias("n_lines"),
            F.min("broker_time").alias("first_seen"),
            F.max("broker_time").alias("last_seen"),
            F.min("line").alias("example"),
        )
    ).withColumn("shape_id", sha2("shape", 256))

    position = ("length", "place", "word")
    # The length is taken before the explode, which would otherwise split the line again for each of its words.
    split = shapes.withColumn("words", F.split("shape", " ")).withColumn(
        "length", size("words")
    )
    placed = split.select(
        "shape_id", "n_lines", "length", posexplode("words").alias("place", "word")
    )
    frequencies = placed.groupBy(*position).agg(F.sum("n_lines").alias("frequency"))
    # Each list holds the words of a single line.
    rated = (
        join_summary(placed, frequencies, position, "inner")
        .groupBy("shape_id")
        .agg(
            array_sort(collect_list(struct("place", "word", "frequency"))).alias(
                "words"
            ),
            median(when(col("word") != NUMBER_PLACEHOLDER, col("frequency"))).alias(
                "usual"
            ),
        )
    )
    rare_below = rare_share * col("usual")
    kept = transform(
        "words",
        lambda at: when(at["frequency"] < rare_below, WORD_PLACEHOLDER).otherwise(
            at["word"]
        ),
    )
    templates = (
        shapes.join(rated, "shape_id")
        .groupBy(array_join(kept, " ").alias("template"))
        .agg(
            F.sum("n_lines").alias("n_lines"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.min("example").alias("example"),
        )
    )
    share = col("n_lines") / shapes.agg(F.sum("n_lines")).scalar()
    return templates.select(
        "template",
        "n_lines",
        share.alias("share"),
        "first_seen",
        "last_seen",
        "example",
    )

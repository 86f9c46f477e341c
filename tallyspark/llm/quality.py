"""Quality rules: a table of thresholds compiled into Spark column expressions.

Every rule bounds one metric of a text.  The metrics and the verdict are plain
column expressions, so filtering a corpus is one narrow scan: no shuffle, no
user function.

A null text counts as an empty one.  Words are runs of characters other than
blank, tab, line feed, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_WHITE = " \t\n\x0b\x0c\r"
_SYMBOLS = "#*$%&|<>"

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in a is that it for on was be with as by this are at from or an have not you "
    "der die und das den von zu mit ist des im für auf ein eine dem nicht auch es sich "
    "le la les de un une et est que en du dans pour qui au sur par pas plus avec ce "
    "el los las y por con para una su al lo como más del se no"
).split()


@dataclass(frozen=True)
class Rule:
    """``metric`` (a column of ``measure``) must lie between ``low`` and ``high``."""

    name: str
    metric: str
    low: float | None = None
    high: float | None = None

    def failed(self) -> Column:
        value = F.col(self.metric)
        low = value < F.lit(self.low) if self.low is not None else F.lit(False)
        high = value > F.lit(self.high) if self.high is not None else F.lit(False)
        return low | high


RULES = (
    Rule("too few words", "n_words", low=50),
    Rule("repeated word windows", "repeat_ratio", high=0.5),
    Rule("word length", "mean_word_chars", low=1.5, high=25),
    Rule("symbols", "symbols_per_word", high=0.3),
    Rule("repeated lines", "dup_line_ratio", high=0.5),
    Rule("stop words", "n_stop_words", low=2),
)


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` with the metrics the rules may bound, as columns.

    ``n_repeat_words`` counts the words inside three-word windows that occur at
    least twice in the text, ``n_stop_words`` the different stop words in it.  Existing columns of the same names are replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    df = docs.withColumns(
        {
            "_words": F.array_remove(F.split(text, f"[{_WHITE}]+"), ""),
            "_lines": F.filter(F.split(text, "\n"), lambda x: x.rlike(f"[^{_WHITE}]")),
        }
    )
    window = F.transform(
        F.sequence(F.lit(0), F.size("_words") - 3),
        lambda i: F.xxhash64(
            F.get(F.col("_words"), i), F.get(F.col("_words"), i + 1), F.get(F.col("_words"), i + 2)
        ),
    )
    no_windows = F.array().cast("array<bigint>")
    df = df.withColumn("_windows", F.when(F.size("_words") >= 3, window).otherwise(no_windows))
    # Only texts with a repeated window sort their windows to find the places.
    placed = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    df = df.withColumn(
        "_placed", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), placed)
    )
    sorted_windows = F.col("_placed")
    repeated = F.filter(
        F.transform(
            sorted_windows,
            lambda x, j: F.when(
                (F.get(sorted_windows, j - 1)["h"] == x["h"]) | (F.get(sorted_windows, j + 1)["h"] == x["h"]),
                x["i"],
            ),
        ),
        lambda i: i.isNotNull(),
    )
    covered = F.array_distinct(F.flatten(F.transform(repeated, lambda i: F.array(i, i + 1, i + 2))))
    n_words = F.size("_words").cast("long")
    df = df.withColumns(
        {
            "n_words": n_words,
            "word_chars": F.length(F.regexp_replace(text, f"[{_WHITE}]+", "")).cast("long"),
            "n_symbols": F.length(F.regexp_replace(text, f"[^{_SYMBOLS}]+", "")).cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_repeat_words": F.coalesce(F.size(covered), F.lit(0)).cast("long"),
            "_n_lines": F.size("_lines"),
            "n_stop_words": F.size(F.array_intersect("_words", F.lit(STOP_WORDS))).cast("long"),
        }
    )
    words = F.greatest(F.col("n_words"), F.lit(1))
    return df.withColumns(
        {
            "repeat_ratio": F.col("n_repeat_words") / words,
            "mean_word_chars": F.col("word_chars") / words,
            "symbols_per_word": F.col("n_symbols") / words,
            "dup_line_ratio": F.col("n_dup_lines") / F.greatest(F.col("_n_lines"), F.lit(1)),
        }
    ).drop("_words", "_lines", "_windows", "_placed", "_n_lines")


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``measure`` plus ``failed_rules`` (names of the broken rules) and ``kept``."""
    measured = measure(docs)
    failed = F.array_compact(F.array(*[F.when(r.failed(), F.lit(r.name)) for r in rules]))
    # A generated column keeps later filters on the verdict from being pushed
    # into the metrics, which would evaluate them many times over.
    verdict = F.explode(F.array(failed)).alias("failed_rules")
    return measured.drop("failed_rules").select("*", verdict).withColumn("kept", F.size("failed_rules") == 0)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Metrics and verdict of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    base = [r.failed() for r in RULES if r.metric in ("n_words", "repeat_ratio")]
    return judge(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (base[0] | base[1]).alias("base_failed"), "kept", "failed_rules",
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that break no rule, with their own columns only."""
    held = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    judged = judge(docs.select(F.col("text"), held.alias("_row"))).where("kept")
    return judged.select("_row.*")

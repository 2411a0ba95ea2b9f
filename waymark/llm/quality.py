"""Quality rules whose thresholds adapt to each language and source.

What is odd in one place is usual in another: German words are long, and source code is full of
symbols. So each signal is sketched per language and source over all documents, and a document fails
only if it lies far outside the bulk of its own group. A group without outliers loses nothing.

All of it is built-in expressions. The texts are read once and never shuffled.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    regexp_count,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    try_divide,
    when,
    xxhash64,
)

from waymark.llm import sketches
from waymark.llm.expressions import (
    WORD_PATTERN,
    find_all,
    let,
    or_empty,
    sliding_reduce,
)
from waymark.operators.joins import join_lookups
from waymark.sources.scratch import materialize

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 8

# No group can make up for fewer words, or for a higher percentage of repeated ones.
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class Signal(NamedTuple):
    """A ratio of two counts.

    ``min_spread`` stands in for the spread of a group whose documents nearly all agree, where the
    least deviation would otherwise be an outlier. Low values fail only if ``two_sided``.
    """

    count: str
    per: str
    min_spread: float
    two_sided: bool = False

    def value(self) -> Column:
        """The ratio; null for a text without words."""
        return try_divide(self.count, self.per)


SIGNALS = {
    "word_length": Signal("word_chars", "n_words", 0.5, two_sided=True),
    "symbols": Signal("n_symbols", "n_words", 0.02),
    "shouting": Signal("n_upper_words", "n_words", 0.05),
    "duplicate_lines": Signal("n_dup_lines", "n_lines", 0.1),
    "repeated_words": Signal("n_repeat_words", "n_words", 0.06),
}


class IqrFences(NamedTuple):
    """How thresholds follow from a sketch.

    They lie ``reach`` interquartile ranges beyond the quartiles. A source with fewer than
    ``min_documents`` in a language takes the thresholds of that whole language.
    """

    reach: float = 4.0
    min_documents: int = 50


def _count_repeated_words(words: Column) -> Column:
    """The number of words in windows that occur twice or more. Sorting brings those together."""

    def spelled(_: Column, at: Column) -> Column:
        window = concat_ws(" ", F.slice(words, at + 1, REPEAT_WINDOW))
        return struct(window.alias("words"), at.alias("start"))

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(window: Column, at: Column) -> Column:
            return window["words"].isin(
                *(get(ordered, at + step)["words"] for step in (-1, 1))
            )

        return sort_array(F.filter(ordered, has_twin)["start"])

    def covered(starts: Column) -> Column:
        new_words = transform(
            starts,
            lambda start, at: least(start - get(starts, at - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(new_words, lit(0), lambda total, count: total + count)

    def count(hashes: Column) -> Column:
        """Most texts repeat nothing. Hashes show that, and only the others are spelled out."""
        ordered = sort_array(transform(hashes, spelled))
        exact = let(let(ordered, repeated_starts), covered)
        return when(_count_duplicates(hashes) > 0, exact).otherwise(0)

    def mix(left: Column, right: Column, distance: int) -> Column:
        return shiftleft(left, distance).bitwiseXOR(right)

    return let(
        sliding_reduce(transform(words, lambda w: xxhash64(w)), REPEAT_WINDOW, mix),
        count,
    )


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def compute_quality_metrics(documents: DataFrame) -> DataFrame:
    """Per row: ``doc_id``, ``lang``, ``source``, the counts of its text and ``base_failed``.

    ``word_chars`` counts the code points in words, ``n_lines`` the lines that have a word,
    ``n_dup_lines`` those of them that equal an earlier one, ``n_upper_words`` the words that start
    with two capitals, and ``n_repeat_words`` the words in repeated windows, first ones included.
    """
    text = or_empty("text")

    def counts(words: Column, lines: Column) -> Column:
        named = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": _count_duplicates(lines),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_upper_words": regexp_count(text, lit(r"\p{Lu}\p{Lu}(?<!\S..)")),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in named.items())
        )

    worded_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    measured = let(
        find_all(text, WORD_PATTERN),
        lambda words: let(worded_lines, lambda lines: counts(words, lines)),
    )
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    return documents.select(
        "doc_id", "lang", "source", inline(array(measured))
    ).withColumn("base_failed", (n_words < MIN_WORDS) | is_repetitive)


def sketch_signals(measures: DataFrame) -> DataFrame:
    """A sketch per ``lang``, ``source`` and ``signal``. Those of several batches can be united."""
    values = [signal.value().alias(name) for name, signal in SIGNALS.items()]
    long_form = measures.select("lang", "source", *values).unpivot(
        ["lang", "source"], list(SIGNALS), "signal", "value"
    )
    return sketches.build_sketches(long_form, ["lang", "source", "signal"], "value")


def _null_safe_join_key(*columns: str) -> Column:
    """One join key for several columns, under which null equals null."""
    return to_json(struct(*columns))


def fit_thresholds(
    signal_sketches: DataFrame, fences: IqrFences = IqrFences()
) -> DataFrame:
    """Per ``lang`` and ``source``, ``thresholds``: the ``low`` and ``high`` of every signal."""

    def thresholds(*group: str) -> DataFrame:
        keys = [*group, "signal"]
        quartiles = sketches.estimate_quantiles(
            sketches.merge(signal_sketches, keys), keys, {"first": 0.25, "third": 0.75}
        )

        def bounds(name: str, signal: Signal) -> Column:
            first, third = col("first"), col("third")
            margin = fences.reach * greatest(third - first, lit(signal.min_spread))
            low = first - margin if signal.two_sided else lit(0.0)
            both = struct(low.alias("low"), (third + margin).alias("high"))
            return F.max(when(col("signal") == name, both)).alias(name)

        return quartiles.groupBy(*group).agg(
            F.max("count").alias("documents"),
            struct(*(bounds(*named) for named in SIGNALS.items())).alias("thresholds"),
        )

    languages = thresholds("lang").select(
        _null_safe_join_key("lang").alias("language"), col("thresholds").alias("shared")
    )
    groups = thresholds("lang", "source").withColumn(
        "language", _null_safe_join_key("lang")
    )
    own = when(col("documents") >= fences.min_documents, col("thresholds"))
    return join_lookups(groups, language=languages).select(
        "lang", "source", coalesce(own, "shared").alias("thresholds")
    )


def apply_thresholds(measures: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add ``outliers``, the comma-separated signals beyond their thresholds, and ``kept``.

    A value on a threshold passes, and so does every value of a group that has no thresholds.
    """
    group = _null_safe_join_key("lang", "source")
    stored = materialize(thresholds.select(group.alias("group"), "thresholds"))

    def name_if_beyond(name: str, signal: Signal) -> Column:
        bounds = col("thresholds")[name]
        return when(~signal.value().between(bounds["low"], bounds["high"]), name)

    return (
        join_lookups(measures.withColumn("group", group), group=stored)
        .withColumn(
            "outliers", concat_ws(",", *(name_if_beyond(*s) for s in SIGNALS.items()))
        )
        .withColumn("kept", ~col("base_failed") & (col("outliers") == ""))
        .drop("group", "thresholds")
    )


def evaluate_quality(
    documents: DataFrame, fences: IqrFences = IqrFences()
) -> DataFrame:
    """Per input row: the columns of ``measure``, its ``outliers`` and whether it is ``kept``.

    A null or blank text has all counts 0 and fails. A null language or source is a group of its
    own, repeated rows count again, other columns are ignored, and no rows give no rows.
    """
    measures = materialize(compute_quality_metrics(documents))
    return apply_thresholds(
        measures, fit_thresholds(materialize(sketch_signals(measures)), fences)
    )

"""Quality rules whose thresholds follow each language and source.

Fixed base rules drop texts that are too short or mostly repeat themselves.
For the rest, each measure is compared with what is usual where the text comes
from: a KLL quantile sketch for every language and source gives the middle and
the upper quartile of the measure, and a text fails when it lies far beyond
them. The sketches merge, so a source with few documents uses the sketch of
its whole language.

All of it is Spark SQL: one pass over the texts, then small tables. Sketches
are built before the shuffle, so a source with a third of all rows costs no
more than others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweights.llm.tables import parked

MIN_WORDS = 50
MAX_REPEATED = 50
#: Sources with fewer documents use the quantiles of their language.
OWN_SKETCH = 200
#: For each measure, how many times the distance from the middle to the upper quartile a text may lie above the middle, and
#: the least distance that is assumed. Measures are logarithms of rates that count half a case more than there is, so they vary
#: among clean texts too, by length, and the sketches decide; the least distance only serves sources where all texts are alike.
MEASURES = {"symbols": (6.0, 0.2), "copied_lines": (10.0, 0.2), "repeated_words": (10.0, 0.2), "word_length": (12.0, 0.01)}
UPPER = 0.75
#: Size of a sketch; its quantiles are right to about 0.3% of the rows.
SKETCH = 1000

BLANKS = " \t\n\x0b\f\r"


def let(name: str, value: str, body: str) -> str:
    """SQL that evaluates ``value`` once and uses it in ``body`` under ``name``."""
    return f"transform(array({value}), {name} -> {body})[0]"


#: Words that belong to a window of three words found twice or more in ``words``. Each window's hash
#: carries its position in the low bits, so sorting brings equal windows together.
REPEATED_WORDS = "CASE WHEN size(words) < 4 THEN 0L ELSE " + let(
    "bits", "length(bin(size(words)))", let(
        "found", """sort_array(transform(sequence(0, size(words) - 3),
            i -> shiftleft(xxhash64(words[i], words[i + 1], words[i + 2]), bits) | i))""", let(
            "places", """sort_array(transform(filter(found, (x, i) ->
                shiftrightunsigned(x, bits) = shiftrightunsigned(get(found, i - 1), bits)
                OR shiftrightunsigned(x, bits) = shiftrightunsigned(get(found, i + 1), bits)),
                x -> x & (shiftleft(1L, bits) - 1)))""",
            "aggregate(transform(places, (p, i) -> least(3L, coalesce(get(places, i + 1) - p, 3L))), 0L, (a, b) -> a + b)",
        ))) + " END"


def measured(text: str = "text") -> Column:
    """A struct of counts over a whole text; null counts as empty.

    ``n_words`` and ``word_chars`` count words (runs of anything but ASCII
    white space) and their characters, ``n_symbols`` the characters
    ``#*$%&|<>``, ``n_lines`` lines with a word, ``n_dup_lines`` those of them that
    equal an earlier line, and ``n_repeat_words`` words in repeated windows of three.
    """
    # Only words are cut from the trimmed text: a line's own blanks tell it from others.
    counts = let("words", f"filter(split(btrim(text, '{BLANKS}'), '[{BLANKS}]+'), word -> word <> '')", let(
        "lines", f"filter(split(text, '\\n'), line -> btrim(line, '{BLANKS}') <> '')",
        f"""named_struct(
            'n_words', CAST(size(words) AS BIGINT),
            'word_chars', CAST(length(array_join(words, '')) AS BIGINT),
            'n_symbols', CAST(size(split(text, '[#*$%&|<>]')) - 1 AS BIGINT),
            'n_lines', CAST(size(lines) AS BIGINT),
            'n_dup_lines', CAST(size(lines) - size(array_distinct(lines)) AS BIGINT),
            'n_repeat_words', {REPEATED_WORDS})""",
    ))
    return F.expr(let("text", f"coalesce(`{text}`, '')", counts))


def thresholds(rows: DataFrame) -> DataFrame:
    """``(lang, source, <measure>_limit ...)`` from the quantile sketches of ``rows``."""
    sketches = rows.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(m, SKETCH).alias(m) for m in MEASURES]
    )
    sketches = parked(sketches, "quantile-sketches")
    merged = sketches.groupBy("lang").agg(*[F.kll_merge_agg_double(m, SKETCH).alias(f"all_{m}") for m in MEASURES])

    def limit(measure: str) -> Column:
        sketch = F.when(F.col("n") >= OWN_SKETCH, F.col(measure)).otherwise(F.col(f"all_{measure}"))
        middle = F.kll_sketch_get_quantile_double(sketch, F.lit(0.5))
        reach, least = MEASURES[measure]
        upper = F.kll_sketch_get_quantile_double(sketch, F.lit(UPPER))
        return (middle + reach * F.greatest(upper - middle, F.lit(least))).alias(f"{measure}_limit")

    return sketches.join(merged, "lang").select("lang", "source", *[limit(m) for m in MEASURES])


def apply_rules(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_words, ..., base_failed, kept)`` for every row of ``docs``.

    ``docs`` has ``doc_id``, ``text``, ``lang`` and ``source``; a null language
    or source is a group of its own. Repeated rows are judged alike, and an
    empty table gives an empty result.
    """
    rate = lambda count, of: F.log((F.col(count) + 0.5) / (F.col(of) + 1))
    rows = docs.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source"),
        measured("text").alias("counts"),
    )
    rows = parked(rows.select("doc_id", "lang", "source", "counts.*"), "measured-documents").select(
        "*",
        rate("n_symbols", "word_chars").alias("symbols"), rate("n_dup_lines", "n_lines").alias("copied_lines"),
        rate("n_repeat_words", "n_words").alias("repeated_words"), rate("word_chars", "n_words").alias("word_length"),
        ((F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))).alias("base_failed"),
    )
    usual = all_of(*[F.col(m) <= F.col(f"{m}_limit") for m in MEASURES])
    judged = rows.join(thresholds(rows.where(~F.col("base_failed"))), ["lang", "source"], "left")
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.coalesce(usual, F.lit(True))).alias("kept"),
    )


def all_of(*conditions: Column) -> Column:
    """True when every condition holds."""
    together = conditions[0]
    for condition in conditions[1:]:
        together = together & condition
    return together

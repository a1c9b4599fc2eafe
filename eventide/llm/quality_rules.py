"""Rule-based quality filter whose thresholds adapt to each language and source.

Every document is measured once. Quantile sketches of the measures are built per language and
source and merged upwards to languages and the whole corpus; a document is rejected when a
measure lies far outside the usual spread of its own group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import SPACE, full_text, read_documents, saved

#: Measures that speak against a document when they are high, with the smallest spread assumed,
#: so that a group of nearly equal documents doesn't reject for a trifle.
MEASURES = {
    "symbol_share": 0.01,
    "mark_share": 0.02,
    "dup_line_share": 0.05,
    "repeat_share": 0.05,
    "mean_word_length": 0.5,
}

#: A measure is an outlier this many spreads above the median; a spread is the distance from
#: the median to the upper quartile.
SPREADS = 6.0

#: A group of so many documents has half a say in its limits, its language the other half; larger ones have
#: more. A language shares its say with the whole corpus in the same way.
HALF_SAY = 100


def text_measures(docs: DataFrame) -> DataFrame:
    """Counts per document, all from one pass over the text with built-in functions.

    ``n_repeat_words`` counts the words covered by a three-word window that occurs twice or more
    in the text: window hashes are sorted, and equal neighbours mark the repeated windows.
    """
    text = docs.select("doc_id", "lang", "source", full_text().alias("t"))
    lines = F.filter(F.split("t", "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    split = text.select(
        "doc_id", "lang", "source",
        F.length(F.regexp_replace("t", "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace("t", f"[\\p{{L}}\\p{{M}}\\p{{N}}{SPACE}]+", "")).cast("long").alias("n_marks"),
        lines.alias("lines"), F.array_remove(F.split("t", f"[{SPACE}]+"), "").alias("words"))
    hashed = split.select(
        "doc_id", "lang", "source", "n_symbols", "n_marks", F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.sort_array(F.expr("""transform(slice(words, 1, greatest(size(words) - 2, 0)),
            (w, i) -> struct(xxhash64(w, words[i + 1], words[i + 2]) AS hash, i AS at))""")).alias("windows"))
    repeated = F.expr("filter(windows, (w, i) -> w.hash = get(windows, i - 1).hash OR w.hash = get(windows, i + 1).hash)")
    covered = F.array_distinct(F.flatten(F.transform(
        repeated, lambda w: F.array(w["at"], w["at"] + 1, w["at"] + 2))))
    return hashed.select("doc_id", "lang", "source", "n_words", "word_chars", "n_symbols", "n_marks", "n_lines",
                         "n_dup_lines", F.size(covered).cast("long").alias("n_repeat_words"))


def _shares(measures: DataFrame) -> DataFrame:
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return measures.withColumns({
        "symbol_share": F.col("n_symbols") / chars, "mark_share": F.col("n_marks") / chars,
        "dup_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "repeat_share": F.col("n_repeat_words") / words, "mean_word_length": F.col("word_chars") / words})


def adaptive_limits(shares: DataFrame) -> DataFrame:
    """Upper limit of every measure per language and source, from merged quantile sketches.

    Limits blend smoothly from the corpus to the group as it grows, so one more document never turns them over.
    """
    keys = ["lang", "source"]
    group = shares.groupBy(*keys).agg(F.count("*").alias("n"),
                                      *[F.kll_sketch_agg_double(m).alias(m) for m in MEASURES])
    group = saved(group, "quality_sketches")
    merged = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(m).alias(m) for m in MEASURES]]

    def limits(sketches: DataFrame, prefix: str) -> list:
        out = [F.col("n").alias(f"{prefix}_n")]
        for m, least in MEASURES.items():
            middle, upper = (F.kll_sketch_get_quantile_double(m, F.lit(q)) for q in (0.5, 0.75))
            out.append((middle + SPREADS * F.greatest(upper - middle, F.lit(least))).alias(f"{prefix}_{m}"))
        return out

    by_group = group.select(*keys, *limits(group, "group"))
    by_lang = group.groupBy("lang").agg(*merged)
    by_lang = by_lang.select(F.col("lang").alias("_lang"), *limits(by_lang, "lang"))
    overall = group.agg(*merged)
    overall = overall.select(*limits(overall, "all"))
    # One row.
    joined = by_group.join(by_lang, F.col("lang").eqNullSafe(F.col("_lang"))).join(F.broadcast(overall))

    def blended(own: str, wider: Column, measure: str) -> Column:
        say = F.pow(f"{own}_n", F.lit(2)) / (F.pow(f"{own}_n", F.lit(2)) + HALF_SAY ** 2)
        return say * F.col(f"{own}_{measure}") + (1 - say) * wider

    return joined.select(*keys, *[blended("group", blended("lang", F.col(f"all_{m}"), m), m).alias(f"max_{m}") for m in MEASURES])


def quality_rules(docs: DataFrame, min_words: int = 50, max_repeat_percent: int = 50) -> DataFrame:
    """Measure every document and decide whether it is kept.

    Returns one row per input row: ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (too short or mostly repetition), ``kept``
    and the shares compared with the group's limits. A null text counts as empty and fails; null
    languages and sources form groups of their own; repeated rows are measured each; an empty
    table gives no rows; other columns of ``docs`` are ignored.
    """
    measured = saved(text_measures(docs), "quality_measures")
    shares = _shares(measured)
    limits = saved(adaptive_limits(shares), "quality_limits")
    limits = limits.withColumnsRenamed({"lang": "_lang", "source": "_source"})
    failed = ((F.col("n_words") < min_words)
              | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))
    usual = ~F.greatest(*[(F.col(m) > F.col(f"max_{m}")) for m in MEASURES])
    return (shares.join(limits, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    failed.alias("base_failed"), (~failed & usual).alias("kept"), *MEASURES))


def quality_rules_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality measures and verdicts for every document."""
    return quality_rules(read_documents(spark, base_dir))

"""Quality rules whose cutoffs reject no more than a promised share of good texts.

The rules reject texts with too many symbols, too long or too short words, or too many repeated
lines or phrases. How strict they may be is settled with labelled texts, for each stratum apart. One
half of these proposes sets of cutoffs of growing strictness; the other half, the holdout, tests how
many good texts each set rejects. A set is safe when an exact binomial test, corrected for the number
of tests, rules out that it rejects more good texts than promised.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtier.llm.storage import documents, stored

_SPACES = r"[\x20\x09-\x0D]+"

#: What each rule looks at, so that higher is worse.
MEASURES = {
    "symbols": "n_symbols / n_words",
    "long_words": "word_chars / n_words",
    "short_words": "-word_chars / n_words",
    "repeated_lines": "n_dup_lines / n_words",
    "repeated_phrases": "n_repeat_words / n_words",
}
#: Shares of good texts that the sets of cutoffs give up for each rule, from lenient to strict.
STRICTNESS = [0.0, 0.002, 0.005, 0.01, 0.02]


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """How many words lie in a window of three that the text has twice or more."""

    def in_repeated(windows: Column) -> Column:
        same = lambda x, i: F.get(windows, i)["hash"].eqNullSafe(x["hash"])
        starts = F.transform(F.filter(windows, lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["at"])
        return _bound(starts, lambda s: F.size(F.array_distinct(F.concat(s, F.transform(s, lambda x: x + 1), F.transform(s, lambda x: x + 2)))))

    def count(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(_bound(ordered, in_repeated))

    windows = F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))), lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
    return _bound(windows, count)


def measured(docs: DataFrame) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and base_failed."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.translate(line, " \t\x0b\x0c\r", "") != "")
    counts = _bound(F.array_remove(F.split(text, _SPACES, -1), ""), lambda w: F.struct(F.size(w).alias("n_words"), _repeated_words(w).alias("n_repeat_words")))
    found = docs.withColumns({
        "_counts": counts,
        "word_chars": F.length(F.regexp_replace(text, _SPACES, "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"),
        "n_dup_lines": _bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
    })
    found = found.withColumns({n: F.col(f"_counts.{n}").cast("long") for n in ("n_words", "n_repeat_words")}).drop("_counts")
    return found.withColumn("base_failed", F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words"))


def at_most(successes: Column, trials: Column, share: float) -> Column:
    """Exact probability of so few successes or fewer, when each trial has one with ``share``.

    Each term follows from the one before it, in logarithms, so that long sums do not underflow.
    """
    step = lambda s, i: F.struct(
        (s["log"] + F.log((trials - i + 1) / i * (share / (1 - share)))).alias("log"),
        (s["sum"] + F.exp(s["log"] + F.log((trials - i + 1) / i * (share / (1 - share))))).alias("sum"),
    )
    none = trials * F.log(F.lit(1 - share))
    start = F.struct(none.alias("log"), F.exp(none).alias("sum"))
    terms = F.when(successes > 0, F.sequence(F.lit(1).cast("long"), successes)).otherwise(F.array().cast("array<long>"))
    return F.aggregate(terms, start, step, lambda s: s["sum"])


def cutoffs(labelled: DataFrame, risk: float = 0.05, error: float = 0.05) -> DataFrame:
    """The cutoffs of each stratum: columns stratum and one for each rule, null where it is not used.

    ``labelled`` has doc_id, stratum, good and the measures. In each stratum, at most a share ``risk`` of
    good texts is rejected; that this holds in all of them is wrong with probability ``error`` at most.
    A stratum without a safe set that rejects more bad than good texts has no row.
    """
    values = labelled.withColumns({rule: F.expr(m) for rule, m in MEASURES.items()}).withColumn("holdout", F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 1)
    values = stored(values.select("stratum", "good", "holdout", *MEASURES), "labelled-measures")
    ranks = F.array(*[F.lit(1 - s) for s in STRICTNESS])
    proposed = values.where("good and not holdout").groupBy("stratum").agg(*[F.percentile_approx(rule, ranks, 10_000).alias(rule) for rule in MEASURES])
    proposed = proposed.select("stratum", F.posexplode(F.arrays_zip(*MEASURES)).alias("level", "cut")).select(F.col("stratum").alias("s"), "level", "cut.*")
    names = {rule: f"_{rule}" for rule in MEASURES}
    tried = values.join(proposed.withColumnsRenamed(names), F.col("stratum").eqNullSafe(F.col("s")))
    net = F.when(F.col("good"), -1).otherwise(1)
    # A rule is worth its cutoff when that rejects more bad than good texts of the first half.
    worth = tried.where("not holdout").groupBy("s", "level").agg(*[F.sum(F.when(F.col(rule) > F.col(cut), net)).alias(rule) for rule, cut in names.items()])
    chosen = proposed.withColumnsRenamed(names).join(worth.withColumnsRenamed({"s": "t", "level": "l"}), F.col("s").eqNullSafe(F.col("t")) & (F.col("level") == F.col("l")))
    chosen = stored(chosen.select("s", "level", *[F.when(F.col(rule) > 0, F.col(cut)).alias(cut) for rule, cut in names.items()]), "cutoffs")

    rejected = reduce(Column.__or__, [F.coalesce(F.col(rule) > F.col(cut), F.lit(False)) for rule, cut in names.items()])
    tested = values.where("holdout").join(chosen, F.col("stratum").eqNullSafe(F.col("s"))).groupBy("s", "level")
    tested = tested.agg(F.count_if("good").alias("n"), F.count_if(F.col("good") & rejected).alias("lost"), F.sum(F.when(rejected, net).otherwise(0)).alias("gain"))
    tested = stored(tested, "tested-cutoffs")
    safe = tested.where((F.col("n") > 0) & (F.col("lost") < risk * F.col("n"))).where(at_most(F.col("lost"), F.col("n"), risk) <= error / max(tested.count(), 1))
    best = safe.where("gain > 0").groupBy("s").agg(F.max(F.struct("gain", -F.col("level"))).alias("best")).select(F.col("s").alias("t"), (-F.col("best.col2")).alias("l"))
    return chosen.join(best, F.col("s").eqNullSafe(F.col("t")) & (F.col("level") == F.col("l"))).select(F.col("s").alias("stratum"), *[F.col(c).alias(r) for r, c in names.items()])


def apply_rules(docs: DataFrame, labels: DataFrame, stratum: str = "lang", risk: float = 0.05) -> DataFrame:
    """Measure all texts and decide which to keep.

    ``docs`` needs doc_id, text and the column ``stratum``; other columns are ignored. ``labels`` has
    doc_id, quality (1 good) and toxic (1 toxic); good texts are of good quality and not toxic, bad
    ones of low quality, and all others, with null labels too, teach nothing. Returns one row per
    input row: doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed and kept.
    Texts below 50 words or with more than half of their words in repeated phrases fail in any case, null and
    empty ones among them. Strata without enough labels have no further rules; null is a stratum.
    """
    found = stored(measured(docs.select("doc_id", "text", F.col(stratum).alias("stratum"))).drop("text"), "text-measures")
    good = F.when((F.col("quality") == 1) & (F.col("toxic") == 0), F.lit(True)).when(F.col("quality") == 0, F.lit(False))
    taught = labels.select("doc_id", good.alias("good")).where("good is not null").dropDuplicates(["doc_id"])
    cuts = cutoffs(found.where("not base_failed").join(taught, "doc_id"), risk).withColumnsRenamed({r: f"_{r}" for r in MEASURES} | {"stratum": "s"})
    joined = found.join(cuts, F.col("stratum").eqNullSafe(F.col("s")), "left")
    rejected = reduce(Column.__or__, [F.coalesce(F.expr(m) > F.col(f"_{rule}"), F.lit(False)) for rule, m in MEASURES.items()])
    kept = F.when(F.col("base_failed"), F.lit(False)).otherwise(~rejected)
    return joined.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", kept.alias("kept"))


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, with cutoffs taught by the labels table for each language."""
    return apply_rules(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet"))

"""Text quality by hierarchical empirical Bayes.

Three kinds of evidence meet in one posterior: what a classifier sees in a document, how many
of its site's documents look bad, and how many do below its path on that site. A site or path
with few documents says little, so its share is shrunk towards that of the level above; how
strongly follows from how much the shares of that level really differ.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtier.llm.storage import documents, stored

#: At most so many labelled texts are read to fit the classifier, chosen by a hash of their ids.
TRAINING_TEXTS = 20_000
_WORDS = 400
_BINS = 12

_LETTERS = bytes(c if chr(c).isalpha() or c >= 128 else 32 for c in range(256))
_SYMBOLS = bytes(c for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in ".,;:'\"-()?")
_UPPER, _DIGITS, _SPACES = bytes(range(65, 91)), bytes(range(48, 58)), b" \t\n\v\f\r"


class Classifier(NamedTuple):
    """Words that mark bad texts, bin edges of each measure, and a weight for each bin."""

    words: frozenset[bytes]
    edges: list[np.ndarray]
    weights: np.ndarray


def word_set(text: bytes) -> set[bytes]:
    return set(text.lower().translate(_LETTERS).split())


def measures(text: str | None, marked: frozenset[bytes]) -> list[float]:
    """What the classifier looks at; all 0 for an empty text but for its size."""
    data = (text or "").encode()
    words = data.split()
    n, size = max(len(words), 1), max(len(data), 1)
    found = word_set(data)
    lines = data.split(b"\n")
    return [
        len(found & marked),
        (len(data) - len(data.translate(None, _SYMBOLS))) / n,
        (len(data) - len(data.translate(None, _UPPER))) / size,
        (len(data) - len(data.translate(None, _DIGITS))) / size,
        len(set(words)) / n**0.85,
        sum(a == b for a, b in zip(words, words[1:])) / n,
        len(set(lines)) / len(lines),
        (size - len(data.translate(None, _SPACES))) / n,
        np.log1p(len(words)),
        len(data) / n,
    ]


def _binned(values: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    """One 0/1 column for each bin of each measure, and a constant."""
    columns = [np.ones((len(values), 1))]
    for measure, cuts in enumerate(edges):
        columns.append(np.eye(len(cuts) + 1)[np.searchsorted(cuts, values[:, measure], side="right")])
    return np.hstack(columns)


def fit(values: np.ndarray, bad: np.ndarray, words: frozenset[bytes], rounds: int = 30) -> Classifier:
    """Logistic regression on binned measures, by Newton's method with a small ridge."""
    edges = [np.array([0.5, 1.5, 2.5])] + [np.unique(np.quantile(column, np.linspace(0, 1, _BINS + 1)[1:-1])) for column in values.T[1:]]
    x = _binned(values, edges)
    weights = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (bad - p) - 0.5 * weights
        bend = (x * (p * (1 - p))[:, None]).T @ x + 0.5 * np.eye(len(weights))
        weights = weights + np.linalg.solve(bend, slope)
    return Classifier(words, edges, weights)


def log_odds(values: np.ndarray, model: Classifier) -> np.ndarray:
    return np.clip(_binned(values, model.edges) @ model.weights, -30, 30)


def marking_words(texts: DataFrame) -> frozenset[bytes]:
    """Words found in many bad texts and hardly in good ones.

    ``texts`` (text, bad) is a bounded sample. A word has to come from several different texts,
    so that the copies of one text do not make its words suspicious.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(word, bad, digest) for text, bad, digest in zip(batch.text, batch.bad, batch.digest, strict=True) for word in word_set((text or "").encode())]
            yield pd.DataFrame(rows, columns=["word", "bad", "digest"])

    seen = texts.select("text", "bad", F.xxhash64("text").alias("digest")).mapInPandas(run, "word binary, bad int, digest long").groupBy("word")
    counts = seen.agg(F.sum("bad").alias("bad"), F.count("*").alias("n"), F.count_distinct(F.when(F.col("bad") == 1, F.col("digest"))).alias("texts"))
    telling = counts.where("bad >= 5 and texts >= 3 and bad >= 0.9 * n").orderBy(F.desc("bad"), "word").limit(_WORDS)
    return frozenset(bytes(r["word"]) for r in telling.select("word").collect())


def train(docs: DataFrame, labels: DataFrame, most: int = TRAINING_TEXTS) -> Classifier:
    """Fit the document classifier on at most ``most`` labelled texts.

    ``labels`` has doc_id, quality (1 good) and toxic (1 toxic); a text is bad when it is of low
    quality or toxic. Rows with a null label are left out. Without any usable labels, the
    classifier calls nothing bad.
    """
    bad = ((F.col("quality") == 0) | (F.col("toxic") == 1)).cast("int")
    toxic = F.col("toxic").cast("int")
    chosen = labels.where("doc_id is not null and quality is not null and toxic is not null").select("doc_id", bad.alias("bad"), toxic.alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    texts = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").drop("doc_id"), "labelled-texts")
    words = marking_words(texts.select("text", F.col("toxic").alias("bad")))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"bad": batch.bad, "values": [measures(t, words) for t in batch.text]})

    sample = texts.select("text", "bad").mapInPandas(run, "bad int, values array<double>").toPandas()
    if not len(sample):
        return Classifier(frozenset(), [], np.array([-30.0]))
    sample = sample.iloc[np.lexsort(np.stack([*sample["values"]]).T)]
    return fit(np.stack([*sample["values"]]), sample.bad.to_numpy(float), words)


def _shrunk(scored: DataFrame, levels: list[str]) -> DataFrame:
    """Add ``prior``: the share of bad documents at the deepest level, shrunk level by level.

    A group of n documents with a share s below a parent of share q gets (n s + m q) / (n + m).
    The weight m of the parent is how many documents would vary as much by chance as the groups
    really do: q (1 - q) / variance between groups, at least 1.
    """
    keys: list[str] = []
    groups = scored.groupBy(*levels).agg(F.count("*").alias("n"), F.sum("p").alias("s"))
    total = groups.agg(F.sum("n").alias("n"), F.sum("s").alias("s")).first()
    share = min(max((total["s"] or 0) / max(total["n"] or 0, 1), 1e-6), 1 - 1e-6)
    known = groups.withColumn("prior", F.lit(share))
    for level in levels:
        keys.append(level)
        at = groups.groupBy(*keys).agg(F.sum("n").alias("n_at"), F.sum("s").alias("s_at"))
        spread = at.agg((F.sum(F.pow(F.col("s_at") / F.col("n_at") - share, 2) * F.col("n_at")) / F.sum("n_at")).alias("v"), F.count("*").alias("g")).first()
        chance = share * (1 - share) * (spread["g"] or 0) / max(total["n"] or 0, 1)
        weight = max(1.0, share * (1 - share) / max((spread["v"] or 0) - chance, 1e-9))
        named = at.select(*[F.col(k).alias(f"_{k}") for k in keys], "n_at", "s_at")
        same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
        known = known.join(named, same).drop(*[f"_{k}" for k in keys])
        known = known.withColumn("prior", (F.col("s_at") + F.col("prior") * weight) / (F.col("n_at") + weight)).withColumn(f"{level}_bad", F.col("prior")).drop("n_at", "s_at")
    return known.drop("n", "s").withColumn("overall", F.lit(share))


def classify(docs: DataFrame, model: Classifier, levels: tuple[str, str] = ("source", "lang"), threshold: float = 0.5) -> DataFrame:
    """Score every document.

    ``docs`` needs doc_id (long), text and the columns in ``levels``, from site to path; other
    columns are ignored. Returns one row per input row: doc_id, the levels, text_bad (the
    classifier's probability alone), the shrunk share of each level, bad (posterior probability)
    and keep (bad below ``threshold``). A null text counts as empty; a null site or path is one of
    its own. Repeated rows are scored alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        known = shared.value
        return pd.Series(log_odds(np.array([measures(t, known.words) for t in texts]).reshape(len(texts), -1), known))

    scored = docs.select("doc_id", *levels, score("text").alias("evidence"))
    scored = stored(scored.withColumn("p", 1 / (1 + F.exp(-F.col("evidence")))), "text-scores")
    groups = _shrunk(scored, list(levels)).select(*[F.col(k).alias(f"_{k}") for k in levels], "prior", "overall", *[f"{k}_bad" for k in levels])
    joined = scored.join(groups, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in levels])
    # The classifier already holds the overall share; the site moves it by its own odds.
    moved = F.col("evidence") + F.log(F.col("prior") / (1 - F.col("prior"))) - F.log(F.col("overall") / (1 - F.col("overall")))
    joined = joined.withColumn("bad", 1 / (1 + F.exp(-moved)))
    return joined.select("doc_id", *levels, F.col("p").alias("text_bad"), *[f"{k}_bad" for k in levels], "bad", (F.col("bad") < threshold).alias("keep"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents scored, with the labels table as teacher."""
    docs = documents(spark, data_dir)
    return classify(docs, train(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))

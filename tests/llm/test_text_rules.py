"""Text measures against plain Python, the exact binomial test, and how cutoffs behave."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from roadtier.llm import text_rules

DOCS = "doc_id long, text string, lang string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measures(text):
    words = WORD.findall(text or "")
    windows = list(zip(words, words[1:], words[2:]))
    often, repeated = Counter(windows), set()
    for i, window in enumerate(windows):
        if often[window] > 1:
            repeated |= {i, i + 1, i + 2}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated), failed


def test_measures_equal_plain_python(spark):
    """Made-up texts, short and long, with many repeats and odd white space."""
    rng = random.Random(7)
    parts = ["a", "b", "c", "# x", "é🎉", "a b c", "\n", "\n", "\t", "\x0b", "\x85", " ", "<|"]
    texts = [None, "", " \n ", "a b", "a a a a", "x\nx\n \n \nx", *(" ".join(rng.choices(parts, k=rng.randint(1, 150))) for _ in range(300))]
    got = text_rules.measured(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id")
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    assert [tuple(r) for r in got.select(*names).collect()] == [measures(t) for t in texts]


def test_binomial_probability_is_exact(spark):
    cases = [(k, n) for n in (1, 7, 300) for k in (0, 1, 5, 12) if k <= n] + [(900, 40_000)]
    rows = spark.createDataFrame(cases, "k long, n long").select("k", "n", text_rules.at_most(F.col("k"), F.col("n"), 0.03).alias("p")).collect()
    for k, n, p in rows:
        logs = (math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(0.03) + (n - i) * math.log(0.97) for i in range(k + 1))
        assert math.isclose(p, math.fsum(map(math.exp, logs)), rel_tol=1e-8)


def _corpus(n, good_symbols=0.0):
    """Made-up prose; every fourth text is full of symbols and labelled as bad."""
    rng = random.Random(8)
    docs, labels = [], []
    for i in range(n):
        bad = i % 4 == 0
        words = ["".join(rng.choices("abcdefgh", k=rng.randint(3, 7))) for _ in range(60)]
        if bad or rng.random() < good_symbols:
            words = [w + "##" for w in words]
        docs.append((i, " ".join(words), "en" if i % 3 else "de"))
        labels.append((i, 0 if bad else 1, 0))
    return docs, labels


def test_bad_texts_go_and_good_ones_stay(spark):
    docs, labels = _corpus(2400)
    labels = [x for x in labels if x[0] < 2000] + [(5000, None, 1), (1, None, None)]
    found = text_rules.apply_rules(spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    assert len(found) == len(docs)
    assert not any(r.kept for r in found if r.doc_id % 4 == 0)
    assert sum(not r.kept for r in found if r.doc_id % 4) < 0.02 * len(docs)


def test_no_cutoff_that_would_cost_too_many_good_texts(spark):
    """A fifth of the good texts look like the bad ones, more than the rules may reject."""
    docs, labels = _corpus(2400, good_symbols=0.2)
    found = text_rules.apply_rules(spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    assert sum(not r.kept for r in found if r.doc_id % 4) < 0.05 * len(docs)


def test_without_labels_or_documents_only_fixed_rules_apply(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    docs = [(1, "# " * 60, None), (1, " ".join(map(str, range(60))), None), (None, None, "en")]
    found = text_rules.apply_rules(spark.createDataFrame(docs, DOCS), labels).collect()
    assert sorted((r.n_words, r.base_failed, r.kept) for r in found) == [(0, True, False), (60, False, True), (60, True, False)]
    assert text_rules.apply_rules(spark.createDataFrame([], DOCS), labels).collect() == []

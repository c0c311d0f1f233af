"""A training corpus from raw documents: clean, deduplicate, mix and pack.

Each stage is a function of (spark, docs, data_dir) over all that the stage before it kept. All
but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtier.llm import exact_dedup, mixing, ngram_join, packing, quality
from roadtier.llm.storage import documents, stored


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop low-quality and toxic documents."""
    model = quality.train(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    bad = quality.classify(docs, model).where("not keep").select("doc_id").distinct()
    return _without(docs, bad)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    found = exact_dedup.duplicates_by_age(docs)
    # A row repeated with its id is a copy that the id cannot tell apart.
    repeated = found.where("kept and group_size > 1").groupBy("doc_id").count().where("count > 1").select("doc_id")
    left = _without(docs, found.where("not kept").select("doc_id"))
    again = left.join(repeated.hint("merge"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return _without(left, repeated).unionByName(again)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of similar texts."""
    found = ngram_join.jaccard_components(docs)
    return _without(docs, found.where("doc_id <> component_id").select("doc_id"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Bring the sources to their weights: documents leave, stay or come twice.

    Documents are whole here: one that the mix takes in part counts when it takes half or more.
    """
    taken = mixing.mix(docs, [3, 1, 2])
    copies = F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(1).cast("int")
    plan = taken.select("doc_id", copies.alias("copies")).where("copies <> 1").distinct()
    joined = docs.join(plan.hint("merge"), "doc_id", "left").withColumn("copies", F.coalesce("copies", F.lit(1)))
    return joined.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and place them in 1024-token sequences."""
    return packing.packed_sequences(docs)


STAGES = [
    ("quality", keep_good),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows whose id is not in ``ids``. That list grows with the corpus, so it is never broadcast."""
    return docs.join(ids.hint("merge"), "doc_id", "left_anti").select(*docs.columns)


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in turn over the documents table, each result written before the next stage."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)

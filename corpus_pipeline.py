"""Corpus pipeline: turns the documents table into packed training sequences, stage by stage.

Each stage takes ``(spark, docs, data_dir)``, works on all that its predecessor kept,
and its result is stored before the next one reads it. What a stage stored on its way,
and the result that it read, are removed then. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmart.llm import exact_duplicates, near_duplicates, packing, pii, toxicity
from cabmart.llm.common import documents, key_filter, removed_steps, settled, stored
from cabmart.llm.queries import vocabulary


def _first_of_each(docs: DataFrame, grouped: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The documents without the rows that ``grouped`` doesn't keep.

    Rows are judged one by one, so each gets a key: its doc_id if no other row has
    it, else a number above those, such as for rows without doc_id. Texts are stored
    only for rows with such a number, and shuffled only for rows that may have to go.
    """
    repeated = docs.groupBy("doc_id").count().where("count > 1 and doc_id is not null")
    shared = key_filter(repeated.select(F.col("doc_id").cast("long").alias("doc_id")), "doc_id")
    own = F.col("doc_id").cast("long")
    alone = own.isNotNull() & ~shared(own)
    numbered = docs.where(~alone).withColumn("_row", F.lit(1 << 62) + F.monotonically_increasing_id())
    rows = docs.where(alone).withColumn("_row", own).union(stored(numbered, "numbered-rows"))

    def dropped() -> DataFrame:
        return grouped(rows.select(F.col("_row").alias("doc_id"), "text")).where("not kept").select(F.col("doc_id").alias("_row"))

    gone = settled(docs.sparkSession, dropped, "dropped-rows")
    maybe = key_filter(gone, "_row")(F.col("_row"))
    return rows.where(~maybe).union(rows.where(maybe).join(gone, "_row", "left_anti").select(*rows.columns)).select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that a classifier, trained on the labelled ones among them, calls toxic."""
    model = toxicity.train(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return docs.where(toxicity.scorer(spark, model)("text") < 0.5)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave one document of each group with the same normalised text."""
    return _first_of_each(docs, exact_duplicates.exact_duplicates)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave one document of each group of near copies."""
    return _first_of_each(docs, near_duplicates.near_duplicates)


def redact_pii(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in every text by its kind in brackets; ``n_chars`` follows."""
    return pii.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the remaining documents into training sequences, with each source at its share."""
    return packing.pack(docs, vocabulary("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact_pii),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table of ``data_dir``."""
    docs = documents(spark, data_dir)
    result: list[str] = []
    for name, stage in STAGES[:-1]:
        with removed_steps(spark) as steps:
            steps += result
            docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
            result = [steps.pop()]
    return STAGES[-1][1](spark, docs, data_dir)

"""One job per operator over the tables of a data folder: each takes ``(spark, data_dir)`` and returns its full result.

Vocabulary files come from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmart.llm import exact_duplicates as exact
from cabmart.llm import merge_replay, mixing, packing, pii
from cabmart.llm import language_model as lm
from cabmart.llm import near_duplicates as near
from cabmart.llm import periodic_runs as periodic
from cabmart.llm import repeated_spans as repeats
from cabmart.llm import token_counts as counts
from cabmart.llm import toxicity as toxic
from cabmart.llm import vector_links as vectors
from cabmart.llm.common import documents


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    return counts.token_counts(documents(spark, data_dir), vocabulary("byte_bpe_50k.json"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed training sequences, with a checksum of its ids."""
    pieces = packing.pack(documents(spark, data_dir), vocabulary("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    path = vocabulary("byte_bpe_multi_50k.tiktoken")
    decode = merge_replay.decoder(spark, path)
    return merge_replay.encode(documents(spark, data_dir), path).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(decode("ids"), 256).alias("decoded_sha256"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of identical normalised texts that each document belongs to, and which copy stays."""
    return exact.exact_duplicates(documents(spark, data_dir))


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, from a model fitted on the labelled ones that are not held out."""
    docs = documents(spark, data_dir)
    return toxic.toxicity(docs, toxic.train(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, a digest and the places of personal data in every document."""
    found = pii.find_pii(documents(spark, data_dir))
    counts = {f"n_{kind}": pii.count_of("base", kind) for kind in pii.KINDS}
    return found.withColumns(counts).select(
        "doc_id", *counts, F.sha2(pii.span_list(F.col("base")), 256).alias("base_sha256"), pii.span_list(F.col("spans")).alias("spans")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, and which one stays."""
    return near.near_duplicates(documents(spark, data_dir))


def vector_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many near-duplicate vectors each embedding has, and the group they form."""
    return vectors.vector_links(spark.read.parquet(f"{data_dir}/embeddings.parquet"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How usual the wording of every document is, by a model of all other documents."""
    return lm.score(documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats passages of 200 bytes, and a digest of what remains without them."""
    return repeats.repeated_spans(documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mixture takes that gives each source its weight."""
    return mixing.mix(documents(spark, data_dir)).select("doc_id", "size", "source_size", "target", "taken")


def run_digests(docs: DataFrame) -> DataFrame:
    """The periodic runs of every document: their number, the one with most periods, and digests.

    Runs are compared by ``length / period`` without rounding; the first of equals counts.
    """
    best = F.aggregate(
        F.slice("runs", 2, F.greatest(F.size("runs"), F.lit(1))),
        F.get("runs", F.lit(0)),
        lambda a, b: F.when(b["length"] * a["period"] > a["length"] * b["period"], b).otherwise(a),
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = periodic.periodic_runs(docs).withColumn("best", best)
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.floor(F.lit(1000) * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )

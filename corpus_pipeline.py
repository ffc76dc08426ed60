"""From raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame; all but the last return the
columns of ``documents``.  ``run`` writes each result to the shared checkpoint folder and
hands it to the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.language_filter import UNDETERMINED, identify, train
from tablewright.llm.packing import pack
from tablewright.llm.parity_join import near_duplicates
from tablewright.llm.repeated_passages import without_repeats
from tablewright.llm.source_mix import mix_sources
from tablewright.llm.storage import stored
from tablewright.llm.tokens import default_folder

#: Share of a text's n-grams that its language must know; text in a learned language has far more.
LEAST_KNOWN = 0.25


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with letters in one of the languages that the labelled ones teach."""
    found = identify(docs, train(docs))
    return found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("known") >= LEAST_KNOWN)).select("row.*")


def keyed(docs: DataFrame) -> DataFrame:
    """(key, row) for each row of ``docs``, stored: keys are unique and follow doc_id, NULL last.

    A doc_id may be NULL or repeated, so the stages tell rows apart by key.  The row stays one
    struct, whose columns clash with no others.
    """
    order = [F.col("row.doc_id").asc_nulls_last(), F.col("place")]
    rows = docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("place"))
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.repartitionByRange(n, *order).sortWithinPartitions(*order)
    return stored(rows.select(F.monotonically_increasing_id().alias("key"), "row"), "keyed")


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    rows = keyed(docs)
    groups = near_duplicates(rows.select(F.col("key").alias("doc_id"), "row.text"))
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("key"))
    return rows.join(first, "key", "left_semi").select("row.*")


def new_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier one has; those with nothing left go."""
    rows = keyed(docs)
    kept = (without_repeats(rows.select(F.col("key").alias("doc_id"), "row.text")).where("n_removed < n_bytes")
            .select(F.col("doc_id").alias("key"), "kept"))
    # A cut within a character leaves a broken one, which becomes U+FFFD and goes.
    text = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("�"), F.lit(""))
    changed = {"text": text, "n_chars": F.length(text).cast("long")}
    return rows.join(kept, "key").select([changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def weighted_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    rows = keyed(docs)
    copies = (mix_sources(rows.select(F.col("key").alias("doc_id"), "row.text", "row.source")).where("copies > 0")
              .select(F.col("doc_id").alias("key"), F.col("copies").cast("int")))
    return rows.join(copies, "key").select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    return pack(docs, default_folder(), 2048)


STAGES = [
    ("language identification", known_languages),
    ("near duplicates", one_of_each_group),
    ("repeated passages", new_passages),
    ("source mix", weighted_sources),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        docs = stage(spark, docs, sf_dir)
        if i < len(STAGES) - 1:
            docs = stored(docs, "stage")
    return docs

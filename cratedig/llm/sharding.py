"""Rendezvous hashing of records over weighted shards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedig.llm.ranks import number_within
from cratedig.llm.workers import table


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard, from 0, that a record belongs to by its key and the shards' weights alone.

    Each shard draws a number from a hash of the key and the shard; the largest wins. A further shard takes records only
    into itself, about in proportion to its weight, and a dropped shard's records spread over the others. Equal keys go
    to the same shard; so do all null keys.
    """
    draws = []
    for shard, weight in enumerate(weights):
        if weight <= 0:
            raise ValueError("weights must be above 0")
        unit = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(2**53))
        draws.append(F.struct((F.lit(-float(weight)) / F.log(unit)).alias("draw"), F.lit(shard).alias("shard")))
    return F.array_max(F.array(*draws))["shard"]


def shard_documents(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Where each document goes: its shard and, in ``slot``, its place there from 0 without gaps.

    ``size`` is the text's UTF-8 bytes plus 1 (null: 1), ``text_crc32`` its checksum (null: 0). ``grown_shard`` is the
    shard if one more of the last one's weight is added. Repeated rows each get a slot; other columns are left out.
    """
    key, text = F.col("doc_id"), F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        rendezvous_shard(key, weights).alias("shard"),
        rendezvous_shard(key, [*weights, weights[-1]]).alias("grown_shard"),
    )
    return number_within(rows, "shard", ["doc_id", "size", "text_crc32"], "slot").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def eight_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents over eight shards of equal weight."""
    return shard_documents(table(spark, folder, "documents"), [1.0] * 8)

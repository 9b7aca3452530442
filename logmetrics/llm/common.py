"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logmetrics.plans.workspace import fresh_dir

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Bits of the table of keys that ``keep_decided`` looks up first (16 MB), and how many of
#: them Spark's bitmaps hold.
KEY_BITS, BITMAP_BITS = 1 << 27, 1 << 15

#: A word: a run of anything but space, tab, line feed, vertical tab, form feed, return.
WORD = "[^\\x20\\x09-\\x0D]+"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result once to the shared checkpoint folder and read it
    back, so later steps neither recompute it nor depend on the executor that made it."""
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and nothing else."""
    return F.translate(text, UPPER, UPPER.lower())


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores in front as no column of ``df`` has."""
    while name in df.columns:
        name = "_" + name
    return name


def text_sha(text: str = "text") -> Column:
    """SHA-256 of a text; null counts as empty."""
    return F.sha2(F.coalesce(F.col(text), F.lit("")), 256)


def keep_decided(docs: DataFrame, sha: Column, decisions: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``decisions`` (``doc_id, sha, stays``) leave: none of the rows
    with that id and digest if ``stays`` is false, and exactly one of them if it is true. Rows
    without a decision stay. All columns stay as they are.

    Only rows that may have a decision are looked up, so texts hardly move: the decided keys
    set bits in a table of fixed size, and rows that meet no bit stay where they are."""
    map_, bits, id_, key, of, stays, own = (free_name(docs, n) for n in ("_map", "_bits", "_id", "_sha", "_of", "_stays", "_own"))
    place = lambda *key: F.pmod(F.xxhash64(*key), F.lit(KEY_BITS)) + 1
    decided = place("doc_id", "sha")
    maps = decisions.select(F.bitmap_bucket_number(decided).alias(map_), F.bitmap_bit_position(decided).alias("bit"))
    maps = saved(maps.groupBy(map_).agg(F.bitmap_construct_agg("bit").alias(bits)), "decided-bits")
    keyed = docs.withColumn(key, sha)
    at = place("doc_id", key)
    bit = F.bitmap_bit_position(at)
    byte = F.conv(F.hex(F.substring(bits, (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    is_set = F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))
    marked = keyed.join(F.broadcast(maps), F.bitmap_bucket_number(at) == F.col(map_), "left").withColumn(bits, is_set)
    decisions = decisions.select(F.col("doc_id").alias(id_), F.col("sha").alias(of), F.col("stays").alias(stays))
    looked_up = marked.where(F.col(bits)).join(decisions, F.col("doc_id").eqNullSafe(F.col(id_)) & (F.col(key) == F.col(of)), "left")
    left = looked_up.where(F.coalesce(stays, F.lit(True))).withColumn(own, F.when(F.col(stays).isNull(), F.monotonically_increasing_id()))
    return marked.where(~F.col(bits)).select(*docs.columns).unionByName(left.dropDuplicates(["doc_id", key, own]).select(*docs.columns))

"""Tokenized documents in ORC files, in the order of their ids.

A range shuffle gives each file its own span of doc_ids. ORC's integer run-length encoding
packs the token ids, and its stripe statistics, row indexes and Bloom filters on
``doc_id`` let a reader skip every stripe without a wanted document. Each row also holds
its ``offset``, the number of ids before it in its file, so positions in the whole corpus
follow from one total per file, whichever stripes a task reads.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

FILE_DDL = "doc_id long, token_ids array<int>, offset long"
END_ID = 2
#: Words whose token ids a Python worker remembers, and how many go to the library at once.
CACHED_WORDS, WORDS_AT_ONCE = 1_000_000, 1000
#: Bytes of the texts that are split into words at a time.
TEXT_BYTES = 1 << 23


@lru_cache(maxsize=1)
def word_encoder(tokenizer_file: str, changed: int) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Encode arrays of texts with a tokenizer of the ``tokenizers`` library. Gives the ids of
    all texts in a row, and where each text ends in them. A worker keeps the encoder and the words
    it knows from task to task, until the file has another time of change.

    For tokenizers that drop white space and never join what it separates, or a letter and
    punctuation: texts are cut there, and each distinct word is encoded once. Arrow splits
    the texts, numbers their words and puts the ids together."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # each core has a task of its own
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    known, known_ids = pa.array([], pa.string()), pa.array([], pa.list_(pa.int32()))

    def learn(words: list[str]) -> Iterator[pa.Array]:
        for at in range(0, len(words), WORDS_AT_ONCE):
            part = words[at : at + WORDS_AT_ONCE]
            found = tokenizer.encode(part, is_pretokenized=True, add_special_tokens=False)
            ends = np.cumsum(np.bincount(np.array(found.word_ids, np.int64), minlength=len(part)))
            yield pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()), pa.array(found.ids, pa.int32()))

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        nonlocal known, known_ids
        split = pc.ascii_split_whitespace(pc.replace_substring_regex(texts, r"([A-Za-z])([.,])(\s)", r"\1 \2\3"))
        words = split.values.dictionary_encode()
        place = pc.index_in(words.dictionary, value_set=known)
        new = words.dictionary.filter(place.is_null())
        place = place.fill_null(-1).to_numpy(zero_copy_only=False).copy()
        place[place < 0] = len(known) + np.arange(len(new))
        known, known_ids = pa.concat_arrays([known, new]), pa.concat_arrays([known_ids, *learn(new.to_pylist())])
        ids = known_ids.take(pa.array(place[words.indices.to_numpy()]))
        if len(known) > CACHED_WORDS:  # keep those of the latest texts
            known, known_ids = known.take(pa.array(place)), known_ids.take(pa.array(place))
        return ids.values.to_numpy(), ids.offsets.to_numpy()[split.offsets.to_numpy()[1:]]

    return encode


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID) -> None:
    """Encode every text of ``docs`` (null: empty), append ``end_id``, and write the ids
    under ``path`` in ascending doc_id order, null ids first. Rows that repeat an id are
    ordered by a hash of their text. An empty table gives files without rows."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, offset = word_encoder(tokenizer_file, os.stat(tokenizer_file).st_mtime_ns), 0
        for batch in batches:
            texts = batch.column("text").cast(pa.string()).fill_null("")
            block = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // TEXT_BYTES
            for start, stop in pairwise([0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(batch)]):
                ids, ends = encode(texts.slice(start, stop - start))
                starts = np.r_[0, ends + np.arange(1, len(ends) + 1)]
                lists = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(np.insert(ids, ends, end_id)))
                yield pa.record_batch([batch.column("doc_id").slice(start, stop - start), lists, pa.array(offset + starts[:-1])], names=["doc_id", "token_ids", "offset"])
                offset += int(starts[-1])

    ordered = docs.select("doc_id", "text", F.xxhash64("text").alias("tie")).repartitionByRange("doc_id", "tie")
    tokens = ordered.sortWithinPartitions("doc_id", "tie").select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(tokenize, FILE_DDL)
    tokens.write.option("orc.bloom.filter.columns", "doc_id").option("orc.row.index.stride", "1000").orc(path)


def read_tokens(spark: SparkSession, path: str, doc_ids: Sequence[int] | None = None) -> DataFrame:
    """The stored rows, or those of ``doc_ids`` only, skipping stripes without them."""
    tokens = spark.read.schema(FILE_DDL).orc(path)
    return tokens if doc_ids is None else tokens.where(F.col("doc_id").isin(list(doc_ids)))


def token_positions(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` for each stored document: the ids of all
    documents before it, its own, and their CRC-32 as little-endian 32-bit integers.

    Files follow each other by the number in their name. The window runs over one row
    for each file."""

    def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("token_ids")
            ids, ends = lists.values.to_numpy().astype("<i4", copy=False), lists.offsets.to_numpy().tolist()
            sums = [zlib.crc32(ids[a:b]) for a, b in pairwise(ends)]
            yield pa.record_batch([*batch.columns[:-1], pa.array(sums, pa.int64())], names=[*batch.schema.names[:-1], "ids_crc32"])

    tokens = read_tokens(spark, path).withColumn("file", F.col("_metadata.file_name"))
    rows = tokens.select("file", "doc_id", "offset", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids")
    summed = rows.mapInArrow(checksums, "file string, doc_id long, offset long, n_tokens long, ids_crc32 long")
    number = F.regexp_extract("file", r"part-(\d+)", 1).cast("long")
    earlier = Window.orderBy(number).rowsBetween(Window.unboundedPreceding, -1)
    files = rows.groupBy("file").agg(F.max(F.col("offset") + F.col("n_tokens")).alias("ids"))
    files = files.select("file", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("base"))
    return summed.join(F.broadcast(files), "file").select(
        "doc_id", (F.col("base") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32"
    )

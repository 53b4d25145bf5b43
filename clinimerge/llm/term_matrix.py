"""A corpus as a sparse document-term matrix in CSR shards over one global dictionary of words.

Texts are packed into blocks, whose words get local numbers first. The distinct words of all
blocks are then sorted over the cluster, numbered without gaps, and sent back to the blocks,
which turn their local numbers into global ones. No task sees the whole dictionary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinimerge.llm.common import checkpoint
from clinimerge.llm.words import slices

PARTS = ("ends", "terms", "counts")


def _squeeze(values: np.ndarray) -> bytes:
    return zstandard.compress(values.tobytes(), 1)


def matrix_arrays(ends: bytes, terms: bytes, counts: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Arrays of one shard: where each row ends, term numbers (ascending in each row), and how often each term occurs."""
    return tuple(np.frombuffer(zstandard.decompress(x), kind) for x, kind in zip((ends, terms, counts), ("int64", "int64", "int32"), strict=True))


def _count_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words of some texts, and for each text the numbers and counts of its own."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    found = lists.flatten().dictionary_encode()
    codes = found.indices.to_numpy(zero_copy_only=False).astype("int64")
    keys = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy(zero_copy_only=False)) * max(len(found.dictionary), 1) + codes
    blank = pc.index(found.dictionary, "").as_py()  # stands for white space at the ends of a text
    keys, counts = np.unique(keys if blank < 0 else keys[codes != blank], return_counts=True)
    rows, terms = np.divmod(keys, max(len(found.dictionary), 1))
    return found.dictionary, np.searchsorted(rows, np.arange(len(texts)), "right"), terms, counts


def term_matrix(docs: DataFrame, text_col: str, slice_bytes: int = 8_000_000) -> tuple[DataFrame, DataFrame]:
    """The words with their numbers (``word, term``), and the shards (``shard, rows, ends, terms, counts``).

    Words are what lies between ASCII white space, case kept. Each shard holds the texts of
    about ``slice_bytes``; ``rows`` lists their other columns in the order of the matrix rows, and
    :func:`matrix_arrays` reads the rest. NULL and empty texts give empty rows. Rows may repeat.
    A task needs about ten times ``slice_bytes`` of memory.
    """
    spark = docs.sparkSession
    others = F.struct(F.lit(0).alias("none"), *(F.col(f"`{c}`") for c in docs.columns if c != text_col))
    inputs = docs.select(others.alias("row"), F.col(text_col).alias("text"))
    kind = inputs.schema["row"].dataType.simpleString()
    shape = f"shard long, rows array<{kind}>, ends binary, terms binary, counts binary"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch, "text", slice_bytes):
                words, ends, terms, counts = _count_terms(part.column("text"))
                rows = pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), part.column("row"))
                listed = pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words)
                numbers = [pa.array([_squeeze(x)]) for x in (ends.astype("int64"), terms, counts.astype("int32"))]
                yield pa.RecordBatch.from_arrays([pa.array([number]), rows, *numbers, listed], ["shard", "rows", *PARTS, "words"])
                number += 1

    blocks = checkpoint(inputs.mapInArrow(pack, f"{shape}, words array<string>"), "term-blocks")

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Number the sorted words of one partition from 0; the first row of each word keeps it."""
        part, last, reached = TaskContext.get().partitionId(), None, -1
        for batch in batches:
            if not len(batch):
                continue
            words = batch.column("word")
            new = np.append(words[0].as_py() != last, pc.not_equal(words[1:], words[:-1]).to_numpy(zero_copy_only=False)).astype(bool)
            ranks = reached + new.cumsum()
            last, reached = words[-1].as_py(), int(ranks[-1])
            first = pc.if_else(pa.array(new), words, pa.scalar(None, pa.string()))
            yield pa.RecordBatch.from_arrays(
                [pa.array([part] * len(batch), pa.int32()), pa.array(ranks), first, batch.column("shard"), batch.column("at")], ["part", "rank", "word", "shard", "at"]
            )

    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    words = blocks.select("shard", F.posexplode("words").alias("at", "word")).where("word != ''")
    ranked = words.repartitionByRange(n, "word").sortWithinPartitions("word").mapInArrow(rank, "part int, rank long, word string, shard long, at int")
    ranked = checkpoint(ranked, "term-ranks")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranked.groupBy("part").agg(F.max("rank").alias("last")).select("part", F.coalesce(F.sum(F.col("last") + 1).over(before), F.lit(0)).alias("offset"))
    numbered = ranked.join(F.broadcast(offsets), "part").withColumn("term", F.col("offset") + F.col("rank"))

    def renumber(block: pa.Table, found: pa.Table) -> pa.Table:
        """Put global numbers in place of the block's own, and sort each row by them."""
        ends, terms, counts = matrix_arrays(*(block.column(c)[0].as_py() for c in PARTS))
        at = found.column("at").to_numpy()
        of_word = np.zeros(at.max(initial=-1) + 1, "int64")
        of_word[at] = found.column("term").to_numpy()
        terms, row = of_word[terms], np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
        order = np.lexsort((terms, row))
        numbers = [pa.array([_squeeze(x)]) for x in (ends, terms[order], counts[order])]
        return pa.table([*(block.column(c) for c in ("shard", "rows")), *numbers], ["shard", "rows", *PARTS])

    shards = blocks.drop("words").groupBy("shard").cogroup(numbered.select("shard", "at", "term").groupBy("shard")).applyInArrow(renumber, shape)
    return numbered.where("word IS NOT NULL").select("word", "term"), shards

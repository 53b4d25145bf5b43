"""Token-id datasets: Parquet files of id lists that can be read selectively.

Layout of a dataset: rows in ascending id order over numbered files; ``tokens`` is a list
column with dictionary encoding, the counters are delta-encoded; small row groups and pages
with page indexes let a reader fetch the counters alone, or the pages of a few documents.
``part`` and ``part_start`` place each row within its file, so the position in the whole
dataset follows from one total per file.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clinimerge.llm.common import documents, tokenizer_file
from clinimerge.llm.pretokens import SPACE, Packed, TextEncoder, id_lists, pack, special_tokens
from clinimerge.llm.words import slices
from clinimerge.session import scratch_dir

#: Slices of about this many bytes of text keep a worker's memory flat, whatever the texts' lengths.
SLICE_BYTES = 5_000_000
#: How byte-level vocabularies write a space.
SPACED = "\u0120"
#: A space and one word: no white space on either side of what follows the space.
SPACED_WORD = rf"\A [^{SPACE}](?:(?s:.)*[^{SPACE}])?\z"


@lru_cache(maxsize=1)
def text_encoder(path: str) -> TextEncoder:
    """Whole texts through the tokenizers library, without truncation, padding or added tokens.

    One for each worker process, so that its tasks share what it has learned.
    """
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    spaced = np.zeros(tokenizer.get_vocab_size(), bool)
    spaced[[i for token, i in tokenizer.get_vocab().items() if token.startswith(SPACED)]] = True

    def encode(pieces: list[str]) -> Packed:
        # Words with a space before them are encoded in one go: each begins with a token that has the space.
        words = pc.match_substring_regex(pa.array(pieces, pa.string()), SPACED_WORD).to_numpy(zero_copy_only=False)
        together = np.array(tokenizer.encode_batch_fast(["".join(compress(pieces, words))], add_special_tokens=False)[0].ids, "uint32")
        found = np.flatnonzero(spaced[together])
        others = tokenizer.encode_batch_fast(list(compress(pieces, ~words)), add_special_tokens=False)
        alone, after, sizes = pack([np.array(e.ids, "<u4").tobytes() for e in others])
        starts, lengths = np.empty((2, len(pieces)), "int64")
        starts[words], lengths[words] = found, np.diff(np.append(found, len(together)))
        starts[~words], lengths[~words] = after + len(together), sizes
        return np.concatenate([together, alone]), starts, lengths

    return TextEncoder(encode, special_tokens(path))


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    end_id: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
    row_group_bytes: int = 32 << 20,
    page_bytes: int = 256 << 10,
) -> None:
    """Encode every whole text, append ``end_id`` and write the dataset to the new folder ``path``.

    A NULL text counts as empty and gives the end id alone. Rows with a NULL id come first;
    rows with equal ids stay next to each other in no fixed order. An empty table gives a
    dataset without rows. Other columns are not read.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, start = text_encoder(tokenizer), TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows in slices(batch, "text", SLICE_BYTES):
                tokens = [np.append(ids, np.uint32(end_id)) for ids in encoder(rows.column("text"))]
                counts = np.array([len(x) for x in tokens], "int64")
                ends = start + counts.cumsum()
                columns = [rows.column("id"), pa.array([part] * len(rows), pa.int32()), pa.array(ends - counts), pa.array(counts), id_lists(tokens)]
                yield pa.RecordBatch.from_arrays(columns, ["id", "part", "part_start", "n_tokens", "tokens"])
                start = int(ends[-1])

    spark = docs.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (
        docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
        .repartitionByRange(n, "id")
        .sortWithinPartitions("id")
        .mapInArrow(encode, "id long, part int, part_start long, n_tokens long, tokens array<int>")
        .write.option("parquet.writer.version", "PARQUET_2_0")
        .option("parquet.enable.dictionary", "false")
        .option("parquet.enable.dictionary#tokens.list.element", "true")
        .option("parquet.dictionary.page.size", str(1 << 20))
        .option("parquet.block.size", str(row_group_bytes))
        .option("parquet.page.size", str(page_bytes))
        .option("compression", "zstd")
        .parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``id, start, n_tokens, tokens``: start counts the ids of all rows before this one.

    Select the columns you need: without ``tokens`` only the counters are read. One total
    per file is gathered to place the files one after the other.
    """
    rows = spark.read.parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = rows.groupBy("part").agg(F.max(F.col("part_start") + F.col("n_tokens")).alias("total"))
    files = files.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("file_start"))
    return rows.join(F.broadcast(files), "part").select(
        "id", (F.col("file_start") + F.col("part_start")).alias("start"), "n_tokens", "tokens"
    )


def token_checksums(tokens: DataFrame) -> DataFrame:
    """Replace the ids of each row by their CRC-32, taken over unsigned 32-bit integers."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("tokens")
            ids, ends = lists.values.to_numpy().astype("<u4", copy=False), lists.offsets.to_numpy()
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends, ends[1:], strict=False)]
            counters = [batch.column(c) for c in ("id", "start", "n_tokens")]
            yield pa.RecordBatch.from_arrays([*counters, pa.array(sums, pa.int64())], ["id", "start", "n_tokens", "ids_crc32"])

    return tokens.mapInArrow(digest, "id long, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write the documents' token ids as a dataset, read it back and report each row's place and checksum."""
    path = scratch_dir(spark, "token-files")
    write_token_files(documents(spark, folder), path, tokenizer_file(tokenizer))
    return token_checksums(read_token_files(spark, path)).withColumnRenamed("id", "doc_id")

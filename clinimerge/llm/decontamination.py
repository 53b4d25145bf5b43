"""Benchmark decontamination: find passages of benchmark items in the corpus and cut them out.

Each shard of texts gets an FM-index of its words. All windows of the benchmark's items are
searched in it together, backwards word by word; the places found are merged into spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from clinimerge.llm.common import checkpoint, documents, lower_ascii
from clinimerge.llm.phrase_index import PhraseIndex
from clinimerge.llm.words import slices

#: Letters and digits, and everything beyond ASCII.
ITEM_WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: Texts of about this many bytes form one shard with its own index.
SHARD_BYTES = 2_000_000

SPANS = T.ArrayType(T.StructType().add("start", T.IntegerType()).add("end", T.IntegerType()))

class Phrases:
    """Windows of benchmark items as word numbers, grouped by length, each with its items."""

    def __init__(self, rows: list[tuple[str, str]]):
        items: dict[tuple[str, ...], set[str]] = {}
        for phrase, item in rows:
            items.setdefault(tuple(phrase.split(" ")), set()).add(item)
        self.words = {w: i for i, w in enumerate(sorted({w for phrase in items for w in phrase}), 1)}
        self.by_length: dict[int, tuple[np.ndarray, list[list[str]]]] = {}
        for length in sorted({len(p) for p in items}):
            chosen = [p for p in items if len(p) == length]
            numbers = np.array([[self.words[w] for w in p] for p in chosen], "int64")
            self.by_length[length] = numbers, [sorted(items[p]) for p in chosen]


def _search(texts: list[str], phrases: Phrases) -> Iterator[tuple[int, np.ndarray, set[str]]]:
    """For each text: number of words, which of them are hit, ids of the items found."""
    numbers: list[int] = []
    ends = []
    for text in texts:
        numbers += [phrases.words.get(w, 0) for w in ITEM_WORDS.findall(text)]
        numbers.append(0)
        ends.append(len(numbers))
    cover, found = np.zeros(len(numbers) + 1, "int64"), [set() for _ in texts]
    index = PhraseIndex(np.array(numbers, "int64"), len(phrases.words))
    for length, (windows, items) in phrases.by_length.items():
        phrase, at = index.search(windows)
        np.add.at(cover, at, 1)
        np.add.at(cover, at + length, -1)
        pairs = np.unique(np.searchsorted(ends, at, side="right") << 32 | phrase)
        for text, number in zip((pairs >> 32).tolist(), (pairs & 0xFFFFFFFF).tolist(), strict=True):
            found[text].update(items[number])
    hit, start = cover.cumsum() > 0, 0
    for end, items in zip(ends, found, strict=True):
        yield end - start - 1, np.flatnonzero(hit[start : end - 1]), items
        start = end


def _spans(text: str, hits: list[int]) -> list[dict[str, int]]:
    """Character ranges of the runs of consecutive hit words."""
    if not hits:
        return []
    words = [m.span() for m in ITEM_WORDS.finditer(text)]
    breaks = np.flatnonzero(np.diff(hits) != 1)
    firsts, lasts = np.append(0, breaks + 1), np.append(breaks, len(hits) - 1)
    return [{"start": words[hits[a]][0], "end": words[hits[b]][1]} for a, b in zip(firsts, lasts, strict=True)]


def item_windows(benchmark: DataFrame, width: int, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """``phrase, item``: every ``width`` consecutive words of an item; an item of fewer is one phrase."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = set()
            for item, text in zip(batch.column("item").to_pylist(), batch.column("text").to_pylist(), strict=True):
                words = ITEM_WORDS.findall(lower_ascii(text or ""))
                rows |= {(" ".join(words[i : i + width]), item) for i in range(max(1, len(words) - width + 1)) if words}
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.string()) for i in (0, 1)], ["phrase", "item"])

    items = benchmark.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("item"), F.col(text_col).alias("text"))
    return items.mapInArrow(windows, "phrase string, item string").distinct()


def find_passages(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", width: int = 10, most_phrases: int = 200_000
) -> DataFrame:
    """``row`` (each input row, whole), ``n_words, n_hit, items, spans``.

    A word is hit if it lies in an occurrence of ``width`` consecutive words of an item, or of
    a whole shorter item. ``items`` are the ids of items found (as text, sorted; a NULL id is
    an empty one), ``spans`` the character ranges that consecutive hit words cover. NULL or
    wordless texts have no words and no hits. Repeated rows are each searched.

    The phrases travel to every task in blocks of about ``most_phrases``; a larger benchmark
    takes several passes over the texts.
    """
    spark = docs.sparkSession
    phrases = checkpoint(item_windows(benchmark, width), "phrases")
    blocks = max(1, -(-phrases.count() // most_phrases))
    found = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"),
        F.array().cast("array<int>").alias("hits"),
        F.array().cast("array<string>").alias("items"),
    )
    schema = T.StructType([*found.schema.fields]).add("n_words", T.LongType()).add("spans", SPANS)
    position = docs.columns.index(text_col)
    for block in range(blocks):
        here = phrases.where(F.pmod(F.xxhash64("phrase"), F.lit(blocks)) == block)
        sent = spark.sparkContext.broadcast([tuple(r) for r in here.toLocalIterator()])

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            known = Phrases(sent.value)
            for batch in batches:
                batch = batch.append_column("text", pc.struct_field(batch.column("row"), position))
                for part in slices(batch, "text", SHARD_BYTES):
                    texts = [lower_ascii(t or "") for t in part.column("text").to_pylist()]
                    n_words, hits, items = [], part.column("hits").to_pylist(), part.column("items").to_pylist()
                    for i, (count, hit, found_items) in enumerate(_search(texts, known)):
                        n_words.append(count)
                        hits[i] = sorted({*hits[i], *hit.tolist()})
                        items[i] = sorted({*items[i], *found_items})
                    spans = [_spans(text, hit) for text, hit in zip(texts, hits, strict=True)]
                    columns = [part.column("row"), hits, items, n_words, spans]
                    kinds = [None, pa.list_(pa.int32()), pa.list_(pa.string()), pa.int64(), to_arrow_type(SPANS)]
                    yield pa.RecordBatch.from_arrays(
                        [c if k is None else pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], schema.names
                    )

        found = found.select("row", "hits", "items").mapInArrow(search, schema)
        if blocks > 1:
            found = checkpoint(found, "passages")
    return found.select("row", "n_words", F.size("hits").cast("long").alias("n_hit"), "items", "spans")


def without_spans(text: Column, spans: Column) -> Column:
    """``text`` without the character ranges in ``spans`` (sorted, apart from each other)."""
    starts = F.concat(F.array(F.lit(0)), spans["end"])
    ends = F.concat(spans["start"], F.array(F.length(text)))
    return F.array_join(F.zip_with(starts, ends, lambda a, b: F.substring(text, a + 1, b - a)), "")


def remove_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", width: int = 10) -> DataFrame:
    """``docs`` with the benchmark's passages cut from the texts; all rows and columns stay.

    Texts without a passage stay as they are, NULL too.
    """
    found = find_passages(docs, benchmark, text_col, width)
    text = F.col("row")[text_col]
    cut = F.when(F.size("spans") > 0, without_spans(text, F.col("spans"))).otherwise(text)
    return found.select(*(cut.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many of its words lie in passages of the benchmark, and of which items."""
    docs = documents(spark, folder).select("doc_id", "text")
    found = find_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select(
        "row.doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )

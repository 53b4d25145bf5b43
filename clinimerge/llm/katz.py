"""Katz backoff language model over a whole corpus, and the score it gives each text.

An n-gram seen in training has its Good-Turing discounted share of its history; what the
discounts set free goes to unseen continuations, in proportion to the next lower order, with
a backoff weight that makes every history's probabilities add up to one. The lowest order is
an additive unigram model that keeps room for unknown words.

The tables grow with the corpus, so no task holds one whole. Texts are packed into blocks.
Each block asks the partitions of a table for exactly the n-grams it holds and gets aligned
answers back: first training counts, then, order by order, the histories' backoff weights.
With those at hand the recursion runs over all tokens of the block at once.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinimerge.llm.common import checkpoint, documents, id_remainder
from clinimerge.llm.words import MIX, scramble, slices, word_codes

#: Counts up to this are discounted; larger ones are taken as reliable.
DISCOUNTED = 5
#: Added to each count of the unigram model.
ADDED = 0.1
#: Hashes of the marks before and after each text.
BEGIN, END = np.uint64(0x632BE59BD9B4E019), np.uint64(0xD1B54A32D192ED03)

BLOCK = "block long, kind string, bucket long, data binary"
REQUEST = "block long, kind string, bucket long, keys binary, data binary"


def _pack(*arrays: np.ndarray) -> bytes:
    return zstandard.compress(pickle.dumps(arrays, protocol=5), 1)


def _unpack(data: bytes) -> tuple[np.ndarray, ...]:
    return pickle.loads(zstandard.decompress(data))


class Asked:
    """Distinct keys, dealt to the partitions of a table, and the way back from their answers."""

    def __init__(self, keys: np.ndarray, buckets: int):
        self.keys, self.first, self.inverse = np.unique(keys, return_index=True, return_inverse=True)
        bucket = self.keys % np.uint64(buckets)
        self.order = bucket.argsort(kind="stable")
        self.bounds = np.searchsorted(bucket[self.order], np.arange(buckets + 1, dtype="uint64"))

    def requests(self, kind: str, block: int, *values: np.ndarray) -> Iterator[tuple]:
        for bucket, (a, b) in enumerate(zip(self.bounds, self.bounds[1:], strict=False)):
            if b > a:
                chosen = self.order[a:b]
                yield block, kind, bucket, self.keys[chosen].tobytes(), _pack(*(v[chosen] for v in values))

    def answers(self, rows: pd.DataFrame) -> list[np.ndarray]:
        """The answers' columns, one value for each distinct key."""
        parts = [_unpack(data) for data in rows.sort_values("bucket")["data"]]
        found = []
        for column in zip(*parts, strict=True):
            values = np.concatenate(column)
            back = np.empty_like(values)
            back[self.order] = values
            found.append(back)
        return found


class Model:
    """What all histories share: the size of the training corpus and the discounts of each order."""

    def __init__(self, tallies: dict[int, np.ndarray]):
        self.n_tokens, self.n_words = int(tallies[1][-1]), int(tallies[1][1:-1].sum())
        self.discounts = {order: _good_turing(tally) for order, tally in tallies.items() if order > 1}

    def unigram(self, counts: np.ndarray) -> np.ndarray:
        return (counts + ADDED) / (self.n_tokens + ADDED * (self.n_words + 1))

    def discounted(self, order: int, counts: np.ndarray) -> np.ndarray:
        return counts * self.discounts[order][counts.clip(max=DISCOUNTED + 1)]


def _good_turing(tally: np.ndarray) -> np.ndarray:
    """Factor for each count from 0 to DISCOUNTED + 1, from how many n-grams have each count.

    Where a small corpus gives no usable Good-Turing estimate, a fixed part is taken off instead.
    """
    n = tally[1 : DISCOUNTED + 2].astype("float64")
    factors = np.ones(DISCOUNTED + 2)
    r = np.arange(1, DISCOUNTED + 1)
    if n.min() > 0:
        unreliable = (DISCOUNTED + 1) * n[-1] / n[0]
        adjusted = (r + 1) * n[1:] / (r * n[:-1])
        factors[1:-1] = (adjusted - unreliable) / (1 - unreliable) if unreliable < 1 else 0
    if not (factors[1:-1].min() > 0 and factors[1:-1].max() < 1):
        off = n[0] / (n[0] + 2 * n[1]) if 0 < n[0] and 0 < n[1] else 0.5
        factors[1:-1] = (r - off) / r
    return factors


class Block:
    """The tokens of many texts, as hashes, with everything the tables have answered so far."""

    def __init__(self, rows: pd.DataFrame, buckets: int):
        self.buckets, self.number = buckets, int(rows["block"].iloc[0])
        self.answers = dict(iter(rows.groupby("kind")))
        self.ids, self.held_out, self.lengths, codes, hashes = _unpack(self.answers["texts"]["data"].iloc[0])
        self.words = hashes[codes]
        starts = np.repeat(self.lengths.cumsum() - self.lengths, self.lengths)
        self.place = np.arange(len(self.words)) - starts

    def _keys(self, first: int, last: int) -> np.ndarray:
        """Key of the words from ``first`` to ``last`` places before each token."""
        key = np.full(len(self.words), first - last + 1, "uint64")
        for back in range(first, last - 1, -1):
            word = np.roll(self.words, back)
            key = key * MIX + np.where(self.place >= back, word, BEGIN)
        return scramble(key)

    def grams(self, order: int) -> Asked:
        return Asked(self._keys(order - 1, 0), self.buckets)

    def histories(self, order: int) -> Asked:
        return Asked(self._keys(order - 1, 1), self.buckets)

    def training(self) -> np.ndarray:
        return np.repeat(~self.held_out, self.lengths)

    def counts(self, order: int) -> tuple[Asked, np.ndarray, np.ndarray]:
        """N-grams, their training counts, and which of them this block reports to their history."""
        asked = self.grams(order)
        counts, reports = asked.answers(self.answers[f"count {order}"])
        return asked, counts, reports

    def probabilities(self, model: Model, order: int) -> np.ndarray:
        """Probability of each token after its ``order - 1`` words: seen, or backed off to the lower order."""
        asked, counts, _ = self.counts(order)
        counts = counts[asked.inverse]
        if order == 1:
            return model.unigram(counts)
        history = self.histories(order)
        total, weight = (x[history.inverse] for x in history.answers(self.answers[f"backoff {order}"]))
        lower = self.probabilities(model, order - 1)
        return np.where(counts > 0, model.discounted(order, counts) / np.maximum(total, 1), weight * lower)


def _blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch, "text", block_bytes):
                codes, counts, hashes = word_codes(part.column("text"))
                codes = np.insert(codes, counts.cumsum(), len(hashes)).astype("int32")  # the end of each text
                ids = part.column("id").to_numpy(zero_copy_only=False)
                held_out = part.column("held_out").to_numpy(zero_copy_only=False).astype(bool)
                data = _pack(ids, held_out, counts + 1, codes, np.append(hashes, END))
                yield pa.RecordBatch.from_pylist([{"block": number, "kind": "texts", "bucket": 0, "data": data}])
                number += 1

    return docs.mapInArrow(pack, BLOCK)


def _count(order: int):
    def count(rows: pd.DataFrame) -> pd.DataFrame:
        """Add up one partition of the n-gram table and answer every block that asked."""
        keys = np.concatenate([np.frombuffer(k, "uint64") for k in rows["keys"]])
        asked = np.concatenate([_unpack(d)[0] for d in rows["data"]])
        distinct, inverse = np.unique(keys, return_inverse=True)
        totals = np.bincount(inverse, asked, len(distinct)).astype("int64")
        trained = np.flatnonzero(asked)
        reports = np.zeros(len(keys), bool)
        reports[trained[np.unique(inverse[trained], return_index=True)[1]]] = True
        cuts = np.cumsum([len(k) // 8 for k in rows["keys"]])[:-1]
        answers = [_pack(t, r) for t, r in zip(np.split(totals[inverse], cuts), np.split(reports, cuts), strict=True)]
        tally = np.append(np.bincount(totals.clip(max=DISCOUNTED + 2), minlength=DISCOUNTED + 3), totals.sum())
        tally[0] = 0
        found = rows[["block", "kind", "bucket"]].assign(data=answers)
        found.loc[len(found)] = [-order, "tally", rows["bucket"].iloc[0], tally.astype("int64").tobytes()]
        return found

    return count


def _weigh(rows: pd.DataFrame) -> pd.DataFrame:
    """Backoff weights of one partition of the histories: what is left over what the lower order has left."""
    keys = np.concatenate([np.frombuffer(k, "uint64") for k in rows["keys"]])
    sums = [np.concatenate(c) for c in zip(*(_unpack(d) for d in rows["data"]), strict=True)]
    distinct, inverse = np.unique(keys, return_inverse=True)
    total, kept, lower = (np.bincount(inverse, s, len(distinct)) for s in sums)
    # Where no count was discounted, one more count than seen leaves room for the unseen.
    total = np.where((total > 0) & (kept > total - 1e-9), total + 1, total)
    weight = np.where(total > 0, (1 - kept / np.maximum(total, 1)) / np.maximum(1 - lower, 1e-12), 1.0)
    cuts = np.cumsum([len(k) // 8 for k in rows["keys"]])[:-1]
    answers = [_pack(t, w) for t, w in zip(np.split(total[inverse], cuts), np.split(weight[inverse], cuts), strict=True)]
    return rows[["block", "kind", "bucket"]].assign(data=answers)


def katz_scores(
    docs: DataFrame,
    held_out: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    order: int = 2,
    block_bytes: int = 12_000_000,
) -> DataFrame:
    """``id, held_out, n_tokens, n_known, train_tokens, base_score, score`` for every text.

    The model learns from all rows where ``held_out`` is false. Words lie between ASCII white
    space, with A-Z lower-cased; each text ends with one more token. ``base_score`` is the
    log10 probability under the unigram model, ``score`` that under the model of ``order``
    words. NULL or empty texts have the end token only. Repeated rows count and are scored
    each. Without training rows all words are unknown. Ids are whole numbers; NULL ids become
    NULL again. Other columns are not read.

    ``block_bytes`` of text are packed together; a task needs about twenty times that memory.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    texts = checkpoint(_blocks(rows, block_bytes), "token-blocks")
    buckets = max(8, texts.select("block").count() * 2)

    def ask_counts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for i in range(len(frame)):
                block = Block(frame.iloc[i : i + 1], buckets)
                for k in range(1, order + 1):
                    asked = block.grams(k)
                    trained = np.bincount(asked.inverse, block.training(), len(asked.keys)).astype("int64")
                    for request in asked.requests(f"count {k}", block.number, trained):
                        yield pd.DataFrame([request], columns=["block", "kind", "bucket", "keys", "data"])

    asked = texts.mapInPandas(ask_counts, REQUEST)
    counted = asked.groupBy("kind", "bucket").applyInPandas(lambda rows: _count(int(rows["kind"].iloc[0].split()[1]))(rows), BLOCK)
    counted = checkpoint(counted, "ngram-counts")
    tallies = {k: np.zeros(DISCOUNTED + 4, "int64") for k in range(1, order + 1)}
    for row in counted.where("kind = 'tally'").select("block", "data").toLocalIterator():
        tallies[-row["block"]] += np.frombuffer(row["data"], "int64")
    model = Model(tallies)
    facts = texts.unionByName(counted.where("kind != 'tally'"))

    def report(k: int):
        def sums(rows: pd.DataFrame) -> pd.DataFrame:
            """For each history in the block: counts, discounted counts and lower-order share of what follows it."""
            block = Block(rows, buckets)
            grams, counts, reports = block.counts(k)
            history = block.histories(k)
            at = grams.first[reports]
            owner, counts = history.inverse[at], counts[reports]
            lower = block.probabilities(model, k - 1)[at]
            values = [np.bincount(owner, v, len(history.keys)) for v in (counts, model.discounted(k, counts), lower)]
            return pd.DataFrame(history.requests(f"backoff {k}", block.number, *values), columns=["block", "kind", "bucket", "keys", "data"])

        return sums

    for k in range(2, order + 1):
        weighed = facts.groupBy("block").applyInPandas(report(k), REQUEST).groupBy("kind", "bucket").applyInPandas(_weigh, BLOCK)
        facts = facts.unionByName(checkpoint(weighed, "backoff-weights"))

    def score(rows: pd.DataFrame) -> pd.DataFrame:
        block = Block(rows, buckets)
        asked, counts, _ = block.counts(1)
        counts = counts[asked.inverse]
        starts = block.lengths.cumsum() - block.lengths
        ids = pd.Series(block.ids).astype("Int64")
        return pd.DataFrame(
            {
                "id": ids,
                "held_out": block.held_out,
                "n_tokens": block.lengths,
                "n_known": np.add.reduceat((counts > 0).astype("int64"), starts),
                "train_tokens": model.n_tokens,
                "base_score": np.add.reduceat(np.log10(model.unigram(counts)), starts),
                "score": np.add.reduceat(np.log10(block.probabilities(model, order)), starts),
            }
        )

    kinds = "id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return facts.groupBy("block").applyInPandas(score, kinds)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How probable each document is under a model of nine tenths of the documents; the rest is held out."""
    docs = documents(spark, folder)
    return katz_scores(docs, id_remainder("doc_id", 10) == 0).withColumnRenamed("id", "doc_id")

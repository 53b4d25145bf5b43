"""Byte-level BPE in batched numpy rounds: all words of a batch merge side by side.

The bytes of many distinct words lie in one flat array of symbols. Each round looks up every
neighbouring pair by binary search over the sorted pair keys, finds the lowest rank in each
word and merges that pair wherever the word has it. Words without a known pair leave the array.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinimerge.llm.common import documents, tokenizer_file
from clinimerge.llm.pretokens import PRETOKENS, Packed, TextEncoder, cut_ids, id_lists, pack, special_tokens
from clinimerge.llm.words import slices

#: Slices of about this many bytes of text keep a worker's memory flat.
SLICE_BYTES = 1_000_000
#: Pieces of text whose ids a task remembers. More save a little time and take much memory.
KEPT_PIECES = 250_000


def _printable_bytes() -> dict[str, int]:
    """The characters that stand for the 256 bytes in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the others take the code points from 256 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class BytePairCoder:
    """Encodes and decodes with the merges of a byte-level BPE tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        byte_of, vocabulary = _printable_bytes(), model["vocab"]
        self.special = special_tokens(path)
        self.bytes_of = {
            i: text.encode() if text in self.special else bytes(map(byte_of.__getitem__, text))
            for text, i in (vocabulary | self.special).items()
        }
        self.symbol_of_byte = np.zeros(256, "int64")
        for char, byte in byte_of.items():
            self.symbol_of_byte[byte] = vocabulary[char]
        merges = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        keys = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in merges])
        order = keys.argsort()
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocabulary[a + b] for a, b in merges])[order]

    def merge_words(self, words: list[bytes]) -> list[bytes]:
        """Ids of each word (not empty)."""
        symbols = self.symbol_of_byte[np.frombuffer(b"".join(words), "uint8")]
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        done: list[tuple[np.ndarray, np.ndarray]] = []
        no_pair = len(self.keys)
        while len(symbols):
            key = symbols[:-1] << 32 | symbols[1:]
            at = np.searchsorted(self.keys, key).clip(max=no_pair - 1)
            known = (self.keys[at] == key) & (word[:-1] == word[1:])
            rank = np.append(np.where(known, self.ranks[at], no_pair), no_pair)
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            best = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(word))))
            over = best == no_pair
            chosen = np.flatnonzero((rank == best) & ~over)
            # In a run of overlapping choices, as in "aaa", every second one merges.
            fresh = np.append(True, np.diff(chosen) != 1)
            run_start = np.maximum.accumulate(np.where(fresh, np.arange(len(chosen)), 0))
            chosen = chosen[(np.arange(len(chosen)) - run_start) % 2 == 0]
            symbols[chosen] = self.merged[at[chosen]]
            stays = np.ones(len(symbols), bool)
            stays[chosen + 1] = False
            done.append((word[over], symbols[over]))
            stays &= ~over
            symbols, word = symbols[stays], word[stays]
        owner = np.concatenate([w for w, _ in done]) if done else np.array([], "int64")
        ids = np.concatenate([s for _, s in done])[owner.argsort(kind="stable")] if done else owner
        lengths = np.bincount(owner, minlength=len(words))
        return cut_ids(ids, lengths.cumsum() - lengths)

    def encode_pieces(self, pieces: list[str]) -> Packed:
        """Ids of each piece of text: those of its pretokens, one after the other."""
        parts = [PRETOKENS.findall(piece) for piece in pieces]
        distinct = list(set().union(*parts))
        ids = dict(zip(distinct, self.merge_words([w.encode() for w in distinct]), strict=True))
        return pack([b"".join(map(ids.__getitem__, words)) for words in parts])

    def decode(self, ids: np.ndarray) -> str:
        """Text of the ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode("utf-8", "replace")


def encode_texts(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, n_tokens, tokens, decoded`` for every row: the ids of the whole text and the text they give back.

    A NULL text counts as empty: no ids, empty text. Repeated rows and NULL ids are encoded
    like any other. Other columns are not read.

    Each task learns the ids of pieces anew. So the worker process, which Spark uses again,
    doesn't hold them through the jobs that follow.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = BytePairCoder(tokenizer)
        ids_of = TextEncoder(own.encode_pieces, own.special, KEPT_PIECES)
        for batch in batches:
            for rows in slices(batch, "text", SLICE_BYTES):
                tokens = ids_of(rows.column("text"))
                decoded = pa.array([own.decode(ids) for ids in tokens], pa.string())
                counts = pa.array([len(ids) for ids in tokens], pa.int64())
                yield pa.RecordBatch.from_arrays([rows.column("id"), counts, id_lists(tokens), decoded], ["id", "n_tokens", "tokens", "decoded"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(encode, f"id {dict(rows.dtypes)['id']}, n_tokens long, tokens array<int>, decoded string")


def document_encodings(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them, to compare encoders."""
    encoded = encode_texts(documents(spark, folder), tokenizer_file(tokenizer))
    return encoded.select(
        F.col("id").alias("doc_id"),
        "n_tokens",
        F.sha2(F.array_join("tokens", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )

"""Languages of texts as a mixture: each word comes from one of a text's languages.

Character n-grams of labelled texts give each word a likelihood in every language.
Expectation-maximisation finds the language proportions of a text; languages whose removal
costs less likelihood than a penalty leave the set, smallest first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinimerge.llm.common import documents, id_remainder
from clinimerge.llm.words import slices, split_words

SLICE_BYTES = 8_000_000
#: N-grams are counted in this many cells.
CELLS = 1 << 17
WIDTHS = (2, 3, 4)


def word_ngrams(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For all character n-grams of the words, ends marked: number of the word, cell of the n-gram."""
    joined = (" " + "  ".join(words) + " ").encode("utf-32-le") if len(words) else b""
    characters = np.frombuffer(joined, "<u4").astype("uint64")
    lengths = np.fromiter(map(len, words), "int64", len(words)) + 2
    owner = np.repeat(np.arange(len(words)), lengths)
    owners, cells = [], []
    for width in WIDTHS:
        key = np.zeros(max(len(characters) - width + 1, 0), "uint64")
        for offset in range(width):
            key = (key + characters[offset : offset + len(key)] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        inside = owner[: len(key)] == owner[width - 1 :]
        owners.append(owner[: len(key)][inside])
        cells.append((key[inside] >> np.uint64(47)).astype("int64"))
    return np.concatenate(owners), np.concatenate(cells)


class Mixture:
    """Log-likelihoods of n-gram cells by language, and the languages' shares of the training words."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages = np.array(languages, object)
        self.shares = (counts.sum(1) + 1) / (counts.sum() + len(languages))
        # A cell no language has seen tells nothing: each language has the same likelihood there.
        self.logs = np.log((counts + 0.5 * counts.sum(0).clip(0.2, 1)) / (counts.sum(1, keepdims=True) + 0.5 * CELLS)).T
        self.logs[counts.sum(0) == 0] = 0

    def words(self, words: np.ndarray) -> np.ndarray:
        """Likelihood of each word in each language, relative to its best one."""
        owner, cells = word_ngrams(words)
        total = np.column_stack([np.bincount(owner, self.logs[cells, k], len(words)) for k in range(len(self.languages))])
        # N-grams of one word overlap, so together they count for less than their sum.
        return np.exp((total - total.max(1, keepdims=True)) / len(WIDTHS))

    def proportions(self, likely: np.ndarray, lengths: np.ndarray, penalty: float, steps: int = 6) -> np.ndarray:
        """Proportion of each language in each text; ``likely`` has the words of all texts one after the other."""
        text = np.repeat(np.arange(len(lengths)), lengths)
        starts = lengths.cumsum() - lengths
        some = lengths > 0

        def fit(active: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            mix = active * self.shares
            mix = mix / mix.sum(1, keepdims=True)
            for _ in range(steps):
                joint = likely * mix[text]
                joint /= joint.sum(1, keepdims=True).clip(1e-30)
                sums = np.zeros_like(mix)
                sums[some] = np.add.reduceat(joint, starts[some])
                mix = (sums + active * self.shares) / (lengths[:, None] + (active * self.shares).sum(1, keepdims=True))
            fits = np.zeros(len(lengths))
            fits[some] = np.add.reduceat(np.log((likely * mix[text]).sum(1).clip(1e-30)), starts[some])
            return mix, fits

        active = np.ones((len(lengths), len(self.languages)))
        mix, fits = fit(active)
        for _ in range(len(self.languages) - 1):
            fewer = active.copy()
            fewer[np.arange(len(mix)), np.where(active > 0, mix, 2).argmin(1)] = 0
            fewer[fewer.sum(1) == 0] = active[fewer.sum(1) == 0]
            new_mix, new_fits = fit(fewer)
            better = new_fits >= fits - penalty * np.log(lengths + 2)
            if not better.any():
                break
            active[better], mix[better], fits[better] = fewer[better], new_mix[better], new_fits[better]
        return mix


def train(docs: DataFrame, learns: Column, text_col: str, lang_col: str) -> Mixture:
    """Count the n-grams of all texts with a language for which ``learns`` holds.

    The table has one count for each language and cell, however many texts there are.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                codes, counts, words = split_words(part.column("text"))
                owner, cells = word_ngrams(words)
                langs = part.column("lang").to_numpy(zero_copy_only=False)
                of_word = np.repeat(langs, counts)
                for lang in set(langs):
                    often = np.bincount(codes[of_word == lang], minlength=len(words))
                    sums = np.bincount(cells, often[owner], CELLS)
                    seen = np.flatnonzero(sums)
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen), pa.string()), pa.array(seen), pa.array(sums[seen])], ["lang", "cell", "n"])

    rows = docs.where(learns).where(F.col(lang_col).isNotNull()).select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    table = rows.mapInArrow(count, "lang string, cell long, n double").groupBy("lang", "cell").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(table["lang"].unique())
    counts = np.zeros((len(languages), CELLS))
    counts[np.searchsorted(languages, table["lang"]), table["cell"]] = table["n"]
    return Mixture(languages, counts)


def predict_languages(
    docs: DataFrame, learns: Column, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", penalty: float = 2.0
) -> DataFrame:
    """``id, languages, proportions, lang_pred, score`` for every text.

    ``languages`` is the chosen set, largest proportion first; ``lang_pred`` its first and
    ``score`` that proportion. A text that is NULL or has no letter is ``und`` with score 0
    and an empty set, as is every text if no language could be learned. Removing a language
    must cost more than ``penalty * log(words + 2)`` of log-likelihood for it to stay.
    Repeated rows and NULL ids are like any other. The language column serves training only.
    """
    mixture = train(docs, learns, text_col, lang_col)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = rows.withColumn("letters", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    sent = docs.sparkSession.sparkContext.broadcast(mixture)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                letters = part.column("letters").to_numpy(zero_copy_only=False).astype(bool) & (len(model.languages) > 0)
                found, shares = [[] for _ in letters], [[] for _ in letters]
                if letters.any():
                    codes, counts, words = split_words(part.column("text"))
                    mix = model.proportions(model.words(words)[codes], counts, penalty)
                    for i in np.flatnonzero(letters):
                        order = [k for k in np.argsort(-mix[i], kind="stable") if mix[i, k] > 0]
                        found[i], shares[i] = model.languages[order].tolist(), mix[i, order].tolist()
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("id"),
                        pa.array(found, pa.list_(pa.string())),
                        pa.array(shares, pa.list_(pa.float64())),
                        pa.array([f[0] if f else "und" for f in found], pa.string()),
                        pa.array([min(s[0], 1.0) if s else 0.0 for s in shares], pa.float64()),
                    ],
                    ["id", "languages", "proportions", "lang_pred", "score"],
                )

    kind = dict(rows.dtypes)["id"]
    return rows.mapInArrow(predict, f"id {kind}, languages array<string>, proportions array<double>, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Main language of every document; a third of the documents never lend their language to the learning."""
    held_out = id_remainder("doc_id", 3) == 1
    found = predict_languages(documents(spark, folder), ~held_out).withColumnRenamed("id", "doc_id")
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages", "proportions")

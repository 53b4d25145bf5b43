"""Text quality by co-training: two classifiers that look at different things teach each other.

One sees the content (how the words look and repeat), the other the page's metadata (source,
language, length and layout). Each round both label the unlabelled texts they are surest of,
for the other to learn from. Their chances are calibrated on labelled texts that neither has
learned from, and joined into one score.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinimerge.llm.common import checkpoint, documents, id_remainder
from clinimerge.llm.linear import Logistic, Sparse, sigmoid
from clinimerge.llm.words import slices

SLICE_BYTES = 8_000_000
CONTENT = 12
#: Cells for the values of each categorical metadata column.
CELLS = 32
LAYOUT = 6
VIEWS = "id long, content array<double>, metadata array<double>"


def content_view(text: str) -> list[float]:
    """How the words of a text look: shares between 0 and 1, and the logarithm of the word length."""
    words = text.split()
    n = max(len(words), 1)
    letters = sum(map(len, words)) or 1
    distinct = len(set(words)) / n
    same = sum(a == b for a, b in zip(words, words[1:], strict=False)) / n
    signs = sum(not w[-1].isalnum() for w in words) / n
    double = sum(len(w) > 1 and not w[-1].isalnum() and not w[-2].isalnum() for w in words) / n
    bare = sum(not any(map(str.isalnum, (w[0], w[-1]))) for w in words) / n
    upper = sum(map(str.isupper, words)) / n
    digits = sum(w[0].isdigit() or w[-1].isdigit() for w in words) / n
    long_ = sum(len(w) > 20 for w in words) / n
    return [distinct, same, signs, double, bare, upper, digits, long_, np.log1p(letters / n), 1.0 * (n < 5), 1.0 * (n < 30), np.log1p(len(words)) / 10]


def metadata_view(text: str, categories: list[str | None]) -> list[float]:
    """Hashed categories (source, language) and the page's layout: length and lines."""
    cells = [0.0] * (CELLS * len(categories))
    for i, value in enumerate(categories):
        if value is not None:
            cells[i * CELLS + zlib.crc32(value.encode()) % CELLS] = 1.0
    lines = text.split("\n")
    lengths = [len(line) for line in lines]
    short = sum(n < 40 for n in lengths) / len(lines)
    repeated = 1 - len(set(lines)) / len(lines)
    return [*cells, np.log1p(len(text)) / 10, np.log1p(len(lines)) / 5, np.log1p(max(lengths)) / 10, short, repeated, 1.0 * (not text.strip())]


def views(docs: DataFrame, id_col: str, text_col: str, categories: list[str]) -> DataFrame:
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                texts = [t or "" for t in part.column("text").to_pylist()]
                values = zip(*(part.column(f"category_{i}").to_pylist() for i in range(len(categories))), strict=True)
                metadata = [metadata_view(t, list(v)) for t, v in zip(texts, values if categories else [()] * len(texts), strict=True)]
                lists = (pa.array(v, pa.list_(pa.float64())) for v in (list(map(content_view, texts)), metadata))
                yield pa.RecordBatch.from_arrays([part.column("id"), *lists], ["id", "content", "metadata"])

    names = [F.col(c).cast("string").alias(f"category_{i}") for i, c in enumerate(categories)]
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), *names).mapInArrow(describe, VIEWS)


class View:
    """One classifier with its scaling and calibration."""

    def __init__(self, values: np.ndarray):
        self.centre, self.scale = values.mean(0), values.std(0) + 1e-6

    def _scaled(self, values: np.ndarray) -> Sparse:
        return Sparse.of_matrix(((values - self.centre) / self.scale).clip(-8, 8))

    def fit(self, values: np.ndarray, target: np.ndarray) -> None:
        positive = target.mean().clip(0.01, 0.99)
        weight = np.where(target > 0.5, 0.5 / positive, 0.5 / (1 - positive))
        self.model, self.slope, self.shift = Logistic.fit(self._scaled(values), target, values.shape[1], weight), 1.0, 0.0

    def logits(self, values: np.ndarray) -> np.ndarray:
        return self.slope * self.model.logits(self._scaled(values)) + self.shift

    def calibrate(self, values: np.ndarray, target: np.ndarray) -> None:
        """Turn the classifier's margins into chances on texts it has not learned from."""
        margins = self.model.logits(self._scaled(values))
        line = Logistic.fit(Sparse.of_matrix(margins[:, None]), target, 1)
        self.slope, self.shift = max(float(line.weights[0]), 0.0), line.intercept


def co_train(
    labelled: list[np.ndarray], target: np.ndarray, pool: list[np.ndarray], rounds: int = 5, taught: float = 0.05
) -> tuple[list[View], Logistic]:
    """Both views and the model that joins their calibrated margins.

    Each round each view labels the surest ``taught`` of the pool, at either end, for the other.
    """
    checks = np.arange(len(target)) % 4 == 3
    if len(set(target[checks])) < 2 or len(set(target[~checks])) < 2:
        checks = np.zeros(len(target), bool)
    found = [View(np.concatenate([x, p])) for x, p in zip(labelled, pool, strict=True)]
    values, targets = [x[~checks] for x in labelled], [target[~checks]] * 2
    open_ = np.ones(len(pool[0]), bool)
    for step in range(rounds + 1):
        for view, x, y in zip(found, values, targets, strict=True):
            view.fit(x, y)
        left = np.flatnonzero(open_)
        few = int(len(pool[0]) * taught / 2)
        if step == rounds or few == 0 or len(left) < 4 * few:
            break
        for teacher, learner in ((0, 1), (1, 0)):
            margin = found[teacher].logits(pool[teacher][left])
            order = margin.argsort(kind="stable")
            # Only sure labels count, and as many good as poor ones as the teacher sees among all.
            good, poor = order[::-1][:few], order[:few]
            chosen = np.concatenate([good[margin[good] > 1], poor[margin[poor] < -1]])
            values[learner] = np.concatenate([values[learner], pool[learner][left[chosen]]])
            targets[learner] = np.concatenate([targets[learner], (margin[chosen] > 0).astype(float)])
            open_[left[chosen]] = False
    if checks.any():
        for view, x in zip(found, labelled, strict=True):
            view.calibrate(x[checks], target[checks])
    held = checks if checks.any() else ~checks
    margins = np.column_stack([view.logits(x[held]) for view, x in zip(found, labelled, strict=True)])
    return found, Logistic.fit(Sparse.of_matrix(margins), target[held], 2)


def quality_scores(
    docs: DataFrame,
    labels: DataFrame,
    learns: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    categories: tuple[str, ...] = ("source", "lang"),
    most_labelled: int = 20_000,
    most_unlabelled: int = 20_000,
) -> DataFrame:
    """``id, content_score, metadata_score, score`` for every text: chances, 0 to 1, of good quality.

    ``labels`` has the id column and 0 or 1 in ``label_col``; only ids for which ``learns``
    holds are used. At most ``most_labelled`` labelled and about ``most_unlabelled`` other
    texts train the classifiers, drawn by a hash of the id. NULL texts count as empty, NULL
    categories have no value. Repeated rows are scored each. Without labels of both kinds all
    scores are 0.5. Ids are whole numbers.
    """
    described = checkpoint(views(docs, id_col, text_col, list(categories)), "quality-views")
    known = labels.where(learns).where(F.col(label_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("double").alias("label"))
    known = known.orderBy(F.xxhash64("id"), "id").limit(most_labelled)
    labelled = described.join(F.broadcast(known), "id").toPandas()
    drawn = min(1.0, most_unlabelled / max(described.count(), 1))
    pool = described.where(F.pmod(F.xxhash64("id", F.lit(1)), F.lit(1 << 20)) < int(drawn * (1 << 20))).toPandas()
    pool = pool[~pool["id"].isin(labelled["id"])]
    target = labelled["label"].to_numpy("float64")
    if len(set(target)) < 2:
        return described.select("id", *(F.lit(0.5).alias(c) for c in ("content_score", "metadata_score", "score")))

    def matrices(rows: pd.DataFrame) -> list[np.ndarray]:
        sizes = {"content": CONTENT, "metadata": CELLS * len(categories) + LAYOUT}
        return [np.array(rows[c].tolist(), "float64").reshape(len(rows), n) for c, n in sizes.items()]

    model, joined = co_train(matrices(labelled), target, matrices(pool))

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            content, metadata = (v.logits(x) for v, x in zip(model, matrices(frame), strict=True))
            both = sigmoid(joined.logits(Sparse.of_matrix(np.column_stack([content, metadata]))))
            yield pd.DataFrame({"id": frame["id"], "content_score": sigmoid(content), "metadata_score": sigmoid(metadata), "score": both})

    return described.mapInPandas(score, "id long, content_score double, metadata_score double, score double")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a third of the documents never lend their label to the learning."""
    held_out = id_remainder("doc_id", 3) == 1
    scored = quality_scores(documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"), ~held_out).withColumnRenamed("id", "doc_id")
    return scored.withColumn("held_out", held_out).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

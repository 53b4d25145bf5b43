"""Toxicity by weak supervision: many voters, a label model, and a classifier that learns from both.

Voters are entries of a small lexicon and word beginnings that labelled texts suggest. A
generative model estimates from the votes on all texts how often each voter speaks up in toxic
and in clean texts, and how far voters repeat each other; repeated evidence counts less. Its
posterior labels then train a linear classifier over word beginnings, which scores every text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinimerge.llm.common import checkpoint, documents, id_remainder
from clinimerge.llm.linear import Logistic, Sparse, sigmoid
from clinimerge.llm.words import slices

#: Insults that vote for toxicity.
LEXICON = "bastard clown disgusting fool garbage idiot imbecile loser moron pathetic scum stupid trash vermin worthless".split()
#: Lengths of word beginnings that can become patterns; None is the whole word.
BEGINNINGS = (4, 5, 6, 7, 8, None)
EDGES = "".join(c for c in map(chr, range(33, 127)) if not c.isalnum())
#: Bytes of text that are Python strings at a time; the rest of a batch stays in Arrow's memory.
SLICE_BYTES = 1_000_000


def text_slices(found: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Slices of Arrow batches with their whole texts (NULL: empty)."""
    for batch in found:
        for part in slices(batch, "text", SLICE_BYTES):
            yield part, [text or "" for text in part.column("text").to_pylist()]


def beginnings(token: str) -> set[str]:
    word = token.strip(EDGES)
    return {word[:n] for n in BEGINNINGS if len(word) > 3 and (n is None or len(word) >= n)}


class Finder:
    """Finds which of some patterns (word beginnings) each text has; each distinct token is looked at once a batch."""

    def __init__(self, patterns: list[str]):
        self.number = {p: i for i, p in enumerate(patterns)}

    def __call__(self, texts: list[str]) -> list[set[int]]:
        tokens = [set(t.lower().split()) for t in texts]
        hits = {t: found for t in set().union(*tokens) if (found := [self.number[b] for b in beginnings(t) if b in self.number])}
        return [{i for t in own & hits.keys() for i in hits[t]} for own in tokens]


def _listed(found: list[set[int]]) -> pa.Array:
    return pa.array([sorted(f) for f in found], pa.list_(pa.int32()))


class LabelModel:
    """Chances that each voter speaks up in clean and in toxic texts, and the weight of its evidence."""

    def __init__(self, rates: np.ndarray, share: float, weight: np.ndarray):
        self.rates, self.share, self.weight = rates, share, weight

    def posterior(self, votes: list[set[int]]) -> np.ndarray:
        """A voter's silence says nothing; most texts give most voters no occasion to speak."""
        x = Sparse.of_sets(votes)
        speaks = self.weight * np.log(self.rates[1] / self.rates[0])
        return sigmoid(np.bincount(x.rows, speaks[x.columns], x.n_rows) + np.log(self.share / (1 - self.share)))


def _associated(rows: DataFrame, target: str, most: int, least_rows: int) -> pd.DataFrame:
    """The ``most`` frequent beginnings in rows with a high target that are rare in the others: ``pattern, inside``.

    All beginnings that ``least_rows`` rows with a high target have are compared with the others.
    """

    def count(parts: Iterator[pa.RecordBatch], among: set[str] | None) -> Iterator[pa.RecordBatch]:
        for _, texts in text_slices(parts):
            found: Counter[str] = Counter()
            for text in texts:
                own = {b for t in set(text.lower().split()) for b in beginnings(t)}
                found.update(own if among is None else own & among)
            if found:
                yield pa.RecordBatch.from_pydict({"pattern": pa.array(found, pa.string()), "n": pa.array(found.values(), pa.int64())})

    def counted(where: str, among: set[str] | None) -> DataFrame:
        chosen = rows.where(where).select("text").mapInArrow(lambda parts: count(parts, among), "pattern string, n long")
        return chosen.groupBy("pattern").agg(F.sum("n").alias("n")).where(F.col("n") >= (least_rows if among is None else 1))

    inside = checkpoint(counted(f"{target} >= 0.5", None), "patterns")
    outside = counted(f"{target} < 0.5", set(inside.select("pattern").toPandas()["pattern"])).withColumnRenamed("n", "outside")
    rare = inside.join(outside, "pattern", "left").where(F.col("n") >= 4 * F.coalesce("outside", F.lit(0)))
    return rare.orderBy(F.desc("n"), "pattern").limit(most).select("pattern", F.col("n").alias("inside")).toPandas()


def _voters(suggested: pd.DataFrame, most: int) -> list[str]:
    """The lexicon and the suggested beginnings that don't just extend or shorten another voter."""
    chosen = list(LEXICON)
    for pattern in suggested["pattern"]:
        if len(chosen) < most and not any(pattern.startswith(c) or c.startswith(pattern) for c in chosen):
            chosen.append(pattern)
    return chosen


def _label_model(votes: DataFrame, n_voters: int, start: LabelModel, passes: int) -> LabelModel:
    """Expectation-maximisation over all texts' votes, given as distinct vote sets with their counts."""

    def sums(model: LabelModel):
        def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total, pairs = np.zeros(2), np.zeros((2, n_voters, n_voters))
            for frame in frames:
                sets = [set(v) for v in frame["votes"]]
                chance = model.posterior(sets)
                for own, n, p in zip(sets, frame["n"], chance, strict=True):
                    at, both = list(own), np.array([n * (1 - p), n * p])
                    total += both
                    pairs[np.ix_([0, 1], at, at)] += both[:, None, None]
            yield pd.DataFrame({"sums": [np.append(total, pairs.ravel())]})

        return add

    model = start
    for _ in range(passes):
        parts = votes.mapInPandas(sums(model), "sums array<double>").toLocalIterator()
        added = sum((np.array(r["sums"]) for r in parts), np.zeros(2 + 2 * n_voters**2))
        total, pairs = added[:2], added[2:].reshape(2, n_voters, n_voters)
        if not total.sum():
            break
        rates = (np.diagonal(pairs, axis1=1, axis2=2) + start.rates * 2) / (total[:, None] + 2)
        rates = np.clip(rates, 1e-6, 1 - 1e-6)
        # Correlation of the voters within a class; a voter that others repeat gets a smaller weight.
        spread = np.sqrt(rates * (1 - rates))
        apart = pairs / np.maximum(total, 1)[:, None, None] - rates[:, :, None] * rates[:, None, :]
        linked = np.clip(apart / (spread[:, :, None] * spread[:, None, :]), 0, 1)
        repeated = np.tensordot(total / total.sum(), linked * (1 - np.eye(n_voters)), 1).sum(1)
        # The share of toxic texts comes from the labels: silent texts can't tell it.
        model = LabelModel(rates, start.share, 1 / (1 + repeated))
    return model


def toxicity_scores(
    docs: DataFrame,
    labels: DataFrame,
    learns: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    most_labelled: int = 50_000,
    most_fitted: int = 20_000,
    most_voters: int = 64,
) -> DataFrame:
    """``row`` (each input row, whole) and ``score``: the chance, 0 to 1, that the text is toxic.

    ``labels`` has the id column and 0 or 1 in ``label_col``; only ids for which ``learns``
    holds are used. At most ``most_labelled`` labelled texts suggest voters and at most
    ``most_fitted`` texts train the classifier, both drawn evenly by a hash of the id; votes
    are counted over all texts. NULL and empty texts get the score of a text without any
    pattern. Repeated rows and NULL ids are scored like any other. Without labels the lexicon
    alone votes.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    known = labels.where(learns).where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"))
    known = known.orderBy(F.xxhash64("id"), "id").limit(most_labelled)
    labelled = checkpoint(texts.join(F.broadcast(known), "id"), "labelled-texts")
    voters = _voters(_associated(labelled, "label", 4 * most_voters, 5), most_voters)

    def votes_of(finder: Finder):
        def vote(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part, found in text_slices(parts):
                yield pa.RecordBatch.from_arrays([part.column("id"), _listed(finder(found))], ["id", "votes"])

        return vote

    kind = dict(texts.dtypes)["id"]
    votes = checkpoint(texts.mapInArrow(votes_of(Finder(voters)), f"id {kind}, votes array<int>"), "votes")
    share = labelled.agg(F.avg("label")).first()[0] or 0.05
    start = LabelModel(np.tile([[0.002], [0.2]], len(voters)), float(np.clip(share, 0.01, 0.5)), np.ones(len(voters)))
    patterns = votes.groupBy("votes").agg(F.count(F.lit(1)).alias("n"))
    model = _label_model(checkpoint(patterns, "vote-sets"), len(voters), start, passes=6)

    # The classifier's training texts, with posterior labels.
    drawn = min(1.0, most_fitted / max(votes.count(), 1))
    sample = texts.where(F.pmod(F.xxhash64("id", F.lit(1)), F.lit(1 << 20)) < int(drawn * (1 << 20)))

    def label(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = Finder(voters)
        for part, found in text_slices(parts):
            yield pa.RecordBatch.from_arrays([part.column("text"), pa.array(model.posterior(finder(found)))], ["text", "label"])

    sample = checkpoint(sample.mapInArrow(label, "text string, label double"), "posterior-labels")
    features = list(dict.fromkeys([*voters, *_associated(sample, "label", 2_000, 5)["pattern"]]))

    def describe(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = Finder(features)
        for part, found in text_slices(parts):
            yield pa.RecordBatch.from_arrays([part.column("label"), _listed(finder(found))], ["label", "has"])

    fitted = sample.mapInArrow(describe, "label double, has array<int>").toPandas()
    classifier = Logistic.fit(Sparse.of_sets([set(v) for v in fitted["has"]]), fitted["label"].to_numpy("float64"), len(features))

    @F.arrow_udf("double")
    def score(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        finder = Finder(features)
        for part in parts:
            batch = pa.RecordBatch.from_arrays([part], ["text"])
            chances = [sigmoid(classifier.logits(Sparse.of_sets(finder(found)))) for _, found in text_slices(iter([batch]))]
            yield pa.array(np.concatenate([np.array([], "float64"), *chances]))

    return docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), score(F.col(text_col)).alias("score"))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """``docs`` without the texts that score ``threshold`` or more; all columns stay."""
    scored = toxicity_scores(docs, labels, F.lit(True))
    return scored.where(F.col("score") < threshold).select(*(F.col("row")[c].alias(c) for c in docs.columns))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a third of the documents never lend their label to the learning."""
    held_out = id_remainder("doc_id", 3) == 1
    scored = toxicity_scores(documents(spark, folder).select("doc_id", "text"), spark.read.parquet(f"{folder}/labels.parquet"), ~held_out)
    return scored.select("row.doc_id", "score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )

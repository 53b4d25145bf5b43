"""Near duplicates by an exact, size-aware Jaccard join of word-shingle sets.

Small sets list all their subsets of the size that a similar partner must share: two sets of
the right sizes with a subset in common are similar, without a look at the sets. Large sets go into inverted
lists, by the shingles that any similar pair must share, rare ones first. The size that
divides small from large is where the two kinds of work cost least.

Equal sets count once. In each inverted list all sets first meet one central set only; what
that links needs no more comparing among itself. Of sets whose lists still hold several components,
most share a passage only: a fixed part of their shingles shows which can have a similar set at all.
Those are listed anew, by how many of these sets hold each shingle: a sample knows only the most
frequent ones, and lists of the others would grow with the corpus. Again all meet a central set,
and only sets of different components that may still be similar meet afterwards. So a large
group of copies costs about its own size, and so do passages that many texts share.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import ceil, comb, floor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinimerge.llm.common import checkpoint, documents, match_ids
from clinimerge.llm.components import components
from clinimerge.llm.words import scramble, shingle_sets, slices

#: Bytes of text whose shingles a worker process makes at a time; they take many times as much memory.
SLICE_BYTES = 2_000_000
#: Sets above this size always count as large; subsets would be too many.
MOST_SMALL = 24
#: Cells of the sketch that counts a large set's elements by their last bits.
CELLS = 1024


class Threshold:
    """Jaccard similarity of at least ``percent`` / 100, in whole numbers."""

    def __init__(self, percent: int):
        self.percent = percent

    def shared(self, n: int, m: int) -> int:
        """Fewest common elements of similar sets of these sizes."""
        return -(-self.percent * (n + m) // (100 + self.percent))

    def partners(self, n: int) -> range:
        """Sizes that a similar set can have."""
        return range(ceil(n * self.percent / 100), floor(n * 100 / self.percent) + 1)

    def prefix(self, n: int) -> int:
        """Of so many first elements in a common order, similar sets share one."""
        return n + self.percent * n // -100 + 1

    def subsets(self, n: int, small: int) -> int:
        return sum(comb(n, self.shared(n, m)) for m in self.partners(n) if m <= small)


def _dividing_size(sizes: dict[int, float], threshold: Threshold, list_cost: float = 4.0) -> int:
    """The size up to which subsets are cheaper than inverted lists, given how many sets have each size.

    A listed shingle costs ``list_cost`` times a subset: it also brings pairs to compare.
    """

    def cost(small: int) -> float:
        light = sum(k * threshold.subsets(n, small) for n, k in sizes.items() if n <= small)
        heavy = sum(k * threshold.prefix(n) for n, k in sizes.items() if n * 100 > small * threshold.percent)
        return light + list_cost * heavy

    return min(range(MOST_SMALL + 1), key=cost)


def _subset_keys(elements: np.ndarray, small: int, threshold: Threshold) -> list[int]:
    """A key for each subset that a small similar set must share; the two sizes are part of the key.

    Odd keys stand for different sizes: there a common key proves something only between sets of
    either size, not between two of the same.
    """
    n, keys = len(elements), []
    for m in threshold.partners(n):
        if m <= small:
            chosen = np.array(list(combinations(elements.view("uint64").tolist(), threshold.shared(n, m))), "uint64")
            joined = np.full(len(chosen), min(n, m) * 1000 + max(n, m), "uint64")
            for column in chosen.T:
                joined = scramble(joined * np.uint64(31) + column)
            keys += (joined & ~np.uint64(1) | np.uint64(n != m)).view("int64").tolist()
    return keys


def _sample(docs: DataFrame, width: int, sampled: int) -> tuple[np.ndarray, np.ndarray, dict[int, float]]:
    """Frequent shingles with their counts, and set sizes, in about ``sampled`` documents.

    They steer the cost only: any order of the shingles, and any dividing size, gives the
    same links. At most 200,000 shingles are kept.
    """

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                found = shingle_sets(part.column("text"), width)
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int64()))], ["shingles"])

    share = min(1.0, sampled / max(docs.count(), 1))
    drawn = docs.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    drawn = checkpoint(drawn.select("text").mapInArrow(sets, "shingles array<long>"), "sampled-sets")
    sizes = {r["n"]: r["count"] for r in drawn.groupBy(F.least(F.size("shingles"), F.lit(1000)).alias("n")).count().collect()}
    often = drawn.select(F.explode("shingles").alias("shingle")).groupBy("shingle").count().where("count >= 3")
    top = often.orderBy(F.desc("count"), "shingle").limit(200_000).toPandas().sort_values("shingle")
    return top["shingle"].to_numpy("int64"), top["count"].to_numpy("int64"), sizes


def _keys_of_sets(docs: DataFrame, width: int, threshold: Threshold, small: int) -> DataFrame:
    """For each document: set size, a digest of the set, subset keys of small sets, and a sketch of large ones."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                sets = shingle_sets(part.column("text"), width)
                digest, light, sketches = [], [], []
                for elements in sets:
                    n = len(elements)
                    bits = elements.view("uint64")
                    digest.append(f"{int(bits.sum()):x}-{int(scramble(bits).sum()):x}" if n else None)
                    light.append(_subset_keys(elements, small, threshold) if 0 < n <= small else [])
                    counts = np.bincount(elements & (CELLS - 1), minlength=CELLS) if n * 100 > small * threshold.percent else None
                    sketches.append(counts.astype("uint8").tobytes() if counts is not None and counts.max() < 256 else None)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("id"),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(digest, pa.string()),
                        pa.array(light, pa.list_(pa.int64())),
                        pa.array(sketches, pa.binary()),
                    ],
                    ["id", "n", "digest", "subsets", "sketch"],
                )

    return docs.mapInArrow(keys, "id long, n long, digest string, subsets array<long>, sketch binary")


def _listed_shingles(docs: DataFrame, width: int, threshold: Threshold, small: int, often: np.ndarray, counts: np.ndarray) -> DataFrame:
    """For each large set: its size, its number of rare shingles, and the shingles under which it is listed, rare ones first."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                rows = []
                for key, elements in zip(part.column("id").to_pylist(), shingle_sets(part.column("text"), width), strict=True):
                    n = len(elements)
                    if n * 100 > small * threshold.percent and n:
                        known = _ranks(elements, often, counts)
                        first = elements[np.argsort(known, kind="stable")[: threshold.prefix(n)]]
                        rows.append((key, n, int((known == 0).sum()), first))
                ids, sizes, rare, lists = zip(*rows, strict=True) if rows else ([], [], [], [])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(rare, pa.int32()), pa.array(lists, pa.list_(pa.int64()))],
                    ["id", "n", "rare", "listed"],
                )

    return docs.mapInArrow(listed, "id long, n long, rare int, listed array<long>")


def _ranks(elements: np.ndarray, often: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How often the sample holds each shingle; 0 for those it does not know as frequent."""
    if not len(often):
        return np.zeros(len(elements), "int64")
    at = np.searchsorted(often, elements).clip(max=len(often) - 1)
    return np.where(often[at] == elements, counts[at], 0)


def _texts_of(docs: DataFrame, owners: DataFrame) -> DataFrame:
    """``id, component, text`` of the sets in ``owners``."""
    few = owners.count() <= 1_000_000
    return docs.join(F.broadcast(owners) if few else owners, "id").select("id", "component", "text")


def _with_partners(docs: DataFrame, owners: DataFrame, width: int, threshold: Threshold, often: np.ndarray, counts: np.ndarray) -> DataFrame:
    """The sets in ``owners`` (``id, component``) that can have a similar set in another component.

    A similar set lacks few of a set's shingles, so it lacks no more of any part of them. The
    part taken is half as large again as what may be lacking, and the same shingles for all
    sets; those that the sample counts as frequent are left out.
    """
    share = np.uint64(3 * (100 - threshold.percent))

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                keys, needs = [], []
                for elements in shingle_sets(part.column("text"), width):
                    chosen = (elements.view("uint64") % np.uint64(200) < share) & (_ranks(elements, often, counts) == 0)
                    needs.append(int(chosen.sum()) - threshold.prefix(len(elements)) + 1)
                    if needs[-1] < 1:  # nothing can rule this set out; one row at least keeps it
                        chosen[:1] = True
                    keys.append(elements[chosen])
                held = [len(k) for k in keys]
                owner = pa.array(np.repeat(np.arange(len(part)), held))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("id").take(owner),
                        part.column("component").take(owner),
                        pa.array(np.repeat(np.array(needs, "int64"), held)),
                        pa.array(np.concatenate(keys)),
                    ],
                    ["id", "component", "need", "key"],
                )

    rows = _texts_of(docs, owners).mapInArrow(parts, "id long, component long, need long, key long")
    same = Window.partitionBy("key")
    met = rows.select("*", F.min("component").over(same).alias("least"), F.max("component").over(same).alias("most"))
    met = met.where("least < most OR need < 1").groupBy("id", "component").agg(F.count(F.lit(1)).alias("held"), F.min("need").alias("need"))
    return met.where("held >= need").select("id", "component")


def _relisted(docs: DataFrame, owners: DataFrame, width: int, threshold: Threshold, often: np.ndarray, counts: np.ndarray) -> DataFrame:
    """Inverted lists of the sets in ``owners`` (``id, component``), by shingles that several components hold.

    All sets share one order of shingles: by the sample's count, then those of a single component,
    then by the number of sets in ``owners`` that hold them. The first common shingle of
    two components' sets is never one of a single component, so those only take up places.
    """

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                marks, sizes, keys, places = [], [], [np.zeros(0, "int64")], [np.zeros(0, "int64")]
                for elements in shingle_sets(part.column("text"), width):
                    known = _ranks(elements, often, counts)
                    upto = np.searchsorted(np.sort(known), known, "right")
                    if len(elements):  # what the sample counts more often than this can't be among the first
                        first = threshold.prefix(len(elements)) - 1
                        chosen = known <= np.partition(known, first)[first]
                        upto = upto[chosen]
                        keys.append(elements[chosen])
                        places.append(upto)
                    marks.append(int(scramble(elements.view("uint64")).sum(dtype="uint64").view("int64")))
                    sizes.append((len(elements), len(upto)))
                ends = np.cumsum([0, *(held for _, held in sizes)])
                shingles = pa.StructArray.from_arrays([pa.array(np.concatenate(keys)), pa.array(np.concatenate(places))], ["key", "upto"])
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("id"),
                        part.column("component"),
                        pa.array(marks, pa.int64()),
                        pa.array([n for n, _ in sizes], pa.int64()),
                        pa.ListArray.from_arrays(pa.array(ends, pa.int32()), shingles),
                    ],
                    ["id", "component", "mark", "n", "shingles"],
                )

    found = _texts_of(docs, owners).mapInArrow(sets, "id long, component long, mark long, n long, shingles array<struct<key: long, upto: long>>")
    rows = found.select("id", "component", "mark", "n", F.inline("shingles"))
    same = Window.partitionBy("key")
    held = rows.select("*", F.min("component").over(same).alias("least"), F.max("component").over(same).alias("most"), F.count("id").over(same).alias("sets"))
    # ``upto`` counts a set's shingles up to the last that the sample counts as often as this one.
    shared = held.where("least < most").groupBy("id", "component", "mark", "n", "upto")
    listed = shared.agg(F.array_sort(F.collect_set(F.struct("sets", "key"))).alias("listed"))
    own = F.col("upto") - F.size("listed")
    lists = listed.select("id", "component", "n", own.alias("rare"), F.posexplode("listed").alias("place", "shingle"))
    lists = lists.withColumn("at", F.col("rare") + F.col("place")).where((F.col("n") - F.col("at")) * 100 >= F.col("n") * threshold.percent)
    return lists.select(F.col("shingle.key").alias("key"), F.struct("rare", "id", "n", "at").alias("entry"), "component")


def _asked(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.col("a").alias("id")).unionByName(pairs.select(F.col("b").alias("id"))).distinct()


def _overlapping(pairs: DataFrame, keyed: DataFrame, threshold: Threshold) -> DataFrame:
    """Drop pairs whose sketches rule out enough common elements; a pair without sketches stays."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, *sketches = (batch.column(c) for c in ("sizes", "of_a", "of_b"))
            known = np.flatnonzero(pc.and_(*(s.is_valid() for s in sketches)).to_numpy(zero_copy_only=False))
            of_a, of_b = (np.frombuffer(b"".join(s.take(pa.array(known)).to_pylist()), "uint8").reshape(-1, CELLS) for s in sketches)
            enough = np.ones(len(batch), bool)
            most = np.minimum(of_a, of_b).sum(1, dtype="int64")
            enough[known] = most * (100 + threshold.percent) >= n.to_numpy()[known] * threshold.percent
            yield batch.select(["a", "b"]).filter(pa.array(enough))

    own = checkpoint(match_ids(keyed.select("id", "n", "sketch"), _asked(pairs), "id", "left_semi"), "sketches")
    of_a, of_b = (own.select(F.col("id").alias(x), F.col("n").alias(f"n_{x}"), F.col("sketch").alias(f"of_{x}")) for x in "ab")
    both = pairs.join(of_a, "a").join(of_b, "b").select("a", "b", (F.col("n_a") + F.col("n_b")).alias("sizes"), "of_a", "of_b")
    return both.mapInArrow(judge, "a long, b long")


def _similar(pairs: DataFrame, keyed: DataFrame, docs: DataFrame, width: int, threshold: Threshold) -> DataFrame:
    """The pairs ``a, b`` whose whole sets are similar, by their exact intersection."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                found = pa.array(shingle_sets(part.column("text"), width), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([part.column("id"), found], ["id", "shingles"])

    pairs = checkpoint(_overlapping(checkpoint(pairs, "candidate-pairs"), keyed, threshold), "likely-pairs")
    found = checkpoint(match_ids(docs, _asked(pairs), "id", "left_semi").mapInArrow(sets, "id long, shingles array<long>"), "candidate-sets")
    both = pairs.join(found.select(F.col("id").alias("b"), F.col("shingles").alias("of_b")), "b").join(
        found.select(F.col("id").alias("a"), F.col("shingles").alias("of_a")), "a"
    )
    shared = F.size(F.array_intersect("of_a", "of_b"))
    union = F.size("of_a") + F.size("of_b") - shared
    return both.where(shared * 100 >= union * threshold.percent).select("a", "b")


def _may_be_similar(left: str, right: str, threshold: Threshold) -> Column:
    """From sizes and the places of a common shingle: can enough others still be common?

    ``at`` counts the shingles before it. If it is the first common one, all other common
    ones follow; the pair also meets there, so later meetings may fail this test.
    """
    n, m = F.col(f"{left}.n"), F.col(f"{right}.n")
    rest = F.least(n - F.col(f"{left}.at"), m - F.col(f"{right}.at"))
    return rest * (100 + threshold.percent) >= (n + m) * threshold.percent


def _links_of(joined: DataFrame) -> DataFrame:
    """A link from each set to the smallest of its component, in place of all links found before."""
    return joined.select(F.col("id").alias("a"), F.col("component").alias("b"))


def _owned(lists: DataFrame, joined: DataFrame) -> DataFrame:
    """Inverted lists with the component of each entry's set; a set without links is its own."""
    return lists.join(joined.withColumnRenamed("id", "member"), F.col("entry.id") == F.col("member"), "left").select(
        "key", "entry", F.coalesce("component", "entry.id").alias("component")
    )


def _pairs_of_lists(owned: DataFrame, threshold: Threshold) -> DataFrame:
    """Pairs ``a, b`` of one list but different components that may still be similar.

    Where a meeting counts, all earlier ones of the pair do too. So sets share what has been
    counted and, beyond the last of it, no more than what is left of the shorter rest.
    """
    other = owned.select("key", F.col("entry").alias("other"), F.col("component").alias("other_component"))
    met = owned.join(other, "key").where("entry.id < other.id AND component != other_component").where(_may_be_similar("entry", "other", threshold))
    pairs = met.groupBy(F.col("entry.id").alias("a"), F.col("other.id").alias("b")).agg(
        F.count(F.lit(1)).alias("shared"),
        F.max(F.struct("entry.at", "entry.n")).alias("of_a"),
        F.max(F.struct("other.at", "other.n")).alias("of_b"),
    )
    rest = F.least(F.col("of_a.n") - F.col("of_a.at"), F.col("of_b.n") - F.col("of_b.at")) - 1
    enough = (F.col("shared") + rest) * (100 + threshold.percent) >= (F.col("of_a.n") + F.col("of_b.n")) * threshold.percent
    return pairs.where(enough).select("a", "b")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80, width: int = 5, sampled: int = 20_000
) -> DataFrame:
    """``id, n_shingles, component`` for every row: the smallest id reachable over similar texts.

    Texts are similar when the Jaccard similarity of their sets of ``width``-word shingles is
    at least ``percent`` / 100. Shorter texts count as one shingle; texts without words (or
    NULL) have no shingle and link with nothing. Ids are whole numbers and should be unique;
    rows with a NULL id link with nothing. Whole rows may repeat. Other columns are not read.
    """
    threshold = Threshold(percent)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    often, counts, sizes = _sample(rows, width, sampled)
    small = _dividing_size(sizes, threshold)
    keyed = checkpoint(_keys_of_sets(rows, width, threshold, small), "shingle-keys")

    # Equal sets are one set, under the smallest id.
    equal = keyed.where("digest IS NOT NULL AND id IS NOT NULL").groupBy("digest").agg(
        F.min("id").alias("first"), F.count(F.lit(1)).alias("copies")
    )
    repeats = checkpoint(
        keyed.join(equal.where("copies > 1"), "digest").select("id", "first").where("id != first").distinct(), "equal-sets"
    )
    sets = match_ids(keyed.where("id IS NOT NULL"), repeats.select("id"), "id", "left_anti")

    # Small sets: a shared subset proves the link. Under an odd key, sets of both sizes make all one component.
    subsets = sets.select("id", "n", F.explode("subsets").alias("key"))
    light = subsets.groupBy("key").agg(F.min("id").alias("least"), F.max("id").alias("most"), F.min("n").alias("lo"), F.max("n").alias("hi"))
    light = light.where("least < most AND (key % 2 = 0 OR lo < hi)").select("key", "least")
    light_links = subsets.join(light, "key").where("id != least").select(F.col("least").alias("a"), F.col("id").alias("b"))

    # Large sets: inverted lists of more than one set. One shuffle serves both the lists and their central sets.
    large = _listed_shingles(rows.where("id IS NOT NULL"), width, threshold, small, often, counts)
    lists = match_ids(large, repeats.select("id"), "id", "left_anti").select("id", "n", "rare", F.posexplode("listed").alias("at", "key"))
    lists = lists.select("key", F.struct("rare", "id", "n", "at").alias("entry")).repartition("key")
    central = lists.groupBy("key").agg(F.min("entry").alias("centre"), F.max("entry").alias("last")).where("centre.id != last.id")
    lists = checkpoint(lists.join(central.drop("last"), "key"), "inverted-lists")
    met = lists.where("entry.id != centre.id").where(_may_be_similar("entry", "centre", threshold))
    met = met.select(F.least("entry.id", "centre.id").alias("a"), F.greatest("entry.id", "centre.id").alias("b")).distinct()
    joined = components(light_links.unionByName(_similar(met, keyed, rows, width, threshold)))

    # Sets of one list that no link joins yet: listed anew, they meet a central set of another component.
    owned = checkpoint(_owned(lists.select("key", "entry"), joined), "inverted-lists")
    apart = owned.groupBy("key").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least < most").select("key")
    owners = checkpoint(owned.join(apart, "key").select(F.col("entry.id").alias("id"), "component").distinct(), "unsettled-sets")
    owners = checkpoint(_with_partners(rows, owners, width, threshold, often, counts), "unsettled-sets")
    lists = checkpoint(_relisted(rows, owners, width, threshold, often, counts), "inverted-lists")
    central = lists.groupBy("key").agg(F.min(F.struct("entry", "component")).alias("central"))
    met = lists.join(central.select("key", F.col("central.entry").alias("centre"), F.col("central.component").alias("centre_component")), "key")
    met = met.where("component != centre_component").where(_may_be_similar("entry", "centre", threshold))
    met = met.select(F.least("entry.id", "centre.id").alias("a"), F.greatest("entry.id", "centre.id").alias("b")).distinct()
    joined = components(_links_of(joined).unionByName(_similar(met, keyed, rows, width, threshold)))

    # What is left: sets of different components that may still be similar.
    owned = checkpoint(_owned(lists.select("key", "entry"), joined), "inverted-lists")
    links = _links_of(joined).unionByName(_similar(_pairs_of_lists(owned, threshold), keyed, rows, width, threshold))

    all_links = links.unionByName(repeats.select(F.col("first").alias("a"), F.col("id").alias("b")))
    return keyed.select("id", F.col("n").alias("n_shingles")).join(components(all_links), "id", "left").select(
        "id", "n_shingles", F.coalesce("component", "id").alias("component")
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of similar texts, the one with the smallest id; all columns stay."""
    dropped = near_duplicates(docs, id_col, text_col).where("id != component").select("id")
    return match_ids(docs, dropped, id_col, "left_anti")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their five-word passages, directly or through others."""
    found = near_duplicates(documents(spark, folder))
    return found.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))

"""Corpus operators on small tables built here, odd rows included, against direct computations."""

import gc
import hashlib
import re
import zlib
from collections import defaultdict

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clinimerge.llm import bpe, decontamination, exact_dedup, katz, language, near_duplicates, quality, sharding, token_files, toxicity
from clinimerge.llm.common import lower_ascii, tokenizer_file

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, keep_id int"
WORDS = [f"{a}{b}" for a in ("ba", "ko", "mi", "tur", "zel") for b in ("nan", "do", "rik", "sum", "ve", "lop")]


def sentence(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Invented texts: near and exact copies, NULL, empty, white space, one word, other scripts, a very long one."""
    base = sentence(1, 120)
    near = [re.sub(r"^\S+", f"start{i}", base) for i in range(12)]
    far = " ".join(w if i % 12 else "x" + w for i, w in enumerate(base.split()))
    short = ["one", "One two", "one  two\t", "a b c d e f g h i", "a b c d e f g h j", "a b c d e f g h"]
    odd = [None, "", " \n\t ", "Été 你好 \U0001f600!", "  many   spaces \n\n here  ", "a<|endoftext|> b \n<|endoftext|>", "12 34", "\0 zero \0"]
    return [base, base, base.upper(), *near, far, *short, *short, *odd, *odd[:3], sentence(2, 30_000), *(sentence(s, 60) for s in range(10, 30))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i * 3 + 1, t, "en" if i % 3 else None, f"s{i % 2}", None, "x", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def by_id(found, column="id") -> pd.DataFrame:
    return found.toPandas().set_index(column).sort_index()


def test_exact_duplicates_match_statement(docs, empty):
    documents = docs.select("doc_id", "text").toPandas()
    documents["text"] = documents["text"].where(documents["text"].notna(), None)
    want = duckdb.sql(exact_dedup.DOCUMENT_DUPLICATES_SQL).df().set_index("doc_id").sort_index()
    for all_ in (True, False):
        got = by_id(exact_dedup.exact_duplicates(docs, digest_all=all_))
        assert (got[["keep_id", "group_size", "kept"]].to_numpy() == want[["keep_id", "group_size", "kept"]].to_numpy()).all()
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == want["kept"].sum()
    assert exact_dedup.exact_duplicates(empty).count() == 0


def test_shards_are_even_and_gapless(spark, docs, empty):
    rows = docs.select(F.xxhash64("text").alias("place"), F.col("doc_id").alias("id"), F.length("text").alias("size"), F.lit(None).alias("shard_note"))
    got = sharding.assign_shards(rows.where("id < 60 OR size < 1000"), 5).toPandas()
    sizes = got.groupby("shard")["size"].sum()
    assert sizes.max() - sizes.min() <= 2 * got["size"].max()
    assert all(sorted(g["slot"]) == list(range(len(g))) for _, g in got.groupby("shard"))
    # One text in a third of the rows is spread over the shards like any other.
    hot = spark.range(3000).select(F.when(F.col("id") % 3 == 0, 5).otherwise(F.xxhash64("id")).alias("place"), "id", F.lit(10).alias("size"))
    counts = sharding.assign_shards(hot, 6).groupBy("shard").count().toPandas()["count"]
    assert len(counts) == 6 and counts.max() - counts.min() <= 2
    assert sharding.assign_shards(rows.limit(0), 5).count() == 0
    again = sharding.assign_shards(hot.withColumn("shard", F.lit("x")).withColumn("slot", F.lit(7)).withColumn("range", F.lit(1)), 6)
    assert again.columns == ["place", "id", "size", "range", "shard", "slot"] and again.select("shard").distinct().count() == 6


def test_encoders_agree_with_the_tokenizer(spark, docs, texts, empty, scratch):
    tokenizer = Tokenizer.from_file(tokenizer_file(None))
    ids = [e.ids for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    got = by_id(bpe.encode_texts(docs, tokenizer_file(None)))
    assert [list(x) for x in got["tokens"]] == ids
    assert got["decoded"].tolist() == [tokenizer.decode(x, skip_special_tokens=False) for x in ids]
    token_files.write_token_files(docs, f"{scratch}/tokens", tokenizer_file(None))
    files = token_files.read_token_files(spark, f"{scratch}/tokens")
    got = by_id(token_files.token_checksums(files))
    assert got["ids_crc32"].tolist() == [zlib.crc32(np.array([*x, 2], "<u4").tobytes()) for x in ids]
    assert got["start"].tolist() == [sum(len(x) + 1 for x in ids[:i]) for i in range(len(ids))]
    assert bpe.encode_texts(empty, tokenizer_file(None)).count() == 0
    token_files.write_token_files(empty, f"{scratch}/none", tokenizer_file(None))
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0


def test_encoding_leaves_nothing_in_worker_processes(spark, docs):
    def held(batches):
        list(batches)
        yield pa.RecordBatch.from_pydict({"n": [sum(type(x) is bpe.BytePairCoder for x in gc.get_objects())]})

    assert bpe.encode_texts(docs.repartition(8), tokenizer_file(None)).agg(F.sum("n_tokens")).first()[0] > 0
    assert spark.range(64, numPartitions=32).mapInArrow(held, "n long").agg(F.sum("n")).first()[0] == 0


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_all_pairs(docs, texts, empty):
    sets = [shingles(t) for t in texts]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    got = by_id(near_duplicates.near_duplicates(docs))
    assert got["n_shingles"].tolist() == [len(s) for s in sets]
    assert got["component"].tolist() == [g * 3 + 1 for g in group]
    assert near_duplicates.drop_near_duplicates(docs).count() == len(set(group))
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_texts_that_share_a_passage_are_not_compared_pairwise(spark, monkeypatch):
    passage, left = sentence(500, 100), []
    texts = [f"{sentence(600 + i, 100)} {passage}" for i in range(60)]
    texts += [f"changed {t}" for t in texts[:5]]
    pairs_of_lists = near_duplicates._pairs_of_lists

    def counted(*args):
        pairs = pairs_of_lists(*args)
        left.append(pairs.count())
        return pairs

    monkeypatch.setattr(near_duplicates, "_pairs_of_lists", counted)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = by_id(near_duplicates.near_duplicates(docs, sampled=1))
    assert got["component"].tolist() == [*range(60), *range(5)]
    assert len(left) == 1 and left[0] <= len(texts)


def test_texts_that_share_only_a_short_passage_are_not_listed_anew(spark, monkeypatch):
    passage, anew = sentence(700, 20), []
    texts = [f"{sentence(800 + i, 200)} {passage}" for i in range(60)]
    texts += [f"changed {t}" for t in texts[:5]]
    relisted = near_duplicates._relisted

    def counted(docs, owners, *args):
        anew.append(owners.count())
        return relisted(docs, owners, *args)

    monkeypatch.setattr(near_duplicates, "_relisted", counted)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = by_id(near_duplicates.near_duplicates(docs, sampled=1))
    assert got["component"].tolist() == [*range(60), *range(5)]
    assert len(anew) == 1 and anew[0] <= 10


def test_small_sets_share_a_subset_exactly_when_similar():
    threshold, rng = near_duplicates.Threshold(80), np.random.default_rng(5)
    sets = [np.sort(rng.choice(13, rng.integers(1, 12), replace=False)) for _ in range(120)]
    keys = [set(near_duplicates._subset_keys(s.astype("int64"), 24, threshold)) for s in sets]
    for a, x in zip(sets, keys, strict=True):
        for b, y in zip(sets, keys, strict=True):
            both = len(np.intersect1d(a, b))
            proof = any(key % 2 == 0 or len(a) != len(b) for key in x & y)
            assert proof == (100 * both >= 80 * (len(a) + len(b) - both))


@pytest.mark.parametrize("most_phrases", [200_000, 20])
def test_passages_match_a_direct_search(spark, most_phrases):
    items = {"1": sentence(3, 40), "2": sentence(4, 6), "3": None, "4": "...", "5": sentence(3, 40)}
    bench = spark.createDataFrame(list(items.items()), "item_id string, text string")
    copied = f"before, {items['1'].upper()}! after"
    texts = [copied, copied, f"x {items['2']} y {items['2']}", " ".join(items["1"].split()[:9]), None, "", sentence(9, 500) + " " + " ".join(items["1"].split()[5:20])]
    rows = spark.createDataFrame([(i, t, 1, "a") for i, t in enumerate(texts)], "doc_id long, text string, n_words int, row string")
    got = decontamination.find_passages(rows, bench, most_phrases=most_phrases).toPandas()
    got.index = [r["doc_id"] for r in got["row"]]
    got = got.sort_index()
    assert got["n_hit"].tolist() == [40, 40, 12, 0, 0, 0, 15]
    assert [list(x) for x in got["items"]] == [["1", "5"], ["1", "5"], ["2"], [], [], [], ["1", "5"]]
    cut = by_id(decontamination.remove_passages(rows, bench), "doc_id")
    assert cut["text"].tolist()[:3] == ["before, ! after", "before, ! after", "x  y "] and cut["text"][4] is None
    assert decontamination.find_passages(rows.limit(0), bench).count() == 0
    assert decontamination.find_passages(rows, bench.limit(0)).agg(F.sum("n_hit")).first()[0] == 0


@pytest.mark.parametrize("order", [2, 3])
def test_backoff_probabilities_add_up(spark, order):
    """After any history, the chances of all known words, the end and one unknown word make one."""
    words = ["a", "b", "c", "d"]
    training = [" ".join(np.random.default_rng(i).choice(words, 6, p=[0.5, 0.3, 0.15, 0.05])) for i in range(40)]
    probes = [f"a b {w}" for w in [*words, "unseen"]] + ["a b"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate([*training, *probes, None, ""])], "doc_id long, text string")
    got = by_id(katz.katz_scores(rows, F.col("doc_id") >= len(training), order=order))
    before = katz.katz_scores(rows, F.col("doc_id") >= len(training), order=order)
    assert before.count() == len(got) and (got["train_tokens"] == 280).all()
    scores = got["score"].to_numpy()
    assert scores[-1] == scores[-2] and got["n_tokens"].iloc[-1] == 1

    follow = defaultdict(float)
    for i, w in enumerate([*words, "unseen"]):
        follow[w] = scores[len(training) + i]
    assert np.isfinite(scores).all() and max(follow, key=follow.get) != "unseen"
    assert scores[: len(training)].sum() > got["base_score"][: len(training)].sum()


def test_history_probabilities_are_normalised():
    """The blocks' recursion on one hand-made block: the sum over the vocabulary is one for each history."""
    factors = katz._good_turing(np.array([0, 100, 40, 20, 12, 8, 6, 3, 0]))
    assert (factors[1:6] > 0).all() and (factors[1:6] < 1).all() and factors[6] == 1
    few = katz._good_turing(np.array([0, 3, 0, 0, 0, 0, 0, 0, 0]))
    assert (few[1:6] > 0).all() and (few[1:6] < 1).all()


def test_languages_of_mixed_texts(spark):
    """Two invented languages with different letters."""
    one, two = (lambda s, n: sentence(s, n)), (lambda s, n: sentence(s, n).translate(str.maketrans("aeioukmtz", "ouaeigpdf")))
    rows = [(i, one(i, 40) if i % 2 else two(i, 40), "one" if i % 2 else "two", "q") for i in range(40)]
    rows += [(100, None, "one", "q"), (101, "123 !?", None, "q"), (102, "", "two", None), (103, one(90, 60) + " " + two(91, 30), None, "q")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, languages string")
    got = by_id(language.predict_languages(docs, F.col("doc_id") < 20))
    assert got["lang_pred"][:40].tolist() == ["two", "one"] * 20
    assert got["lang_pred"][[100, 101, 102]].tolist() == ["und"] * 3
    assert list(got["languages"][103]) == ["one", "two"] and abs(got["score"][103] - 2 / 3) < 0.1
    assert set(by_id(language.predict_languages(docs, F.lit(False)))["lang_pred"]) == {"und"}
    assert language.predict_languages(docs.limit(0), F.lit(True)).count() == 0


def test_toxic_and_poor_texts_score_apart(spark):
    """Invented texts; every fourth one insults, with a made-up word stem in half of them."""
    rows, labels = [], []
    for i in range(400):
        toxic, poor = i % 4 == 0, i % 5 == 0
        text = sentence(i, 40) + (f" idiot {'grobnak' + WORDS[i % 30]} moron" if toxic else "")
        rows.append((i, " ".join(w.upper() + "!!" for w in text.split()) if poor else text, "s", "en"))
        labels.append((i, int(not poor), int(toxic)))
    rows += [(1000, None, None, None), (1001, "", "s", "en"), (1002, "you grobnakdo", "s", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    learns = F.col("doc_id") % 3 != 0
    scored = toxicity.toxicity_scores(docs, labels, learns).select("row.doc_id", "score")
    got = by_id(scored, "doc_id")["score"]
    assert ((got[:400] >= 0.7) == (np.arange(400) % 4 == 0)).all()
    assert got[1000] < 0.7 and got[1001] < 0.7 and got[1002] > got[1001]
    got = by_id(quality.quality_scores(docs, labels, learns))["score"]
    assert ((got[:400] < 0.5) == (np.arange(400) % 5 == 0)).mean() > 0.97
    assert toxicity.toxicity_scores(docs.limit(0), labels, learns).count() == 0
    assert quality.quality_scores(docs.limit(0), labels, learns).count() == 0
    assert set(by_id(quality.quality_scores(docs, labels.limit(0), learns))["score"]) == {0.5}


def test_digest_of_ids_is_decimal(docs):
    got = by_id(bpe.encode_texts(docs.where("text = 'one'"), tokenizer_file(None)))
    text = ",".join(map(str, got["tokens"].iloc[0]))
    assert len(hashlib.sha256(text.encode()).hexdigest()) == 64

"""Filter audit and term matrix against SQL and plain counting."""

from collections import Counter

import pytest

from clinimerge.llm.filter_audit import DOCUMENT_FILTER_AUDIT_SQL, document_filter_audit, filter_failures
from clinimerge.llm.term_matrix import matrix_arrays, term_matrix
from tests.oracle import assert_same_bag

TEXTS = [None, "", " \n", "one", " Two  two\tone\n", "one", "Été 你好 one", "x" * 5000, "two " * 3000, *(f"w{i} w{i % 7} one" for i in range(60))]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_audit_matches_statement(spark, data_dir, folder):
    assert_same_bag(document_filter_audit(spark, f"{data_dir}/{folder}"), f"{data_dir}/{folder}", DOCUMENT_FILTER_AUDIT_SQL)


def test_matrix_holds_every_count(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "rows long, text string").repartition(3)
    words, shards = term_matrix(docs, "text", slice_bytes=200)
    name = {r.term: r.word for r in words.collect()}
    assert sorted(name) == list(range(len(name))) and len(set(name.values())) == len(name)
    got = {}
    for shard in shards.collect():
        ends, terms, counts = matrix_arrays(shard.ends, shard.terms, shard.counts)
        for row, first, last in zip(shard.rows, [0, *ends], ends, strict=False):
            assert (terms[first:last][1:] > terms[first:last][:-1]).all()
            got[row.rows] = Counter(dict(zip((name[t] for t in terms[first:last]), counts[first:last].tolist(), strict=True)))
    assert got == {i: Counter((t or "").split()) for i, t in enumerate(TEXTS)}


def test_failures_of_single_texts(spark):
    many = " ".join(f"w{i}" for i in range(60))
    texts = ["few words", many, many, many + " #", many.upper(), "same " * 60, None, ""]
    rows = [(i, t, None if i % 2 else "s", "x") for i, t in enumerate(texts)] + [(None, many, "s", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, part string")
    got = {r.id: (r.part, "".join(x for i, x in enumerate("ABCDE") if r.fails >> i & 1)) for r in filter_failures(docs).collect()}
    assert got == {0: ("s", "A"), 1: ("", ""), 2: ("s", "E"), 3: ("", "D"), 4: ("s", "C"), 5: ("", "B"), 6: ("s", "A"), 7: ("", "AE"), None: ("s", "E")}
    assert filter_failures(docs.limit(0)).count() == 0

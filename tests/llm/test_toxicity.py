"""Texts reach Python in small slices. The texts are made up for the test."""

import pyarrow as pa

from clinimerge.llm import toxicity


def test_texts_are_cut_into_slices_but_stay_whole():
    texts = ["a" * 700_000, None, "b" * 700_000, "c" * 3_000_000, "d"]
    parts = [found for _, found in toxicity.text_slices(iter([pa.RecordBatch.from_pydict({"text": texts})]))]
    assert len(parts) > 2 and [t for part in parts for t in part] == [t or "" for t in texts]

"""Helpers shared by the corpus operators."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinimerge.operators.common import checkpoint

__all__ = ["WORDS", "batches", "checkpoint", "match_ids", "documents", "id_remainder", "lower_ascii", "tokenizer_file", "unsigned_crc32"]

#: A word: anything between ASCII white space.
WORDS = re.compile(r"[^\x20\x09-\x0D]+")

_LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def lower_ascii(text: str) -> str:
    """Lower-case A-Z only; other letters stay as they are."""
    return text.lower() if text.isascii() else text.translate(_LOWER)


def id_remainder(id_col: str, modulus: int) -> Column:
    """Stable split of rows: CRC-32 of the id written as text, modulo ``modulus``."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % modulus


def unsigned_crc32(text_col: str) -> Column:
    """Unsigned CRC-32 of a text in UTF-8; NULL counts as empty."""
    return F.crc32(F.coalesce(F.col(text_col), F.lit("")).cast("binary"))


def match_ids(docs: DataFrame, ids: DataFrame, id_col: str, how: str, most_sent: int = 1_000_000) -> DataFrame:
    """``docs`` with (``left_semi``) or without (``left_anti``) the ids in the one column of ``ids``.

    Up to ``most_sent`` ids travel to the texts; of more, ids and texts meet in a shuffle.
    """
    ids = checkpoint(ids.toDF(id_col), "ids")
    return docs.join(F.broadcast(ids) if ids.count() <= most_sent else ids, id_col, how).select(*docs.columns)


def tokenizer_file(path: str | None, name: str = "byte_bpe_50k.json") -> str:
    """``path`` or the named file in the folder that TOKENIZER_DIR gives."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def batches(frames: Iterator[pd.DataFrame], text: str, chars: int) -> Iterator[pd.DataFrame]:
    """Cut Arrow batches so that each holds about ``chars`` characters; a longer text stands alone."""
    for frame in frames:
        sizes = frame[text].str.len().fillna(0).cumsum()
        for _, part in frame.groupby((sizes // chars).astype("int64"), sort=True):
            yield part.reset_index(drop=True)

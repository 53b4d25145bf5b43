"""Whole texts as arrays of word hashes and shingle sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

#: Odd multiplier of the polynomial that joins word hashes into shingle hashes.
MIX = np.uint64(0x9E3779B97F4A7C15)
#: Stands for a missing word where a text is shorter than a shingle.
NO_WORD = np.uint64(0x2545F4914F6CDD1D)


def slices(batch: pa.RecordBatch, text: str, chars: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each slice holds about ``chars`` bytes of text; a longer text stands alone."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False).cumsum()
    cuts = np.flatnonzero(np.diff(sizes // chars)) + 1
    for first, last in zip([0, *cuts], [*cuts, len(batch)], strict=True):
        if last > first:
            yield batch.slice(first, last - first)


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words between ASCII white space, with A-Z lower-cased, of whole texts (NULL: none).

    Returns the words' codes in text order, the number of words of each text, and the word
    behind each code.
    """
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    words = lists.flatten().dictionary_encode()
    codes = words.indices.to_numpy(zero_copy_only=False).astype("int64")
    owner = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    distinct = words.dictionary.to_numpy(zero_copy_only=False).astype(object)
    empty = np.flatnonzero(distinct == "")
    if len(empty):  # white space at the ends of a text
        real = codes != empty[0]
        codes, owner = codes[real], owner[real]
    return codes, np.bincount(owner, minlength=len(texts)), distinct


def word_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """As :func:`split_words`, with a 64-bit hash in place of each distinct word."""
    codes, counts, words = split_words(texts)
    return codes, counts, pd.util.hash_array(words, categorize=False) if len(words) else np.array([], "uint64")


def scramble(keys: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit keys (the finisher of a public integer hash)."""
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


def shingle_sets(texts: pa.Array, width: int = 5) -> list[np.ndarray]:
    """Sorted distinct hashes (int64) of each text's ``width``-word shingles.

    A text of fewer words gives its whole sequence as one shingle; one without words, none.
    """
    codes, counts, hashes = word_codes(texts)
    ends = counts.cumsum()
    words = np.append(hashes[codes], np.full(width, NO_WORD))
    joined = np.zeros(len(codes), "uint64")
    for offset in range(width):
        joined = joined * MIX + words[offset : offset + len(codes)]
    joined = scramble(joined).view("int64")
    sets = []
    for end, count in zip(ends.tolist(), counts.tolist(), strict=True):
        if count >= width:
            sets.append(np.unique(joined[end - count : end - width + 1]))
        elif count:
            whole = np.zeros(1, "uint64")
            for word in [*words[end - count : end], *[NO_WORD] * (width - count)]:
                whole = whole * MIX + word
            sets.append(scramble(whole).view("int64"))
        else:
            sets.append(joined[:0])
    return sets

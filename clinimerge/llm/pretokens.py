"""Where a byte-level BPE tokenizer may never merge: cutting texts into independent pieces."""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

#: Unicode white space, as the tokenizer's split pattern understands it.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

#: The split pattern of byte-level BPE vocabularies: contractions, words, numbers, signs, white space.
PRETOKENS = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)

#: A space inside a longer run of white space.
_INSIDE_A_RUN = rf"[{SPACE}] (?:[{SPACE}]|\z)"

#: Token ids of several pieces in one array, with each piece's first place and number of ids.
Packed = tuple[np.ndarray, np.ndarray, np.ndarray]


def special_tokens(path: str) -> dict[str, int]:
    """The tokenizer file's special strings, which it finds in a text before anything else."""
    with open(path, encoding="utf-8") as file:
        return {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}


def pack(ids: list[bytes]) -> Packed:
    """Pack id lists given as little-endian unsigned 32-bit integers."""
    lengths = np.fromiter(map(len, ids), "int64", len(ids)) // 4
    return np.frombuffer(b"".join(ids), "<u4"), lengths.cumsum() - lengths, lengths


def unpack(ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ids of all places, one after the other."""
    ends = lengths.cumsum()
    return ids[np.repeat(starts - ends + lengths, lengths) + np.arange(lengths.sum())]


class TextEncoder:
    """Encodes whole texts, each distinct piece of text once.

    Texts are cut before their single spaces, where a new pretoken always begins, so the ids
    of the pieces make up those of the text. Texts with special strings or with longer runs
    of white space are cut by the full pattern. ``encode`` gives the packed ids of pieces that
    have neither. ``kept`` bounds how many pieces are remembered between calls; it changes
    speed only.
    """

    def __init__(self, encode: Callable[[list[str]], Packed], special: dict[str, int], kept: int = 700_000):
        self.encode, self.special, self.kept = encode, special, kept
        names = sorted(map(re.escape, special), key=len, reverse=True)
        self.cut = re.compile("(" + "|".join(names) + ")") if names else None
        self.unusual = "|".join([_INSIDE_A_RUN, *names])
        self.known = {"": 0} | {text: n for n, text in enumerate(special, 1)}
        self.uses = np.zeros(len(self.known), "int32")
        self.packed = pack([b"", *(i.to_bytes(4, "little") for i in special.values())])

    def _learn(self, pieces: list[str]) -> None:
        ids, starts, lengths = ([x] for x in self.packed)
        for first in range(0, len(pieces), 20_000):
            found = self.encode(pieces[first : first + 20_000])
            starts.append(found[1] + sum(map(len, ids)))
            ids.append(found[0])
            lengths.append(found[2])
        self.known.update(zip(pieces, range(len(self.known), len(self.known) + len(pieces)), strict=True))
        self.packed = np.concatenate(ids), np.concatenate(starts), np.concatenate(lengths)

    def _forget(self) -> None:
        """Keep special strings and, up to half of the room, the pieces that most calls have used."""
        fixed = len(self.special) + 1
        often = np.argsort(-self.uses[fixed:], kind="stable")[: self.kept // 2] + fixed
        places = np.append(np.arange(fixed), np.sort(often))
        words = np.array(list(self.known), object)[places].tolist()
        ids, starts, lengths = self.packed
        lengths = lengths[places]
        self.packed = unpack(ids, starts[places], lengths), lengths.cumsum() - lengths, lengths
        self.known, self.uses = dict(zip(words, range(len(words)), strict=True)), self.uses[places]

    def _places(self, pieces: list[str]) -> np.ndarray:
        """The number under which the ids of each piece are packed."""
        if len(self.known) > self.kept:
            self._forget()
        places = np.fromiter(map(self.known.get, pieces, repeat(-1)), "int64", len(pieces))
        new = np.flatnonzero(places < 0)
        if len(new):
            missing = list(map(pieces.__getitem__, new.tolist()))
            self._learn(list(dict.fromkeys(missing)))
            places[new] = np.fromiter(map(self.known.__getitem__, missing), "int64", len(missing))
            self.uses = np.append(self.uses, np.zeros(len(self.known) - len(self.uses), "int32"))
        self.uses[places] += 1
        return places

    def _ids(self, places: np.ndarray) -> np.ndarray:
        ids, starts, lengths = self.packed
        return unpack(ids, starts[places], lengths[places])

    def _unusual(self, text: str) -> np.ndarray:
        parts = self.cut.split(text) if self.cut else [text]
        return self._ids(self._places([p for part in parts for p in ([part] if part in self.special else PRETOKENS.findall(part))]))

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of each text; NULL counts as empty."""
        texts = pc.fill_null(texts, "")
        unusual = pc.match_substring_regex(texts, self.unusual).to_numpy(zero_copy_only=False)
        cut = pc.split_pattern(pc.if_else(pa.array(unusual), "", texts), " ")
        pieces = cut.flatten().dictionary_encode()
        codes = pieces.indices.to_numpy(zero_copy_only=False).astype("int64")
        counts = pc.list_value_length(cut).to_numpy(zero_copy_only=False)
        first = counts.cumsum() - counts
        # All but a text's first piece begin with the space they were cut at.
        spaced = pc.binary_join_element_wise("", pieces.dictionary, " ").to_numpy(zero_copy_only=False).tolist()
        places = self._places(spaced + [spaced[c][1:] for c in codes[first].tolist()])
        codes[first] = len(spaced) + np.arange(len(first))
        of_piece = places[codes]
        ends = np.append(0, self.packed[2][of_piece].cumsum())
        result = np.split(self._ids(of_piece), ends[(first + counts)[:-1]]) if len(first) else []
        for i in np.flatnonzero(unusual):
            result[i] = self._unusual(texts[i].as_py())
        return result


def cut_ids(ids: np.ndarray, starts: np.ndarray) -> list[bytes]:
    """The ids from each start to the next, as bytes."""
    joined, places = ids.astype("<u4").tobytes(), [*(starts * 4).tolist(), len(ids) * 4]
    return [joined[a:b] for a, b in zip(places, places[1:], strict=False)]


def id_lists(ids: list[np.ndarray]) -> pa.Array:
    """An Arrow column of id lists."""
    offsets = np.append(0, np.cumsum([len(x) for x in ids])).astype("int32")
    values = np.concatenate([np.array([], "uint32"), *ids]).astype("int32", copy=False)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))

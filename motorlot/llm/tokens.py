"""Token ids of whole Arrow text columns with a tokenizer file of the ``tokenizers`` library.

The splitting pattern of a byte-level BPE never joins a space or line break with
the visible character before it, so a text can be cut there and each distinct
piece encoded once: the ids are those of encoding the whole text.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from motorlot.llm.words import BLANK, hash_runs, text_bytes

# Last bytes of the white space outside ASCII, and the bytes that stand before them.
_WIDE_LAST = np.isin(np.arange(256), [*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF])
_WIDE_BEFORE = np.isin(np.arange(256), [0xC2, 0x9A, 0x80, 0x81])


# New pieces that are encoded as one text.
TOGETHER = 512


def _visible(data: np.ndarray) -> np.ndarray:
    """Whether each byte ends a visible character (or is within any character)."""
    before = np.concatenate([[32], data[:-1]])
    return ~BLANK[data] & ~(_WIDE_LAST[data] & _WIDE_BEFORE[before])


def _cuts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where pieces start: at each text, and at a space or line break after a visible character."""
    cut = ((data == 32) | (data == 10)) & np.concatenate([[False], _visible(data)[:-1]])
    cut[bounds[:-1][bounds[:-1] < bounds[1:]]] = True
    return np.flatnonzero(cut)


class Encoder:
    """Encodes texts and remembers the ids of pieces that it met lately, up to ``remember`` of them.

    Tasks get one as a broadcast value: a Python worker then reads the tokenizer once
    and keeps what it remembers from task to task.

    A special token that stands in a text gets its own id, or with
    ``special_as_text`` the ids of its letters.
    """

    def __init__(self, path: str | bytes, special_as_text: bool = False, remember: int = 1_000_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.content = path if isinstance(path, bytes) else tokenizer_bytes(path)
        self.tokenizer = Tokenizer.from_buffer(self.content)
        self.tokenizer.encode_special_tokens = self.special_as_text = special_as_text
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.sizes = np.zeros(max(vocabulary.values(), default=0) + 1, np.int64)  # a token's name has one character for each byte
        for token, number in vocabulary.items():
            self.sizes[number] = len(token)
        self.remember = remember
        self.known: dict[int, bytes] = {}
        self.older: dict[int, bytes] = {}

    def __reduce__(self) -> tuple:
        return Encoder, (self.content, self.special_as_text, self.remember)

    def _single(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of each piece by itself."""
        found = self.tokenizer.encode_batch_fast([p.decode() for p in pieces], add_special_tokens=False)
        return [np.array(encoding.ids, "<u4").tobytes() for encoding in found]

    def _joined(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of pieces that may stand one after another in a text, which takes half the time."""
        groups = [pieces[k : k + TOGETHER] for k in range(0, len(pieces), TOGETHER)]
        texts = [b"".join(group).decode() for group in groups]
        out: list[bytes] = []
        for group, encoding in zip(groups, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False), strict=True):
            ids = np.array(encoding.ids, "<u4")
            reached, ends = np.cumsum(self.sizes[ids]), np.cumsum([len(p) for p in group])
            last = np.searchsorted(reached, ends)
            if reached[-1] != ends[-1] or (reached[last] != ends).any():  # names that don't spell out bytes
                out += self._single(group)
                continue
            raw, stops = ids.tobytes(), (4 * (last + 1)).tolist()
            out += [raw[a:b] for a, b in zip([0, *stops[:-1]], stops, strict=True)]
        return out

    def __call__(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids (32 bits) end to end, ``end_id`` after each text, and each text's bounds."""
        data, bounds = text_bytes(texts)
        starts = _cuts(data, bounds) if len(data) else np.zeros(0, np.int64)
        ends = np.append(starts[1:], len(data))[: len(starts)]
        keys, first, piece = np.unique(hash_runs(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.known) > self.remember // 2:
            self.older, self.known = self.known, {}
        keys = keys.tolist()
        found = [self.known.get(k) or self.older.get(k) for k in keys]
        new = [k for k, ids in enumerate(found) if ids is None]
        raw, first = data.tobytes(), first[new]
        pieces = [raw[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist(), strict=True)]
        # A piece that starts at a cut and ends in a visible character can follow another one.
        joins = np.isin(data[starts[first]], [10, 32]) & _visible(data)[ends[first] - 1] if new else np.zeros(0, bool)
        for encode, chosen in ((self._joined, np.flatnonzero(joins)), (self._single, np.flatnonzero(~joins))):
            for k, ids in zip(chosen.tolist(), encode([pieces[k] for k in chosen]), strict=True):
                found[new[k]] = ids
        self.known.update(zip(keys, found, strict=True))
        pool = np.frombuffer(b"".join(found), "<u4")
        sizes = np.array([len(ids) // 4 for ids in found], np.int64)
        # Text k takes its pieces' ids and then one place for the end id.
        count = sizes[piece]
        at = np.concatenate([[0], np.cumsum(count)])
        text_ends = at[np.searchsorted(starts, bounds[1:])] + np.arange(1, len(bounds))
        ids = np.full(at[-1] + len(texts), end_id, np.uint32)
        body = np.ones(len(ids), bool)
        body[text_ends - 1] = False
        begin = np.concatenate([[0], np.cumsum(sizes)])[piece]
        ids[body] = pool[np.arange(at[-1]) + np.repeat(begin - at[:-1], count)]
        return ids, np.concatenate([[0], text_ends])


def tokenizer_bytes(path: str) -> bytes:
    """The tokenizer file's content, which jobs hand to executors that can't see the driver's files."""
    with open(path, "rb") as file:
        return file.read()

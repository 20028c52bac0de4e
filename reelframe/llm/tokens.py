"""Token ids of whole batches of text.

Byte-level BPE never joins the space before a word, or punctuation after a letter,
to what stands before it, so a text can be cut there without changing its ids.
Most of the pieces repeat, within a text and across texts: each distinct piece is
encoded once.
"""

from __future__ import annotations

import os
import string
from functools import cache

import numpy as np
import pyarrow as pa

from reelframe.llm.spans import BYTE_VALUE, ragged, span_hashes

KNOWN_PIECES = 500_000
ENCODED_BYTES = 1 << 20  # text to encode at a time, as each call looks through all known pieces
PIECES_PER_STRING = 200


def default_tokenizer() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class Encoder:
    """Encodes byte buffers of texts; keeps the ids of the first pieces it meets, up to a fixed number."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.id_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, i in vocabulary.items():
            self.id_bytes[i] = len(token)  # the vocabulary writes each byte as one character
        self.punctuation = np.zeros(256, bool)
        self.punctuation[np.frombuffer(string.punctuation.encode(), np.uint8)] = True
        for special in self.tokenizer.get_added_tokens_decoder().values():  # these stay whole
            self.punctuation[np.frombuffer(special.content.encode()[1:], np.uint8)] = False
        self.keys = np.zeros(0, np.uint64)
        self.starts = np.zeros(0, np.int64)
        self.sizes = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _encode(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the given pieces, one after another, and how many each has.

        Pieces that start with a space are encoded many to a string; the bytes behind
        each id tell where a piece ends.
        """
        sizes = ends - starts
        spaced = data[starts] == 0x20
        order = np.concatenate([np.flatnonzero(spaced), np.flatnonzero(~spaced)])
        n = int(spaced.sum())
        firsts = np.concatenate([np.arange(0, n, PIECES_PER_STRING), np.arange(n, len(starts))])
        ends_at = np.concatenate([[0], np.cumsum(sizes[order])])
        bounds = ends_at[np.append(firsts, len(starts))].astype(np.int64)
        strings = pa.LargeStringArray.from_buffers(len(firsts), pa.py_buffer(bounds), pa.py_buffer(data[ragged(starts[order], sizes[order])])).to_pylist()
        encoded = [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(strings, add_special_tokens=False)]
        ids = np.concatenate([np.zeros(0, np.uint32), *encoded])
        last = np.searchsorted(np.cumsum(self.id_bytes[ids]), ends_at[1:]) + 1
        counts = np.empty(len(starts), np.int64)
        counts[order] = np.diff(last, prepend=0)
        before = np.empty(len(starts), np.int64)
        before[order] = last - counts[order]
        return ids[ragged(before, counts)], counts

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts, offsets): text i of the buffer has ``ids[offsets[i]:offsets[i + 1]]``."""
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        previous = np.concatenate([[0], data[:-1]])
        following = np.concatenate([data[1:], [0]])
        # A space before a visible ASCII character or the first byte of a character that can't be white space.
        visible = (following > 0x20) & (following < 0x7F) | (following >= 0x80) & ~np.isin(following, [0xC2, 0xE1, 0xE2, 0xE3])
        letter = ((previous | 0x20) >= 0x61) & ((previous | 0x20) <= 0x7A)
        cut = (data == 0x20) & visible | letter & self.punctuation[data]
        cut[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        keys, first, piece = np.unique(span_hashes(BYTE_VALUE[data], starts, ends), return_index=True, return_inverse=True)

        at = np.minimum(np.searchsorted(self.keys, keys), max(len(self.keys) - 1, 0))
        known = self.keys[at] == keys if len(self.keys) else np.zeros(len(keys), bool)
        new = first[~known]
        ids, counts = self._encode(data, starts[new], ends[new])
        where = np.empty(len(keys), np.int64)
        sizes = np.empty(len(keys), np.int64)
        where[known], sizes[known] = self.starts[at[known]], self.sizes[at[known]]
        where[~known], sizes[~known] = len(self.ids) + np.cumsum(counts) - counts, counts
        pool = np.concatenate([self.ids, ids])
        if len(self.keys) + len(new) <= KNOWN_PIECES:
            to = np.searchsorted(self.keys, keys[~known])
            self.starts = np.insert(self.starts, to, where[~known])
            self.sizes = np.insert(self.sizes, to, counts)
            self.keys, self.ids = np.insert(self.keys, to, keys[~known]), pool

        lengths = sizes[piece]
        totals = np.concatenate([[0], np.cumsum(lengths)])
        return pool[ragged(where[piece], lengths)], totals[np.searchsorted(starts, offsets)]


@cache
def encoder(path: str) -> Encoder:
    """One encoder per worker process and vocabulary."""
    return Encoder(path)


def with_end(ids: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same texts with ``end_id`` after each."""
    return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

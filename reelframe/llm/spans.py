"""Vectorised word spans and rolling fingerprints over batches of UTF-8 text.

Tasks receive Arrow batches; these helpers look at all texts of a batch as one
byte buffer, so that splitting into words and hashing every window of a text
costs a few array passes instead of a Python loop over words.  Fingerprints are
64-bit polynomials over randomised symbols: equal sequences always get equal
values, wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18  # every byte needs some hundred bytes of arrays at a time
_BASE = np.uint64(0x9E3779B97F4A7C55)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)


def _power(kind: str, n: int) -> np.ndarray:
    """The first n powers of the base ("up") or of its inverse ("down")."""
    have = _powers.get(kind)
    if have is None or len(have) < n:
        factors = np.full(max(n, SLICE_BYTES + 1), _BASE if kind == "up" else _INVERSE, np.uint64)
        factors[0] = 1
        have = _powers[kind] = np.multiply.accumulate(factors)
    return have[:n]


def text_slices(ids: pa.Array, texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Cut a batch into runs of whole texts of about ``most`` bytes.

    Yields (ids, bytes, offsets): text i of a run is ``bytes[offsets[i]:offsets[i + 1]]``.
    A null text is an empty one.  A text longer than ``most`` forms a run of its own.
    """
    texts = texts.cast(pa.large_binary())
    n = len(texts)
    if not n:
        return
    _, raw_offsets, data = texts.buffers()
    offsets = np.frombuffer(raw_offsets, np.int64)[texts.offset : texts.offset + n + 1]
    sizes = np.diff(offsets)
    if texts.null_count:
        sizes = np.where(np.asarray(texts.is_null()), 0, sizes)
    buffer = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    keys = ids.to_numpy(zero_copy_only=False)
    start = 0
    while start < n:
        total = np.cumsum(sizes[start:])
        end = start + max(1, int(np.searchsorted(total, most, "right")))
        own = np.concatenate([[0], total[: end - start]])
        if own[-1] == offsets[end] - offsets[start]:
            part = buffer[offsets[start] : offsets[end]]
        else:
            part = np.concatenate([buffer[offsets[i] : offsets[i] + sizes[i]] for i in range(start, end)])
        yield keys[start:end], part, own
        start = end


def word_bounds(is_word: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of word bytes that stay within one text: (starts, ends, words before each text)."""
    n = len(is_word)
    cuts = np.zeros(n + 1, bool)
    cuts[offsets] = True
    before = np.concatenate([[False], is_word])
    after = np.concatenate([is_word, [False]])
    starts = np.flatnonzero(after & (~before | cuts))
    ends = np.flatnonzero(before & (~after | cuts))
    return starts, ends, np.searchsorted(starts, offsets)


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Fingerprint of ``values[start:end]`` for every span, independent of where it stands."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power("down", len(values)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power("up", len(values) + 1)[starts] + (ends - starts).astype(np.uint64))


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Fingerprint of every run of ``width`` consecutive values."""
    if len(values) < width:
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power("down", len(values)), out=sums[1:])
    return mix((sums[width:] - sums[:-width]) * _power("up", len(values) - width + 1) + np.uint64(width))


def rolling_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every run of ``width`` consecutive values, in three array passes."""
    n = len(values)
    if n < width:
        return values[:0]
    if width == 1:
        return values
    padded = np.full(-(-n // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[: n - width + 1], ahead[width - 1 : n])


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions start, start + 1, ... of every span, one span after another."""
    total = int(lengths.sum())
    before = np.cumsum(lengths) - lengths
    return np.arange(total) + np.repeat(starts - before, lengths)

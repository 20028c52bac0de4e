"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

Equal shingle sets are one set from the start.  Each set first compares only the smallest
of its shingle fingerprints, which finds the sets that can have a partner at all.  The
shingles of these are dealt over the cluster in packed blocks to find those that several
sets share; a set can only have a partner if enough of its shingles are shared.  The shared shingles of a set are ordered from rare
to frequent, and a prefix of them is what it is looked up by.  Each set lengthens its
prefix as far as that lowers the expected number of candidates, because every shingle
beyond the shortest prefix raises the number of prefix shingles that a partner must
share.  Candidates that are not yet connected are verified on the whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.llm.components import connected_components
from reelframe.llm.spans import BYTE_VALUE, mix, ragged, span_hashes, text_slices, window_hashes, word_bounds
from reelframe.llm.tables import numbered, stored, table, without

SHINGLE = 5
PERCENT = 75
BLOCK = 1000
PACKED_SHINGLES = 500_000
MOST_EXTRA = 16
SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def _sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shingle sets of the texts of a buffer: (size of each, fingerprint of each, shingles of all)."""
    low = LOWER[data]
    starts, ends, first = word_bounds(~SPACE[low], offsets)
    words = span_hashes(BYTE_VALUE[low], starts, ends)
    n_words = np.diff(first)
    text = np.repeat(np.arange(len(n_words)), n_words)
    shingles = window_hashes(words, size)
    whole = text[: len(shingles)] == text[len(text) - len(shingles) :]
    short = np.flatnonzero((n_words > 0) & (n_words < size))
    shingles = np.concatenate([shingles[whole], span_hashes(words, first[short], first[short + 1])])
    text = np.concatenate([text[: len(whole)][whole], short])
    order = np.lexsort((shingles, text))
    shingles, text = shingles[order], text[order]
    new = np.ones(len(text), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (text[1:] != text[:-1])
    shingles, text = shingles[new], text[new]
    counts = np.bincount(text, minlength=len(n_words))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles ^ np.uint64(0x5BD1E995)))])
    at = np.concatenate([[0], np.cumsum(counts)])
    return counts, mix(sums[at[1:]] - sums[at[:-1]] + counts.astype(np.uint64)).view(np.int64), shingles


def _describe(docs: DataFrame, size: int) -> DataFrame:
    """Per row: id, n_shingles, the fingerprint of its set and that of its text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(pa.array(range(len(batch))), batch.column(1)):
                counts, keys, _ = _sets(data, offsets, size)
                at = pa.array(rows)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(at), pa.array(counts), pa.array(keys), batch.column(2).take(at)], ["id", "n_shingles", "set_key", "text_key"])

    texts = docs.select("id", "text", F.xxhash64("text").alias("text_key"))
    return texts.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, n_shingles long, set_key long, text_key long")


PACKED = "part int, keys binary, sizes binary, counts binary, shingles binary, shared_by binary"


def _packed(part: int, keys: np.ndarray, sizes: np.ndarray, shingles: np.ndarray, shared_by: np.ndarray | None = None) -> dict:
    """Shingles, ordered by set, as one row: each set's key, size and number of shingles here, then the shingles."""
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    counts = np.diff(np.append(first, len(keys)))
    return {
        "part": part, "keys": keys[first].tobytes(), "sizes": sizes[first].astype(np.uint32).tobytes(), "counts": counts.astype(np.uint32).tobytes(),
        "shingles": shingles.tobytes(), "shared_by": None if shared_by is None else np.minimum(shared_by, 2**32 - 1).astype(np.uint32).tobytes(),
    }


def _unpacked(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Set key, set size, shingle and (if known) number of sets that share it, per shingle."""
    whole = {c: np.frombuffer(b"".join(rows[c].drop_null().to_pylist()), kind) for c, kind in (("keys", np.int64), ("sizes", np.uint32), ("counts", np.uint32), ("shingles", np.uint64), ("shared_by", np.uint32))}
    return np.repeat(whole["keys"], whole["counts"]), np.repeat(whole["sizes"], whole["counts"]), whole["shingles"], whole["shared_by"]


def _dealt(part: np.ndarray, *columns: np.ndarray) -> Iterator[dict]:
    """One packed row for each part that occurs."""
    order = np.argsort(part, kind="stable")
    part = part[order]
    first = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]])) if len(part) else []
    for a, b in zip(first, np.append(first[1:], len(part))[: len(first)], strict=True):
        yield _packed(int(part[a]), *(c[order[a:b]] for c in columns))


def _needed(n: np.ndarray, percent: int) -> np.ndarray:
    """How many of the smallest fingerprints that two similar sets have in common both are sure to send."""
    return np.minimum(1 + n // 8, -(-percent * n // 100))


def _exchanged(docs: DataFrame, size: int, parts: int, smallest: int | None = None) -> DataFrame:
    """The shingles that several sets sent, back at their sets: packed rows.

    Sets send all shingles or, if only partners of ``smallest`` percent count, as many of
    the smallest fingerprints as hold the first ``_needed`` ones of any such partner.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []

        def flush() -> pa.RecordBatch:
            keys, sizes, shingles = (np.concatenate(c) for c in zip(*held, strict=True))
            held.clear()
            return pa.RecordBatch.from_pylist(list(_dealt((shingles % np.uint64(parts)).astype(np.int32), keys, sizes, shingles)), schema)

        for batch in batches:
            for _, data, offsets in text_slices(pa.array(range(len(batch))), batch.column(0)):
                counts, keys, shingles = _sets(data, offsets, size)
                _, once = np.unique(keys, return_index=True)
                once = once[counts[once] > 0]
                at, n = np.cumsum(counts) - counts, counts[once]
                sent = n if smallest is None else n + smallest * -n // 100 + _needed(n, smallest)
                held.append((np.repeat(keys[once], sent), np.repeat(n, sent), shingles[ragged(at[once], sent)]))
                if sum(len(h[2]) for h in held) >= PACKED_SHINGLES:
                    yield flush()
        if sum(len(h[2]) for h in held):
            yield flush()

    def share(rows: pa.Table) -> pa.Table:
        keys, sizes, shingles, _ = _unpacked(rows)
        order = np.lexsort((keys, shingles))
        keys, sizes, shingles = keys[order], sizes[order], shingles[order]
        new = np.ones(len(keys), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (shingles[1:] != shingles[:-1])
        keys, sizes, shingles = keys[new], sizes[new], shingles[new]
        first = np.flatnonzero(np.concatenate([[True], shingles[1:] != shingles[:-1]]))
        counts = np.diff(np.append(first, len(keys)))
        shared_by = np.repeat(counts, counts)
        common = np.flatnonzero(shared_by > 1)
        common = common[np.argsort(keys[common], kind="stable")]
        return pa.Table.from_pylist(list(_dealt((keys[common] % parts).astype(np.int32), keys[common], sizes[common], shingles[common], shared_by[common])), schema)

    schema = pa.schema([("part", pa.int32()), *((c, pa.binary()) for c in ("keys", "sizes", "counts", "shingles", "shared_by"))])
    return docs.select("text").mapInArrow(deal, PACKED).groupBy("part").applyInArrow(share, PACKED)


def _with_partners(docs: DataFrame, size: int, percent: int, parts: int) -> DataFrame:
    """Keys of the sets that can have a partner, judged by their smallest fingerprints: column ``set_key``."""

    def count(rows: pa.Table) -> pa.Table:
        keys, sizes, _, _ = _unpacked(rows)
        keys, first, common = np.unique(keys, return_index=True, return_counts=True)
        # A partner has at least so many shingles, and sends by its own size.
        partner = -(-percent * sizes[first].astype(np.int64) // 100)
        return pa.table({"set_key": keys[common >= _needed(partner, percent)]})

    return _exchanged(docs, size, max(1, parts // 2), percent).groupBy("part").applyInArrow(count, "set_key long")


def _maybe_among(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """The documents that a bitmap of at most 16 MB over the ``text_key`` of ``texts`` lets pass: all that are among them, and some others."""
    span = 1 << min(27, max(15, (32 * texts.count()).bit_length()))
    place = F.pmod("text_key", F.lit(span)) + 1
    maps = texts.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return docs.join(F.broadcast(maps), F.bitmap_bucket_number(place) == F.col("bucket")).where(F.getbit(byte, (at % 8).cast("int")) == 1).drop("bucket", "bits")


def _shared_shingles(docs: DataFrame, size: int, percent: int, parts: int) -> DataFrame:
    """Sets of which at least ``percent`` of the shingles are in other sets too.

    Columns: set_key, n, those shingles, rare ones first, and the ``prefix`` to look the set up by.
    """

    def gather(rows: pa.Table) -> pa.Table:
        keys, sizes, shingles, shared_by = _unpacked(rows)
        order = np.lexsort((shingles, shared_by, keys))
        keys, sizes, shingles = keys[order], sizes[order].astype(np.int64), shingles[order].view(np.int64)
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        counts = np.diff(np.append(first, len(keys)))
        able = 100 * counts >= percent * sizes[first]
        first, counts, shared_by = first[able], counts[able], shared_by[order].astype(np.int64)
        chosen = [prefix(int(sizes[a]), shared_by[a : a + count], percent) for a, count in zip(first, counts, strict=True)]
        bounds = pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32))
        lists = pa.ListArray.from_arrays(bounds, pa.array(shingles[ragged(first, counts)]))
        lengths, needs = (pa.array([c[i] for c in chosen], pa.int64()) for i in (0, 1))
        return pa.Table.from_arrays([pa.array(keys[first]), pa.array(sizes[first]), lists, lengths, needs], ["set_key", "n", "shingles", "length", "need"])

    return _exchanged(docs, size, parts).groupBy("part").applyInArrow(gather, "set_key long, n long, shingles array<long>, length long, need long")


def prefix(n: int, shared_by: np.ndarray, percent: int) -> tuple[int, int]:
    """Choose (length, need): look a set up by its ``length`` rarest shared shingles, of which a partner must share ``need``.

    A partner has at least ``percent`` of the n shingles.  So among the n - that many + need
    rarest ones, those in no other set included, it has at least ``need``.  A candidate is
    found in ``need`` of the lists, so lists of total length t give at most t / need
    candidates; the ``need`` with the fewest is taken.
    """
    least = -(-percent * n // 100)
    shortest = len(shared_by) - least + 1
    need = np.arange(1, min(MOST_EXTRA, least) + 1)
    cost = np.cumsum(shared_by)[shortest + need - 2] / need
    best = int(np.argmin(cost))
    return shortest + best, best + 1


def linked_sets(n: np.ndarray, shingles: list[np.ndarray], lengths: np.ndarray, needs: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets of similarity ``percent`` or more which any chain of links connects."""
    sizes = np.array([len(s) for s in shingles])
    known, number = np.unique(np.concatenate(shingles), return_inverse=True)
    owner = np.repeat(np.arange(len(n)), sizes)
    at = np.cumsum(sizes) - sizes
    rank = np.arange(len(owner)) - np.repeat(at, sizes)

    def postings(chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        own, ids = owner[chosen], number[chosen]
        order = np.argsort(ids, kind="stable")
        counts = np.bincount(ids, minlength=len(known))
        return own[order], np.cumsum(counts) - counts, counts

    early, whole = postings(rank < np.repeat(lengths, sizes)), postings(rank >= 0)

    def shared(i: int, length: int, lists: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
        """How many of the first ``length`` shingles of set i each set has in its lists."""
        own, first, counts = lists
        ids = number[at[i] : at[i] + length]
        return np.bincount(own[ragged(first[ids], counts[ids])], minlength=len(n))

    group = np.arange(len(n))
    links = []
    for i in range(len(n)):
        candidates = (shared(i, lengths[i], early) >= np.minimum(needs, needs[i])) & (group != group[i])
        if not candidates.any():
            continue
        both = shared(i, sizes[i], whole)
        for j in np.flatnonzero(candidates & (100 * both >= percent * (n + n[i] - both))):
            if group[j] != group[i]:
                links.append((i, int(j)))
                group[group == group[j]] = group[i]
    return links


def _links(sets: DataFrame, percent: int) -> DataFrame:
    """Links between similar sets, enough of them to connect every component."""
    sets = stored(sets, "similar-sets")
    # Sets that share a prefix shingle, directly or through others, are compared together.
    looked_up = sets.select("set_key", F.explode(F.slice("shingles", F.lit(1), F.col("length").cast("int"))).alias("shingle"))
    least = stored(looked_up.groupBy("shingle").agg(F.min("set_key").alias("least"), F.count("*").alias("sets")).where("sets > 1").drop("sets"), "prefix-shingles")
    together = connected_components(looked_up.join(least, "shingle").select("set_key", "least"))
    groups = stored(together.select(F.col("node").alias("set_key"), "root").unionAll(together.select(F.col("root").alias("set_key"), "root").distinct()), "set-groups")
    sizes = groups.groupBy("root").agg(F.count("*").alias("members"))
    bundles = max(1, ceil(groups.count() / BLOCK))
    # A large group is cut into blocks, and every two blocks meet in a task; small groups share one.
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("set_key"), blocks).cast("int")
    meet = F.when(blocks > 1, F.transform(F.sequence(F.lit(0), blocks - 1), lambda b: F.struct(F.col("root").alias("unit"), F.least(b, own).alias("a"), F.greatest(b, own).alias("b"))))
    alone = F.array(F.struct(F.pmod(F.xxhash64("root"), F.lit(bundles)).cast("long").alias("unit"), F.lit(-1).alias("a"), F.lit(-1).alias("b")))
    units = stored(groups.join(sizes, "root").select("set_key", "root", F.inline(F.coalesce(meet, alone))), "set-blocks")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, g in rows.groupby("root", sort=False):
            keys = g["set_key"].to_numpy()
            links = linked_sets(g["n"].to_numpy(), list(g["shingles"]), g["length"].to_numpy(), g["need"].to_numpy(), percent)
            found += [(keys[i], keys[j]) for i, j in links]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return units.join(sets, "set_key").groupBy("unit", "a", "b").applyInPandas(compare, "a long, b long")


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    Words are separated by ASCII white space and A-Z are lower-cased.  Returns one row per
    document row: the id, ``n_shingles`` and ``component_id``, the smallest id that a chain
    of links reaches.  A text of fewer words than a shingle is one shingle; a null text or
    one without words has none and is linked with nothing.  Repeated rows are near
    duplicates of each other; a null id never names a component that has other ids.
    """
    docs = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    parts = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    described = stored(_describe(docs, shingle), "shingle-sets")
    able = stored(_with_partners(docs, shingle, percent, parts), "sets-with-partners")
    texts = stored(described.join(able, "set_key").select("text_key").distinct(), "texts-with-partners")
    # Documents that pass for want of bits cost work but change no result; an exact join would move whole texts.
    compared = _maybe_among(docs.withColumn("text_key", F.xxhash64("text")), texts)
    roots = connected_components(_links(_shared_shingles(compared, shingle, percent, parts), percent))
    described = described.join(roots, F.col("set_key") == F.col("node"), "left").select("id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("root", "set_key")).alias("root"))
    least = stored(described.where("root is not null").groupBy("root").agg(F.min("id").alias("least")), "component-ids")
    return described.join(least, "root", "left").select(F.col("id").alias(id_col), "n_shingles", F.when(F.col("root").isNull(), F.col("id")).otherwise(F.col("least")).alias("component_id"))


def without_near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of every group of near duplicates, the one with the smallest id, with all its columns.

    Of rows that share the smallest id, one stays; a row without an id only if no other has one.
    """
    rows, key = numbered(documents)
    place = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), F.col(key).alias("row"))
    groups = near_duplicates(rows.select(place.alias("place"), F.col(text_col).alias("text")), "place", "text")
    return without(rows, key, groups.where("place.row <> component_id.row").select("place.row"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicates(table(spark, folder, "documents"))

"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints are joined with themselves as a binary trie: pairs of nodes are walked down
together, the bits in which they differ are added up, and a pair is dropped as soon as the
sum exceeds the allowed distance.

To spread the walk over a cluster, the 64 bits are cut into five blocks.  Two fingerprints
within three bits agree in at least two whole blocks, so for each choice of two blocks every
group with equal bits there is a trie of its own.  Groups over a set size are cut into
chunks, and each pair of chunks is walked as one cell, so no task holds a whole large group.
Cells return a spanning tree of what they link, never all pairs.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from scanyard.llm.components import connected_components
from scanyard.llm.texts import map_texts, words
from scanyard.session import materialize

MAX_DISTANCE = 3
SHINGLE = 3
SEED = 42
CHUNK = 1024  # fingerprints of one group that a cell takes from each of its two chunks
_PAIRS_AT_ONCE = 1_000_000


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 for a text without words."""
    found = words(text)
    if not found:
        return 0
    parts = list(map(b" ".join, zip(*(found[i:] for i in range(shingle))))) or [b" ".join(found)]
    hashed = np.fromiter(map(xxh64_intdigest, parts, repeat(SEED)), "<u8", len(parts))
    ones = np.zeros(64, np.int64)
    for i in range(0, len(parts), 1 << 16):
        bits = np.unpackbits(hashed[i:i + (1 << 16)].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(parts), bitorder="little").view("<u8")[0])


def add_fingerprints(docs: DataFrame, keep: bool = False) -> DataFrame:
    """Replace ``text`` by its ``fingerprint`` (long, the 64 bits in two's complement)."""
    def start():
        return lambda texts: [np.array([fingerprint(t) for t in texts], np.uint64).view(np.int64)]

    return map_texts(docs, "fingerprint bigint", start, keep=keep)


def _block_masks(distance: int) -> list[int]:
    """Bit masks, one of which two fingerprints within ``distance`` bits must agree on."""
    edges = np.linspace(0, 64, distance + 3).round().astype(int)
    parts = [sum(1 << b for b in range(lo, hi)) for lo, hi in zip(edges, edges[1:])]
    return [a | b for a, b in combinations(parts, 2)]


def near_pairs(prints: np.ndarray, first: np.ndarray, distance: int):
    """Walk tries of sorted fingerprints; yield index arrays of pairs within ``distance`` bits.

    ``first`` has the start of each group in ``prints``; only fingerprints of one group pair up.
    """
    last = np.append(first[1:], len(prints))
    wide = last - first > 1
    left, right = first[wide], last[wide]
    # A node is a range of the sorted fingerprints; a node pair is two ranges and their difference.
    work = [(63, np.stack([left, right, left, right, np.zeros_like(left)]))]
    bits = {}
    while work:
        level, pairs = work.pop()
        if pairs.shape[1] > _PAIRS_AT_ONCE:
            half = pairs.shape[1] // 2
            work += [(level, pairs[:, :half]), (level, pairs[:, half:])]
            continue
        single = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        a, b = pairs[0, single], pairs[2, single]
        near = np.bitwise_count(prints[a] ^ prints[b]) <= distance
        if near.any():
            yield a[near], b[near]
        pairs = pairs[:, ~single]
        if not pairs.shape[1]:
            continue
        if level not in bits:  # ones before each position: where a node's range splits
            ones = (prints >> np.uint64(level)) & np.uint64(1)
            bits[level] = np.concatenate([[0], np.cumsum(ones, dtype=np.int64)])
        ones = bits[level]
        lo1, hi1, lo2, hi2, diff = pairs
        mid1, mid2 = hi1 - (ones[hi1] - ones[lo1]), hi2 - (ones[hi2] - ones[lo2])
        same = lo1 == lo2  # a node with itself: its crossing children count once
        split = np.concatenate([
            np.stack([lo1, mid1, lo2, mid2, diff]), np.stack([mid1, hi1, mid2, hi2, diff]),
            np.stack([lo1, mid1, mid2, hi2, diff + 1]),
            np.stack([mid1, hi1, lo2, mid2, diff + 1])[:, ~same]], axis=1)
        size1, size2 = split[1] - split[0], split[3] - split[2]
        alive = (size1 > 0) & (size2 > 0) & (split[4] <= distance)
        alive &= (split[0] != split[2]) | (size1 > 1)
        if alive.any():
            work.append((level - 1, split[:, alive]))


def _spanning_links(prints: np.ndarray, first: np.ndarray, distance: int):
    """Each linked fingerprint with the first one of its part of the group."""
    root = np.arange(len(prints))
    for a, b in near_pairs(prints, first, distance):
        while True:
            low = np.minimum(root[a], root[b])
            if (root[a] == low).all() and (root[b] == low).all():
                break
            # Hook the higher root under the lower one, then shorten all paths.
            np.minimum.at(root, root[a], low)
            np.minimum.at(root, root[b], low)
            while (root[root] != root).any():
                root = root[root]
    linked = np.flatnonzero(root != np.arange(len(prints)))
    return prints[linked], prints[root[linked]]


def near_links(prints: DataFrame, distance: int = MAX_DISTANCE, chunk: int = CHUNK) -> DataFrame:
    """Links ``(a, b)`` that connect all of ``prints(fingerprint)``, distinct, within ``distance`` bits."""
    masks = [m - (1 << 64) if m >> 63 else m for m in _block_masks(distance)]
    keyed = prints.select("fingerprint", F.posexplode(F.array(*map(F.lit, masks)))) \
        .select("fingerprint", F.xxhash64("pos", F.col("fingerprint").bitwiseAND(F.col("col"))).alias("key"))
    large = keyed.groupBy("key").count().where(F.col("count") > 2 * chunk) \
        .select("key", F.ceil(F.col("count") / chunk).cast("int").alias("chunks"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("chunks")).cast("int")
    cells = keyed.join(large, "key", "left").withColumn("own", own).select(
        "fingerprint", "key", F.explode(F.when(F.col("chunks").isNull(), F.array(F.lit(0).cast("bigint")))
            .otherwise(F.expr("transform(sequence(0, chunks - 1), c -> "
                              "shiftleft(cast(least(c, own) as bigint), 32) + greatest(c, own))"))).alias("cell"))
    cells = cells.select("fingerprint", F.when(F.col("cell") == 0, F.col("key"))
                         .otherwise(F.xxhash64("key", "cell")).alias("cell"))

    def walk(batches):
        held = None
        for batch in batches:
            cell = batch.column(0).to_numpy()
            prints = batch.column(1).to_numpy().view(np.uint64)
            if held is not None:
                cell, prints = np.concatenate([held[0], cell]), np.concatenate([held[1], prints])
            if not len(cell):
                continue
            # The last cell may go on in the next batch.
            cut = int(np.searchsorted(cell, cell[-1]))
            held = cell[cut:], prints[cut:]
            yield from linked(cell[:cut], prints[:cut])
        if held is not None:
            yield from linked(*held)

    def linked(cell, prints):
        if len(cell) > 1:
            order = np.lexsort((prints, cell))
            cell, prints = cell[order], prints[order]
            first = np.flatnonzero(np.append(True, cell[1:] != cell[:-1]))
            a, b = _spanning_links(prints, first, distance)
            if len(a):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return (cells.select("cell", "fingerprint").repartition("cell").sortWithinPartitions("cell")
            .mapInArrow(walk, "a bigint, b bigint"))


def near_duplicates(rows: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Add ``component_id``: the smallest ``doc_id`` reachable over near-equal fingerprints.

    ``rows`` has ``doc_id`` and ``fingerprint`` and should be a stored table, since it is read
    twice.  Rows with equal fingerprints are always together.  A null ``doc_id`` counts
    only where a component has no other; then ``component_id`` is null too.
    """
    groups = materialize(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("lowest")), "prints")
    links = connected_components(near_links(groups.select("fingerprint"), distance))
    tied = groups.join(links.withColumnRenamed("node", "fingerprint"), "fingerprint", "left") \
        .withColumn("component", F.coalesce("component", "fingerprint"))
    lowest = tied.groupBy("component").agg(F.min("lowest").alias("component_id"))
    named = tied.join(lowest, "component").select("fingerprint", "component_id")
    return rows.drop("component_id").join(named, "fingerprint")

"""Linking the 64-bit fingerprints that differ in few bits, by anchor points.

Follows Afrati and others, "Anchor-points algorithms for Hamming and edit distances using
MapReduce" (ICDT 2014). The anchors are the words of a covering code, so every fingerprint has a
*home* anchor within the covering radius. If it also *visits* every anchor within that radius plus
the threshold, it meets each of its neighbours at that neighbour's home.

Over all 64 bits, a code with enough anchors to keep strangers apart would need tens of thousands
of visits per fingerprint. So two blocks of 31 bits are covered separately, each by the perfect
Hamming code with 2^26 anchors and radius 1, and they share the threshold: fingerprints within 4
bits are within 2 in the first block or within 1 in the second. That takes about 172 visits, misses
no link, and compares fewer than three in a million unrelated pairs.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from operator import xor

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderhouse.llm.arrays import concatenated_ranges, slices_within
from orderhouse.llm.frames import Columns, Rows, constant, map_rows
from orderhouse.operators.components import lowest_connected
from orderhouse.operators.skew import lookup
from orderhouse.runtime import materialize

_BLOCK_BITS = 31
_BLOCK_MASK = (1 << _BLOCK_BITS) - 1
_CHECK_BITS = 5
_COVERING_RADIUS = 1
# Visits grow about sevenfold with every two bits of distance.
_LARGEST_DISTANCE = 7

TILE_SIDE = 2048
_SAMPLED_PER_TILE = 32
_PAIRS_AT_ONCE = 1_000_000


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, tile_side: int = TILE_SIDE
) -> DataFrame:
    """Give links ``a``-``b`` that connect exactly the fingerprints that close pairs connect.

    Tasks reduce the close pairs that they find to a spanning forest, so the output grows with the
    size of a group of near copies and not with its square.

    Args:
        fingerprints: Distinct, non-null 64-bit integers in the column ``fingerprint``.
        max_distance: Fingerprints that differ in at most this many bits are close.
        tile_side: An anchor with more residents or visitors than this is split into tiles.
    """
    if not 0 <= max_distance <= _LARGEST_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {_LARGEST_DISTANCE}.")

    def compare(pieces: Iterator[Rows]) -> Iterator[Columns]:
        for seats, values in _whole_tiles(pieces):
            forest = np.empty((2, 0), dtype=np.int64)
            for pairs in _close_pairs(seats, values, max_distance):
                forest = _spanning_forest(np.hstack([forest, pairs]))
            if forest.size:
                yield {"a": forest[0], "b": forest[1]}

    crowded = materialize(
        _crowded_anchors(fingerprints, max_distance, tile_side), "crowded"
    )
    replicas = _replicate(fingerprints, max_distance)
    seated = _seat_in_tiles(lookup(replicas, crowded, "anchor"))
    by_tile = seated.repartition(F.shiftright("seat", 1)).sortWithinPartitions("seat")
    return map_rows(by_tile, compare, "a long, b long")


def _replicate(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """One row per ``fingerprint`` and ``anchor`` at which it is a resident or a ``visitor``."""
    trips = []
    for block, threshold in enumerate([max_distance // 2, (max_distance - 1) // 2]):
        if threshold < 0:
            continue
        bits = F.shiftrightunsigned("fingerprint", block * _BLOCK_BITS).bitwiseAND(
            _BLOCK_MASK
        )
        for is_visitor, reach in (
            (False, _COVERING_RADIUS),
            (True, _COVERING_RADIUS + threshold),
        ):
            by_syndrome = constant(_flips_by_syndrome(reach), "array<array<long>>")
            flips = F.get(by_syndrome, _syndrome(bits))
            origin = bits + (block << _BLOCK_BITS)
            fields = {"origin": origin, "visitor": F.lit(is_visitor), "flips": flips}
            trips.append(
                F.struct(*(value.alias(name) for name, value in fields.items()))
            )
    return (
        fingerprints.select("fingerprint", F.inline(F.array(*trips)))
        .select("fingerprint", "origin", "visitor", F.explode("flips").alias("flip"))
        .select(
            "fingerprint",
            "visitor",
            F.col("origin").bitwiseXOR(F.col("flip")).alias("anchor"),
        )
    )


def _syndrome(bits: Column) -> Column:
    """The XOR of the places, counted from 1, of the set bits. It is 0 for the code's words."""
    syndrome = F.lit(0)
    for check in range(_CHECK_BITS):
        checked = sum(
            1 << place for place in range(_BLOCK_BITS) if (place + 1) >> check & 1
        )
        syndrome += F.shiftleft(F.bit_count(bits.bitwiseAND(checked)) % 2, check)
    return syndrome


def _flips_by_syndrome(reach: int) -> list[list[int]]:
    """For each syndrome, all ways to reach a code word by flipping at most ``reach`` bits."""
    flips = [[] for _ in range(1 << _CHECK_BITS)]
    for count in range(reach + 1):
        for places in combinations(range(1, _BLOCK_BITS + 1), count):
            flips[reduce(xor, places, 0)].append(
                sum(1 << (place - 1) for place in places)
            )
    return flips


def _crowded_anchors(
    fingerprints: DataFrame, max_distance: int, tile_side: int
) -> DataFrame:
    """Into how many parts the residents and the visitors of each crowded anchor are to be split.

    Crowds are estimated from a sample. That steers only how the work is spread, never the links.
    """
    one_in = max(1, tile_side // _SAMPLED_PER_TILE)
    sample = fingerprints.filter(F.pmod(F.hash("fingerprint"), F.lit(one_in)) == 0)

    def parts(members: Column) -> Column:
        return F.ceil(F.count_if(members) * one_in / tile_side)

    visitor = F.col("visitor")
    return (
        _replicate(sample, max_distance)
        .groupBy("anchor")
        .agg(
            parts(~visitor).alias("resident_parts"),
            parts(visitor).alias("visitor_parts"),
        )
        .filter(F.col("visitor_parts") > 1)
    )


def _seat_in_tiles(replicas: DataFrame) -> DataFrame:
    """Let each part of an anchor's residents meet each part of its visitors in a tile of its own.

    A ``seat`` is the tile's number, the anchor, and a last bit that is set for visitors.
    """
    visitor = F.col("visitor")
    rows, columns = (
        F.greatest(parts, F.lit(1)) for parts in ("resident_parts", "visitor_parts")
    )
    own = F.pmod(F.xxhash64("fingerprint"), F.when(visitor, columns).otherwise(rows))
    others = F.sequence(F.lit(0), F.when(visitor, rows).otherwise(columns) - 1)
    other = F.col("other")
    tile = F.when(visitor, other * columns + own).otherwise(own * columns + other)
    seat = (
        F.shiftleft(tile, _BLOCK_BITS + 2) + 2 * F.col("anchor") + visitor.cast("long")
    )
    return replicas.withColumn("other", F.explode(others)).select(
        seat.alias("seat"), "fingerprint"
    )


def _whole_tiles(pieces: Iterator[Rows]) -> Iterator[np.ndarray]:
    """Regroup sorted seats and their fingerprints so that no tile is cut in two."""
    held = np.empty((2, 0), dtype=np.int64)
    for piece in pieces:
        held = np.hstack(
            [held, [piece["seat"].to_numpy(), piece["fingerprint"].to_numpy()]]
        )
        last_tile = np.searchsorted(held[0], held[0, -1] & ~1)
        yield held[:, :last_tile]
        held = held[:, last_tile:]
    yield held


def _close_pairs(
    seats: np.ndarray, values: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Compare each resident with the visitors of its tile, a bounded number of pairs at a time."""
    residents = np.flatnonzero(seats & 1 == 0)
    first = np.searchsorted(seats, seats[residents] + 1, "left")
    counts = np.searchsorted(seats, seats[residents] + 1, "right") - first
    for part in slices_within(counts, _PAIRS_AT_ONCE):
        a = np.repeat(values[residents[part]], counts[part])
        b = values[concatenated_ranges(first[part], counts[part])]
        distance = np.bitwise_count((a ^ b).view(np.uint64))
        is_close = (distance > 0) & (distance <= max_distance)
        yield np.stack([a[is_close], b[is_close]])


def _spanning_forest(links: np.ndarray) -> np.ndarray:
    nodes, ends = np.unique(links.ravel(), return_inverse=True)
    roots = nodes[lowest_connected(*np.split(ends, 2), len(nodes))]
    return np.stack([nodes, roots])[:, nodes != roots]

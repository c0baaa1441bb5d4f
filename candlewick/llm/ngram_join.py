"""Jaccard self-join of documents on word n-grams, without missing a link.

Documents are compared in size-banded tiles: linked sets differ in size by a
bounded ratio, and a tile compares hashed bitmap signatures first. Their bit
counts bound the overlap from above, so only pairs that may reach the
threshold have their sorted arrays intersected.

What may meet is settled by counting: two linked sets of at most ``h``
shingles differ in at most ``d`` of them. Dealt by hash into more than ``d``
parts, at least one part is equal in both. There are some more parts than that,
so every set may leave out as many that occur most often, such as those inside
a passage that many documents quote. Sets that still have an equal part are
compared by short signatures first. Those that may be linked connect into groups, which
miss no link and hold few other texts. Each group is one tile, or, when large,
one tile for each two of its blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.arrow_groups import by_group, in_tiles, list_values, whole_groups
from candlewick.llm.graph import connected_components
from candlewick.llm.shingles import mix, shingle_sets
from candlewick.plans.storage import materialize

#: Shingles of one block; a tile holds two blocks at most, besides a single longer text.
BLOCK = 1 << 19
#: Largest size of a band over its smallest.
BAND = 1.5
#: Sets with one equal part that a task compares by signature at once.
CROWD = 4096
#: One in so many parts is looked at first; near copies share many of them.
FIRST = 8


def _set_hash(shingles: np.ndarray) -> np.int64:
    return mix(np.array([shingles.sum(dtype=np.uint64) + np.uint64(len(shingles))]))[0].astype(np.int64)


def signature(shingles: np.ndarray, bits: int) -> np.ndarray:
    """A bitmap of ``bits``, a power of two of 64 or more, with one set for each hash."""
    mark = np.zeros(bits, bool)
    mark[shingles & np.uint64(bits - 1)] = True
    return np.packbits(mark, bitorder="little").view(np.uint64)


def _short(shingles: np.ndarray) -> bytes:
    """A signature of at least twice as many bits as the set has shingles."""
    return signature(shingles, max(64, 1 << (2 * len(shingles) - 1).bit_length())).tobytes()


def _sets(width: int):
    """Size, hash and signature of every document's set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(s), _set_hash(s), _short(s)) if len(s) else (0, None, None) for s in shingle_sets(batch.column("text"), width)]
            size, node, bits = zip(*found, strict=True) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(size, pa.int64()), pa.array(node, pa.int64()), pa.array(bits, pa.binary())], names=["id", "n", "node", "bits"])

    return run


def band_parts(band: int, percent: int) -> tuple[int, int]:
    """(parts, spare) of the sets in a band of sizes: with so many parts at
    least ``spare + 1`` are equal in two linked sets."""
    largest = math.floor(BAND ** (band + 1))
    apart = 2 * largest * (100 - percent) // (100 + percent)
    spare = (apart + 1) // 4 + 2 if apart else 0
    return apart + 1 + spare, spare


def part_keys(shingles: np.ndarray, percent: int) -> list[tuple[np.ndarray, int]]:
    """Hashes of the set's parts with the number of spare ones, in its own
    band and, near the upper end, in the next."""
    n = len(shingles)
    band = math.floor(math.log(n) / math.log(BAND) + 1e-9)
    bands = [band] + ([band + 1] if n * 100 >= percent * BAND ** (band + 1) * (1 - 1e-9) else [])
    out = []
    for b in bands:
        parts, spare = band_parts(b, percent)
        part = ((shingles >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
        # Shingles are sorted, so each part is one stretch of them.
        bounds = np.searchsorted(part, np.arange(parts + 1))
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles), dtype=np.uint64)])
        out.append((mix(total[bounds[1:]] - total[bounds[:-1]] + np.arange(parts, dtype=np.uint64) * np.uint64(1 << 20) + np.uint64(b)), spare))
    return out


def _parts(width: int, percent: int):
    """Part keys of every set, once for each task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            found, rows = [], 0
            for s in shingle_sets(batch.column("text"), width):
                # A set too small to differ from a linked one has no other partner than its copies.
                if len(s) and 2 * (len(s) * 100 // percent) * (100 - percent) >= 100 + percent and (node := int(_set_hash(s))) not in seen:
                    seen.add(node)
                    for keys, spare in part_keys(s, percent):
                        found.append((keys.view(np.int64), np.full(len(keys), node), np.full(len(keys), spare, np.int32)))
                        rows += len(keys)
                if rows > 1 << 18:
                    yield _joined(found)
                    found, rows = [], 0
            if found:
                yield _joined(found)

    return run


def _joined(found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], names=["key", "node", "spare"])


def likely_links(n: np.ndarray, bits: list[np.ndarray], side: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Pairs whose signatures allow a link, as far as needed to connect all such sets.
    Sets of the same side other than 0 are not compared."""
    size = min(len(b) for b in bits)
    # A longer signature folds into a shorter one, which only loosens the bound.
    marks = np.stack([np.bitwise_or.reduce(b.reshape(-1, size), axis=0) for b in bits])
    spare = n - np.bitwise_count(marks).sum(axis=1, dtype=np.int64)
    label, out = np.arange(len(n)), []
    for i in range(len(n) - 1):
        later = np.flatnonzero(label[i + 1 :] != label[i]) + i + 1
        if side[i]:
            later = later[side[later] != side[i]]
        if len(later):
            most = np.minimum(spare[i], spare[later]) + np.bitwise_count(marks[later] & marks[i]).sum(axis=1, dtype=np.int64)
            later = later[most * (100 + percent) >= percent * (n[i] + n[later])]
            label[later] = label[i]
            out += [(i, j) for j in later.tolist()]
        if (label == label[0]).all():
            break
    return out


def _likely(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "tile"):
            node, n, side = (table.column(c).to_numpy() for c in ("node", "n", "side"))
            bits = [np.frombuffer(b, np.uint64) for b in table.column("bits").to_pylist()]
            pairs = [(a + i, a + j) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True) if b - a > 1 for i, j in likely_links(n[a:b], bits[a:b], side[a:b], percent)]
            if pairs:
                i, j = np.array(pairs).T
                yield pa.RecordBatch.from_arrays([pa.array(node[i]), pa.array(node[j])], names=["node", "partner"])

    return run


def likely_groups(parts: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``(id, component)`` of sets that signatures connect, given their part keys."""

    def spread(rows: DataFrame, of: str) -> DataFrame:
        """Rows of the keys under which more than one value of ``of`` occurs."""
        key = Window.partitionBy("key")
        return rows.withColumn("low", F.min(of).over(key)).withColumn("high", F.max(of).over(key)).filter("low < high")

    def compared(rows: DataFrame) -> DataFrame:
        known = sets.filter("node is not null").groupBy("node").agg(F.first("n").alias("n"), F.first("bits").alias("bits"))
        # Rows are dealt into tiles while they are short; signatures join them last.
        tiles = in_tiles(rows.distinct(), "key", "node", CROWD).select("tile", "side", "node").join(known, "node")
        return materialize(by_group(tiles, "tile").mapInArrow(_likely(percent), "node long, partner long").distinct())

    # All sets order keys alike, so the rarest key that two linked ones share is left out by neither.
    often = spread(parts.withColumn("often", F.count("*").over(Window.partitionBy("key"))), "node")
    place = F.row_number().over(Window.partitionBy("node", "spare").orderBy(F.desc("often"), "key"))
    rare = often.distinct().withColumn("place", place).filter("place > spare").select("key", "node")
    shared = materialize(spread(rare, "node").select("key", "node"))
    near = compared(shared.filter(F.pmod(F.xxhash64("key"), F.lit(FIRST)) == 0))
    group = connected_components(near, "node", "partner").select(F.col("id").alias("node"), "component")
    apart = spread(shared.join(group, "node", "left").select("key", "node", F.coalesce("component", "node").alias("group")), "group").select("key", "node")
    return connected_components(near.unionAll(compared(apart)), "node", "partner")


def _arrays(width: int):
    """The sorted shingles of documents that stand for their set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = batch.select(["node", "tiles"])
            rows, sets, held = [], [], 0
            for row, s in enumerate(shingle_sets(batch.column("text"), width)):
                if len(s) and _set_hash(s) == batch.column("node")[row].as_py():
                    rows.append(row)
                    sets.append(s.view(np.int64))
                    held += len(s)
                if held > 1 << 20 or (rows and row == batch.num_rows - 1):
                    offsets = np.concatenate([[0], np.cumsum([len(x) for x in sets])])
                    lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(sets)))
                    yield pa.RecordBatch.from_arrays([*whole.take(pa.array(rows)).columns, lists], names=["node", "tiles", "shingles"])
                    rows, sets, held = [], [], 0

    return run


def linked_sets(sets: list[np.ndarray], side: np.ndarray, percent: int) -> np.ndarray:
    """For each set of a tile the first of those it is connected to by links.
    Sets of the same side other than 0 are not compared."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    n = np.array([len(sets[k]) for k in order])
    side = side[order]
    bits = 1 << max(6, int(2 * n[-1] - 1).bit_length())
    marks = np.stack([signature(sets[k], bits) for k in order])
    count = np.bitwise_count(marks).sum(axis=1, dtype=np.int64)
    label = np.arange(len(n))
    for i in range(len(n) - 1):
        end = np.searchsorted(n, n[i] * 100 // percent, "right")
        later = np.arange(i + 1, end)
        later = later[(label[later] != label[i]) & ((side[later] != side[i]) | (side[i] == 0))]
        if not len(later):
            continue
        common = np.bitwise_count(marks[later] & marks[i]).sum(axis=1, dtype=np.int64)
        most = np.minimum(n[i] - count[i] + common, n[later] - count[later] + common)
        later = later[most * (100 + percent) >= percent * (n[i] + n[later])]
        while len(later):
            j = later[0]
            small, large = sets[order[i]], sets[order[j]]
            at = np.searchsorted(large, small)
            same = int((large[np.minimum(at, len(large) - 1)] == small).sum())
            if 100 * same >= percent * (n[i] + n[j] - same):
                label[label == max(label[i], label[j])] = min(label[i], label[j])
            later = later[1:][label[later[1:]] != label[i]]
    out = np.empty(len(n), np.int64)
    out[order] = order[label]
    return out


def _tile_links(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "tile"):
            values, offsets = list_values(table.column("shingles"))
            values = values.view(np.uint64)
            node, side = table.column("node").to_numpy(), table.column("side").to_numpy()
            out = []
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                if b - a > 1:
                    first = linked_sets([values[offsets[k] : offsets[k + 1]] for k in range(a, b)], side[a:b], percent)
                    told = np.flatnonzero(first != np.arange(b - a))
                    out.append((node[a + told], node[a + first[told]]))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out, strict=True)], names=["node", "partner"])

    return run


def _tiles(group: DataFrame, percent: int) -> DataFrame:
    """(first, node, tiles): the tiles in which a group's member is compared.

    A group within one block is one tile. A larger one is cut into size bands
    and each band into blocks; a block meets the blocks of its own band and of
    the next ones, since linked sets lie no further apart."""
    band = F.floor(F.log("n") / math.log(100 / percent * 1.0001)).cast("long")
    group = group.withColumn("band", band)
    sizes = group.groupBy("component", "band").agg(F.sum("n").alias("held"))
    whole = group.groupBy("component").agg((F.sum("n") > BLOCK).alias("split"))
    near = [
        sizes.select("component", (F.col("band") - step).alias("band"), F.ceil(F.col("held") / BLOCK).alias(name))
        for step, name in ((0, "blocks"), (1, "above"), (-1, "below"))
    ]
    joined = group.join(whole, "component")
    for side in near:
        joined = joined.join(side, ["component", "band"], "left")
    joined = joined.withColumn("own", F.pmod(F.xxhash64("node"), "blocks"))

    def meet(blocks: str, low, high, side):
        count = F.coalesce(blocks, F.lit(0))
        return F.when(
            count > 0,
            F.transform(
                F.sequence(F.lit(0).cast("long"), count - 1),
                lambda k: F.struct(F.xxhash64("component", *low(k), *high(k)).alias("tile"), side(k).cast("long").alias("side")),
            ),
        ).otherwise(F.array().cast("array<struct<tile:bigint,side:bigint>>"))

    def mine(_):
        return F.col("band"), F.col("own")

    same = meet(
        "blocks",
        lambda k: (F.col("band"), F.least("own", k)),
        lambda k: (F.col("band"), F.greatest("own", k)),
        lambda k: F.when(F.col("own") == k, 0).when(F.col("own") < k, 1).otherwise(2),
    )
    up = meet("above", mine, lambda k: (F.col("band") + 1, k), lambda k: F.lit(1))
    down = meet("below", lambda k: (F.col("band") - 1, k), mine, lambda k: F.lit(2))
    one = F.array(F.struct(F.xxhash64("component").alias("tile"), F.lit(0).cast("long").alias("side")))
    return joined.select("first", "node", F.when(F.col("split"), F.concat(same, up, down)).otherwise(one).alias("tiles"))


def ngram_join(documents: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Components of documents whose sets of ``width``-word shingles have a
    Jaccard similarity of at least ``percent`` in a hundred.

    Returns one row per input row: ``id_col``, ``n_shingles`` (size of the
    set) and ``component_id`` (smallest id reachable by links, itself
    included). Words are runs outside ASCII white space, with A-Z in lower
    case. A text with fewer words than ``width`` is one shingle; a null text or
    one without words is an empty set and links with nothing. Equal sets are
    compared once, whatever their number. Rows that repeat an id are rows like
    any others; a null id never names a component unless it stands alone. An empty table
    gives an empty result; other columns are ignored.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sets = materialize(texts.mapInArrow(_sets(width), "id long, n long, node long, bits binary"))
    parts = texts.select("text").mapInArrow(_parts(width, percent), "key long, node long, spare int")
    group = likely_groups(parts, sets, percent)
    members = sets.filter("node is not null and id is not null").groupBy("node", "n").agg(F.min("id").alias("first"))
    tiles = _tiles(members.join(group, F.col("node") == F.col("id")).select("first", "node", "n", "component"), percent)
    arrays = texts.join(tiles, F.col("id") == F.col("first")).select("text", "node", "tiles")
    arrays = arrays.mapInArrow(_arrays(width), "node long, tiles array<struct<tile:bigint,side:bigint>>, shingles array<long>")
    dealt = arrays.select(F.explode("tiles").alias("at"), "node", "shingles").select("at.*", "node", "shingles")
    links = by_group(dealt, "tile").mapInArrow(_tile_links(percent), "node long, partner long")
    linked = connected_components(links, "node", "partner").select(F.col("id").alias("node"), "component")
    named = sets.drop("bits").join(linked, "node", "left").withColumn("set", F.coalesce("component", "node"))
    names = named.filter("set is not null").groupBy("set").agg(F.min("id").alias("first"))
    return named.join(names, "set", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("first", "id").alias("component_id")
    )

"""Near-duplicate documents by min-max hashing.

Every document gets a signature that keeps both the minimum and the maximum
of its shingles under each of 128 permutations, so 256 signature values cost
128 hash evaluations a shingle. The signature is cut into 32 bands of four
minima and four maxima; documents that agree on a band are candidates, and a
pair counts only after its full shingle sets have been compared.

Equal sets are merged before anything is compared. Within a band, members are
first compared with one centre, the member that shares most bands with others
(the original of a family of edited copies). Components of the confirmed links
are found by distributed star contraction.

Members of bands that are not connected by then are grouped by their rarest
shingles: sets that are alike enough must have one of those in common. Small
groups are compared whole. Larger ones are first compared with a few centres,
then with ever more, leaving out what is connected already, until no pair that
could be a link is left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.shingles import mixed, shingle_sets
from tallyline.llm.workers import returns_memory
from tallyline.operators.graph import connected_components
from tallyline.session import materialize

PERMUTATIONS = 128
BANDS = 32
_rng = np.random.default_rng(7)
_FACTORS = _rng.integers(0, 1 << 32, PERMUTATIONS, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _rng.integers(0, 1 << 32, PERMUTATIONS, dtype=np.uint32)
_BAND_FACTORS = _rng.integers(0, 1 << 64, (2, PERMUTATIONS // BANDS), dtype=np.uint64)
_AT_ONCE = 4096  # shingles permuted at once, so long texts need little memory
_CENTRES = 8  # of a group at first, and how many times more in each pass


def min_max_signature(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and greatest permuted shingle for each permutation."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    low = np.full(PERMUTATIONS, 0xFFFFFFFF, np.uint32)
    high = np.zeros(PERMUTATIONS, np.uint32)
    for k in range(0, len(short), _AT_ONCE):
        permuted = np.multiply.outer(_FACTORS, short[k:k + _AT_ONCE])
        permuted += _SHIFTS[:, None]
        np.minimum(low, permuted.min(axis=1), out=low)
        np.maximum(high, permuted.max(axis=1), out=high)
    return low, high


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of the signature."""
    low, high = (x.reshape(BANDS, -1).astype(np.uint64) for x in min_max_signature(shingles))
    sums = (low * _BAND_FACTORS[0] + high * _BAND_FACTORS[1]).sum(axis=1, dtype=np.uint64)
    return mixed(sums + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def _set_key(shingles: np.ndarray) -> str | None:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).hexdigest() \
        if len(shingles) else None


@returns_memory
def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, keys, bands = [], [], []
        for s in shingle_sets(batch.column(1)):
            sizes.append(len(s))
            keys.append(_set_key(s))
            bands.append(band_keys(s) if len(s) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.string()),
             pa.array(bands, pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "set_key", "bands"])


@returns_memory
def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, sets = [], []
        for s in shingle_sets(batch.column(0)):
            keys.append(_set_key(s))
            sets.append(s.view(np.int64))
            if len(keys) == 500:
                yield _as_batch(keys, sets)
                keys, sets = [], []
        yield _as_batch(keys, sets)


def _as_batch(keys: list, sets: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(keys, pa.string()), pa.array(sets, pa.list_(pa.int64()))],
        ["set_key", "shingles"])


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` of set keys whose full sets are alike enough."""
    left = sets.select(F.col("set_key").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("set_key").alias("b"), F.col("shingles").alias("of_b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    # A set much smaller than the other can't reach the share.
    smaller, larger = F.least(F.size("of_a"), F.size("of_b")), F.greatest(
        F.size("of_a"), F.size("of_b"))
    return (pairs.join(right, "b").join(left, "a")
            .where(100 * smaller >= percent * larger)
            .where(100 * common >= percent * (F.size("of_a") + F.size("of_b") - common))
            .select("a", "b"))


def _by_rare_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """``shingle, set_key, size, rest``: the shingles by which links are found.

    Shingles are ordered by the number of sets that have them, and ``rest``
    counts a set's shingles from this one on. If it is the first that two sets
    share, they share no more than the lesser ``rest``.
    """
    each = sets.select("set_key", F.size("shingles").alias("size"),
                       F.explode("shingles").alias("shingle"))
    shared = materialize(each.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1"),
                         "shared-shingles")
    # Those of one set alone come first in the order, and link nothing.
    ordered = each.join(shared, "shingle").groupBy("set_key", "size").agg(
        F.array_sort(F.collect_list(F.struct("n", "shingle"))).alias("found"))
    return (ordered.select("set_key", "size", F.size("found").alias("n_found"),
                           F.posexplode("found").alias("at", "s"))
            .select("s.shingle", "set_key", "size", (F.col("n_found") - F.col("at")).alias("rest"))
            .where(100 * F.col("rest") >= percent * F.col("size")))


def _components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    return materialize(connected_components(nodes, links).select(
        F.col("node").alias("set_key"), "component"), "linked-sets")


def _linked_sets(groups: DataFrame, docs: DataFrame, percent: int) -> DataFrame | None:
    """``set_key, component`` of the sets that share a band with another, by
    confirmed links; None if there are no such sets."""
    bands = groups.select("set_key", F.explode("bands").alias("band"))
    # The counts are written before they are joined: two plain shuffles can be
    # split by Spark when one band holds a large share of the rows.
    shared = materialize(bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1"),
                         "shared-bands")
    members = materialize(bands.join(shared, "band"), "band-members")
    popular = materialize(members.groupBy("set_key").agg(F.sum("n").alias("weight")),
                          "band-weights")
    if popular.isEmpty():
        return None
    members = materialize(members.join(popular, "set_key").select(
        "band", "set_key", F.struct("weight", "set_key").alias("rank")), "ranked-members")
    wanted = popular.join(groups, "set_key").select("doc_id").distinct()
    # Texts are shuffled at every size, not only where the ids are many.
    sets = (docs.join(wanted.hint("merge"), "doc_id", "left_semi").select("text")
            .mapInArrow(_full_sets, "set_key string, shingles array<bigint>")
            .dropDuplicates(["set_key"])
            .join(popular.select("set_key"), "set_key", "left_semi"))
    sets = materialize(sets, "shingle-sets")

    nodes = popular.select(F.col("set_key").alias("node"))
    centres = materialize(members.groupBy("band").agg(
        F.max("rank")["set_key"].alias("centre")), "band-centres")
    pairs = materialize(members.join(centres, "band").where("set_key != centre").select(
        F.greatest("set_key", "centre").alias("a"), F.least("set_key", "centre").alias("b"))
        .distinct(), "candidate-pairs")
    links = materialize(_confirmed(pairs, sets, percent), "confirmed-pairs")
    components = _components(nodes, links)

    placed = materialize(members.select("band", "set_key").join(components, "set_key"),
                         "placed-members")
    apart = materialize(placed.groupBy("band").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n"))
        .where("low != high and n > 2").select("band"), "unconnected-bands")
    if apart.isEmpty():
        return components
    left = materialize(placed.join(apart, "band").select("set_key").distinct(), "unconnected-sets")
    rare = materialize(_by_rare_shingles(sets.join(left, "set_key", "left_semi"), percent),
                       "rare-shingles")
    compared, centres_each = 1, _CENTRES
    while True:
        placed = materialize(rare.join(components, "set_key"), "placed-sets")
        # Groups of up to ``compared`` sets have been compared whole.
        groups = materialize(placed.groupBy("shingle").agg(
            F.count("*").alias("n"), F.min("component").alias("low"),
            F.max("component").alias("high")).where("low != high").where(F.col("n") > compared)
            .select("shingle", "n"), "unconnected-groups")
        if groups.isEmpty():
            return components
        placed = materialize(placed.join(groups, "shingle"), "unconnected-members")
        seat = F.when(F.col("n") > centres_each, F.pmod(F.xxhash64("set_key"), F.lit(centres_each))
                      .cast("string")).otherwise(F.col("set_key"))
        centres = materialize(placed.groupBy("shingle", seat.alias("seat")).agg(
            F.max(F.struct("rest", "size", "set_key", "component")).alias("c"))
            .select("shingle", "c"), "group-centres")
        most = F.least("rest", "c.rest")
        pairs = materialize(placed.join(centres, "shingle").where("component != c.component")
            .where((100 + percent) * most >= percent * (F.col("size") + F.col("c.size")))
            .select(F.greatest("set_key", "c.set_key").alias("a"),
                    F.least("set_key", "c.set_key").alias("b")).distinct(), "candidate-pairs")
        found = materialize(_confirmed(pairs, sets, percent), "confirmed-pairs")
        if not found.isEmpty():
            links = links.unionByName(found)
            components = _components(nodes, links)
        compared, centres_each = centres_each, centres_each * _CENTRES


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    Two documents are linked when their shingle sets' intersection is at
    least ``percent`` % of their union. ``component_id`` is the smallest
    ``doc_id`` reachable over links; the document that has it is ``kept``.

    A null or blank text has no shingles, is linked with nothing and is kept.
    Rows that repeat a ``doc_id`` each get a row. A missing ``doc_id`` counts as
    the smallest: its row is kept, and its component's id is null. Other
    columns of ``docs`` are ignored.
    """
    none = F.lit(-(1 << 63)).cast("bigint")
    docs = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), none).alias("doc_id"), "text")
    signed = materialize(docs.mapInArrow(
        _signatures, "doc_id bigint, n_shingles bigint, set_key string, bands array<bigint>"),
        "signatures")
    groups = materialize(
        signed.where("set_key is not null").groupBy("set_key")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n"),
             F.first("bands").alias("bands")), "shingle-groups")
    linked = _linked_sets(groups, docs, percent)
    label = groups.select("set_key", "n", F.col("doc_id").alias("component_id"))
    if linked is not None:
        # Written before it is joined, so that Spark can split a large component.
        least = materialize(linked.join(groups.select("set_key", "doc_id"), "set_key")
                            .groupBy("component").agg(F.min("doc_id").alias("least")), "least-ids")
        label = (label.join(linked.join(least, "component").select("set_key", "least"),
                            "set_key", "left")
                 .select("set_key", F.when(F.col("least").isNull(), F.col("n"))
                         .otherwise(2).alias("n"),
                         F.coalesce("least", "component_id").alias("component_id")))
    label = materialize(label.where("n > 1").drop("n"), "component-labels")
    found = signed.drop("bands").join(label, "set_key", "left")
    component = F.coalesce("component_id", "doc_id")
    return found.select(F.nullif("doc_id", none).alias("doc_id"), "n_shingles",
                        F.nullif(component, none).alias("component_id"),
                        (F.col("doc_id") == component).alias("kept"))


def without_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates, with all its
    columns: the one with the smallest ``doc_id``. Rows equal in ``doc_id``
    and text count as one."""
    none = F.lit(-(1 << 63)).cast("bigint")
    kept = near_duplicates(docs, percent).where("kept").select(
        F.coalesce("doc_id", none).alias("_id")).distinct()
    names = [F.col(f"`{c}`") for c in docs.columns]
    return (docs.select(F.coalesce(F.col("doc_id").cast("bigint"), none).alias("_id"),
                        F.xxhash64("text").alias("_hash"), F.struct(*names).alias("_doc"))
            .join(materialize(kept, "kept-documents"), "_id", "left_semi")
            .dropDuplicates(["_id", "_hash"]).select("_doc.*"))

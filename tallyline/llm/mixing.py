"""Mixing sources to target weights with hash-threshold histograms.

A source's documents are taken in the order of a hash of their id, up to a
threshold at which the words taken meet the source's budget. The threshold is
found without sorting: words are summed by source and hash bucket, running
sums over the buckets show in which bucket the budget ends, and only that
bucket is split into finer buckets, until a bucket holds a single hash. Each
histogram has at most 4,096 rows a source, whatever the size of the source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
MOST_REPEATS = 3
_BITS = 12  # of the hash, for each level of the histogram
_LEVELS = 4
STEPS = 3


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   most: int = MOST_REPEATS) -> DataFrame:
    """``source, source_size, target``: every source's share of all words.

    Sources in code-point order, null last, take the ``weights`` in turn. No
    target exceeds ``most`` times its source's size; what is over goes to the
    others by weight. With sources ordered by size per weight, those that hit
    their ceiling come first, so one pass of running sums finds the common
    level ``target / weight`` of the rest. There is one row a source here.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy(F.col("source_size") / F.col("weight"),
                             F.col("source").asc_nulls_last())
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_room.rowsBetween(0, Window.unboundedFollowing)
    everywhere = by_room.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    place = (F.row_number().over(by_name) - 1) % len(weights)
    room = most * F.col("source_size")
    rest = F.sum("source_size").over(everywhere) - F.coalesce(F.sum(room).over(before), F.lit(0))
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                               (place + 1).cast("int")))
            .withColumn("level", rest / F.sum("weight").over(onward))
            # The first source below its ceiling sets the level for all after it.
            .withColumn("level", F.first(F.when(
                F.col("level") * F.col("weight") <= room, F.col("level")),
                ignorenulls=True).over(everywhere))
            .select("source", "source_size", F.least(
                room.cast("double"), F.coalesce(F.col("level") * F.col("weight"), room)
            ).alias("target")))


def _bucket(level: int) -> Column:
    """Bits of the hash that name a bucket within its parent."""
    return F.shiftrightunsigned("hash", 64 - _BITS * (level + 1)).bitwiseAND(
        F.lit((1 << _BITS) - 1))


def _prefix(level: int) -> Column:
    """Bits of the hash above ``level``; 0 for the first."""
    return F.shiftrightunsigned("hash", 64 - _BITS * level) if level else F.lit(0).cast("bigint")


def _same(source: str = "source", of: str = "of") -> Column:
    return F.col(source).eqNullSafe(F.col(of))


def hash_thresholds(sizes: DataFrame, budgets: DataFrame) -> DataFrame:
    """``of, threshold, left``: the documents whose leading hash bits are below
    a source's ``threshold`` hold as many words as fit its budget ``left``, and
    what then is left of it."""
    edge = budgets.select("of", "left", F.lit(0).cast("bigint").alias("threshold"))
    running = Window.partitionBy("of").orderBy("bucket")
    for level in range(_LEVELS):
        inside = sizes.join(edge.select("of", "threshold"),
                            _same() & (_prefix(level) == F.col("threshold")))
        histogram = (inside.groupBy("of", _bucket(level).alias("bucket"))
                     .agg(F.sum("size").alias("words"))
                     .withColumn("until", F.sum("words").over(running)))
        # Whole buckets that fit come before the one that the budget ends in.
        fits = (histogram.join(edge.select(F.col("of").alias("own"), "left"), _same("of", "own"))
                .groupBy("own").agg(
                    F.max(F.when(F.col("until") <= F.col("left"), F.col("until"))).alias("used"),
                    F.min(F.when(F.col("until") > F.col("left"), F.col("bucket"))).alias("next")))
        edge = materialize(edge.join(fits, _same("of", "own"), "left").select(
            "of", (F.col("left") - F.coalesce("used", F.lit(0))).alias("left"),
            (F.col("threshold") * (1 << _BITS) + F.coalesce("next", F.lit((1 << _BITS) - 1)))
            .alias("threshold")), "mix-thresholds")
    return edge


def mix_plan(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS,
             most: int = MOST_REPEATS) -> tuple[DataFrame, DataFrame]:
    """The sizes of all documents, and for each source what its mix takes.

    Every document is taken ``repeats`` times. What is left of the target is
    filled by one more copy of some documents, in ``steps``: those that are no
    longer than what is left and whose hash is below a threshold. The document
    at a threshold may be long, so the next step goes on with shorter ones.
    """
    sizes = materialize(docs.select("doc_id", "source", _size().alias("size"),
                                    _hash().alias("hash")), "mix-sizes")
    targets = source_targets(sizes, weights, most)
    repeats = F.least(F.floor(F.coalesce(F.col("target") / F.nullif(
        "source_size", F.lit(0)), F.lit(0))), F.lit(most)).cast("bigint")
    plan = materialize(targets.select(
        F.col("source").alias("of"), "source_size", "target", repeats.alias("repeats"),
        (F.col("target") - repeats * F.col("source_size")).alias("left"),
        F.array().cast("array<struct<longest:bigint,until:bigint>>").alias("steps")),
        "mix-budgets")
    for _ in range(STEPS):
        fitting = sizes.join(plan, _same()).where(
            F.col("size").between(1, F.col("left")) & ~_once_more())
        found = hash_thresholds(fitting.select("source", "size", "hash"), plan).select(
            F.col("of").alias("own"), F.col("left").alias("rest"), "threshold")
        step = F.struct(F.floor("left").alias("longest"), F.col("threshold").alias("until"))
        plan = materialize(plan.join(found, _same("of", "own")).select(
            "of", "source_size", "target", "repeats", F.col("rest").alias("left"),
            F.concat("steps", F.array(step)).alias("steps")), "mix-plan")
    return sizes, plan


def _size() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")


def _hash() -> Column:
    return F.xxhash64("doc_id")


def _once_more() -> Column:
    return F.exists("steps", lambda s: (F.col("size") <= s["longest"])
                    & (_prefix(_LEVELS) < s["until"]))


def _times() -> Column:
    """How often the mix takes a row with ``size``, ``hash`` and its plan."""
    return F.col("repeats") + _once_more().cast("int")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                most: int = MOST_REPEATS) -> DataFrame:
    """``doc_id, size, source_size, target, taken`` for every row of ``docs``.

    ``size`` counts the text's words (0 for a null or blank text), ``target``
    is what the document's source should give to the mix, and ``taken`` is how
    many words the mix takes of the document: a whole multiple of its size, at
    most ``most``. Which documents are taken depends on their ids and sizes
    alone, so reruns agree; equal rows are taken together. A null source is a
    source of its own. Other columns of ``docs`` are ignored.
    """
    sizes, plan = mix_plan(docs, weights, most)
    return sizes.join(plan, _same()).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * _times()).alias("taken"))


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                    most: int = MOST_REPEATS) -> DataFrame:
    """The mix itself: ``docs``' rows, each as often as the mix takes it."""
    _, plan = mix_plan(docs, weights, most)
    # Own columns are kept in a struct, so that none can clash with the plan's.
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                       "source", _size().alias("size"), _hash().alias("hash"))
    return (rows.join(plan, _same())
            .select("doc", F.explode(F.array_repeat(F.lit(0), _times().cast("int"))))
            .select("doc.*"))

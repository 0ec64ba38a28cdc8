"""Repeated passages across documents, removed byte by byte.

A byte goes if a string of 50 bytes that covers it also starts in a document
with a smaller id. Comparing all documents' suffixes with each other would not
scale, so the work is dealt by content first. In every 50-byte window the
24-byte string with the smallest hash is its anchor; equal windows have equal
anchors, so only text around anchors that occur in two documents can repeat.

Such a stretch of text is first known by two hashes alone. Whoever shares a
whole stretch with an earlier document repeats all of it. Only where stretches
around one anchor differ, as at the edges of a quoted passage, are their bytes
compared: one stretch of each kind goes to the anchor's shard, the shard sorts
the suffixes of its stretches (Larsson and Sadakane's refinement: ranks by 8
bytes double until they tell 32 bytes apart), and equal neighbours in the order
are repeats. An anchor with very many different stretches is compared by single
windows instead, which Spark can aggregate before it shuffles them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.shingles import _BASE, _BASE_INVERSE, _BYTE_VALUES, _powers_of, mixed, slices
from tallyline.llm.workers import returns_memory
from tallyline.session import materialize

WINDOW = 50
ANCHOR = 24
RANGE_BYTES = 4 << 20  # of text, for each range of anchors that is merged at once
SHARD_BYTES = 1 << 24
SEARCHED_BYTES = 1 << 20  # of a shard's stretches that are sorted at once
# Stretches, and their bytes, around an anchor that are still sorted together.
MANY_STRETCHES, MANY_BYTES = 20_000, 2 << 20
_TEXTS_AT_ONCE = 1000
_PLACES = WINDOW - ANCHOR + 1  # anchors' places in a window


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each run of windows of ``data`` that share an anchor: the hashes of
    the anchor and of the whole run's bytes, and where these start and end."""
    if len(data) < WINDOW:
        return (np.zeros(0, np.int64),) * 4
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _powers_of(_BASE, len(data)), out=sums[1:])
    n = len(data) - ANCHOR + 1
    hashes = mixed((sums[ANCHOR:] - sums[:n]) * _powers_of(_BASE_INVERSE, len(data))[:n])
    # The smallest of each run of _PLACES hashes, by doubling the run.
    least, width = hashes, 1
    while width < _PLACES:
        step = min(width, _PLACES - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    start = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
    end = np.r_[start[1:], len(least)] - 1 + WINDOW
    wholes = mixed((sums[end] - sums[start]) * _powers_of(_BASE_INVERSE, len(data))[start])
    return least[start].view(np.int64), wholes.view(np.int64), start, end


def suffix_ranks(data: np.ndarray) -> np.ndarray:
    """For each position, a number that is equal where the next 50 bytes are.

    Suffixes are ranked by their first 8 bytes, and ranks of ``h`` bytes at
    two places give those of ``2h``; only suffixes that still share a rank are
    sorted again. Two ranks of 32 bytes, 18 apart, cover 50.
    """
    padded = np.r_[data, np.zeros(64, np.uint8)]
    key = np.zeros(len(data), np.uint64)
    for k in range(8):
        key = (key << np.uint64(8)) | padded[k:k + len(data)]
    order = np.argsort(key)
    rank = np.zeros(len(data) + 64, np.int64)
    rank[order] = 1 + _starts(key[order])
    for h in (8, 16, 18):
        ranked = rank[order]
        apart = np.r_[True, ranked[1:] != ranked[:-1], True]
        open_ = np.flatnonzero(~(apart[:-1] & apart[1:]))  # suffixes with an equal neighbour
        some = order[open_]
        # Ranks are below 2**32, so both make one number, which sorts faster.
        some = some[np.argsort(rank[some] << 32 | rank[some + h])]
        order[open_] = some
        a, b = rank[some], rank[some + h]
        new = np.r_[True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])] if len(some) else np.zeros(0, bool)
        fresh = rank.copy()
        fresh[some] = 1 + open_[np.maximum.accumulate(np.where(new, np.arange(len(some)), 0))] \
            if len(some) else 0
        rank = fresh
    return rank[:len(data)]


def _starts(ordered: np.ndarray) -> np.ndarray:
    """For each of the ordered values, where its run of equal ones starts."""
    new = np.r_[True, ordered[1:] != ordered[:-1]] if len(ordered) else np.zeros(0, bool)
    return np.maximum.accumulate(np.where(new, np.arange(len(ordered)), 0)) if len(ordered) \
        else np.zeros(0, np.int64)


def repeated_ranges_of(stretches: list[bytes], doc_ids: np.ndarray) -> tuple[np.ndarray, ...]:
    """What an earlier document has of each stretch: its number, start, end."""
    data = np.frombuffer(b"".join(stretches), np.uint8)
    sizes = np.array([len(s) for s in stretches], np.int64)
    windows = sizes - WINDOW + 1
    of = np.repeat(np.arange(len(stretches)), windows)
    at = np.arange(len(of)) - np.repeat(np.cumsum(windows) - windows, windows)
    rank = suffix_ranks(data)[np.repeat(np.cumsum(sizes) - sizes, windows) + at]
    order = np.argsort(rank)
    ranked, owners = rank[order], doc_ids[of[order]]
    runs = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]][:len(order)])
    least = np.repeat(np.minimum.reduceat(owners, runs) if len(runs) else owners,
                      np.diff(np.r_[runs, len(order)]))
    hit = np.sort(order[owners > least])
    return _joined(of[hit], at[hit], at[hit] + WINDOW)


def _joined(of: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
    """Ordered ranges, with those of one text that touch made one."""
    if not len(of):
        return of, start, end
    first = np.flatnonzero(np.r_[True, (of[1:] != of[:-1]) | (start[1:] > end[:-1])])
    return of[first], start[first], end[np.r_[first[1:], len(of)] - 1]


def _planes(values: np.ndarray) -> bytes:
    """The values' first bytes, then their second bytes and so on: most of them
    are alike then, and Spark's compression removes them from the shuffle."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def _from_planes(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _in_two_documents(hashes: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Which of the rows, in the order of ``hashes``, have one that occurs in
    more than one document."""
    starts = _starts(hashes)
    mixed_ = np.zeros(len(hashes) + 1, bool)
    mixed_[starts[1:][(starts[1:] == starts[:-1]) & (doc_ids[1:] != doc_ids[:-1])]] = True
    return mixed_[starts]


_LIKELY = pa.schema([("place", pa.int64()), ("doc_id", pa.int64()), ("firsts", pa.list_(pa.int32())),
                     ("anchors", pa.binary()), ("doc_ids", pa.binary()), ("positions", pa.binary())])


def _by_document(doc_ids: np.ndarray, first: np.ndarray) -> pa.RecordBatch:
    """One row a document, with the positions of its shared anchors."""
    order = np.argsort(doc_ids, kind="stable")
    doc_ids, first = doc_ids[order], first[order].astype(np.int32)
    cut = np.flatnonzero(np.r_[True, doc_ids[1:] != doc_ids[:-1]]) if len(doc_ids) else doc_ids
    nothing = pa.nulls(len(cut), pa.binary())
    return pa.RecordBatch.from_arrays(
        [pa.array(-1 - doc_ids[cut] % 1_000_003), pa.array(doc_ids[cut]),
         pa.ListArray.from_arrays(pa.array(np.r_[cut, len(first)], pa.int32()), pa.array(first)),
         nothing, nothing, nothing], schema=_LIKELY)


def whole_groups(batches: Iterator[pa.RecordBatch], n_bytes: int) -> Iterator[pa.Table]:
    """Rows sorted by their first column, in tables of about ``n_bytes`` that
    never part rows of one value: what a task holds doesn't grow with its input."""
    held, size, last = [], 0, None
    for batch in batches:
        values = batch.column(0).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), len(values)]
        for a, b in zip(cuts, cuts[1:]):
            if a == b:
                continue
            if held and values[a] != last and size >= n_bytes:
                yield pa.Table.from_batches(held)
                held, size = [], 0
            held.append(batch.slice(a, b - a))
            size, last = size + held[-1].nbytes, values[a]
    if held:
        yield pa.Table.from_batches(held)


def _local_anchors(ranges: int):
    """Anchors of each batch of documents, sorted and cut into ranges of hashes.

    Those shared within the batch are reported at once, and only one of each
    goes on, so a common passage sends a row a batch, not a document.
    """
    @returns_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds = np.linspace(-(2 ** 63), 2 ** 63, ranges + 1)[1:-1].astype(np.int64)
        for batch in (b.slice(k, _TEXTS_AT_ONCE) for b in batches
                      for k in range(0, len(b), _TEXTS_AT_ONCE)):
            ids, row, found = batch.column(0).to_numpy(zero_copy_only=False), 0, []
            for data, offsets in slices(batch.column(1)):
                for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                    hashes, _, first, _ = anchors(data[a:b])
                    found.append((hashes, np.full(len(hashes), ids[row]), first))
                    row += 1
            if not found:
                continue
            hashes, doc_ids, first = (np.concatenate(x) for x in zip(*found))
            order = np.argsort(hashes, kind="stable")
            hashes, doc_ids, first = hashes[order], doc_ids[order], first[order]
            shared = _in_two_documents(hashes, doc_ids)
            yield _by_document(doc_ids[shared], first[shared])
            sent = ~shared | (_starts(hashes) == np.arange(len(hashes)))
            first = np.where(shared, -1, first)[sent].astype(np.int32)
            hashes, doc_ids = hashes[sent], doc_ids[sent]
            cuts = [0, *np.searchsorted(hashes, bounds).tolist(), len(hashes)]
            rows = [(k, None, None, _planes(hashes[a:b]), _planes(doc_ids[a:b]),
                     _planes(first[a:b])) for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*rows), _LIKELY)] if rows else
                [pa.array([], f.type) for f in _LIKELY], schema=_LIKELY)
    return run


@returns_memory
def _merged_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Anchors of each range from all batches, and what is known already."""
    def rows(doc_ids: np.ndarray, first: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(doc_ids), pa.array(first.astype(np.int32))], ["doc_id", "first"])

    for table in whole_groups(batches, 1):
        for known in table.filter(table.column("doc_id").is_valid()).to_batches():
            firsts = known.column("firsts")
            yield rows(np.repeat(known.column("doc_id").to_numpy(), firsts.value_lengths().to_numpy()),
                       firsts.flatten().to_numpy())
        sent = table.filter(table.column("anchors").is_valid())
        if not len(sent):
            continue
        hashes, doc_ids, first = (
            np.concatenate([_from_planes(x.as_buffer(), kind) for x in sent.column(c)])
            for c, kind in (("anchors", np.int64), ("doc_ids", np.int64), ("positions", np.int32)))
        order = np.argsort(hashes, kind="stable")
        hashes, doc_ids, first = hashes[order], doc_ids[order], first[order]
        # A position of -1 stands for an anchor shared within its batch.
        runs = _starts(hashes)
        reported = np.zeros(len(hashes), bool)
        reported[runs[first < 0]] = True
        shared = (_in_two_documents(hashes, doc_ids) | reported[runs]) & (first >= 0)
        yield rows(doc_ids[shared], first[shared])


@returns_memory
def _marked_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The stretches that start in ``firsts``, by their hashes.

    What an earlier document of the same batch has as a whole is a repeat
    already and comes without hashes, so a common passage sends its stretches
    on once a batch, not once a document.
    """
    for batch in (b.slice(k, _TEXTS_AT_ONCE) for b in batches for k in range(0, len(b), _TEXTS_AT_ONCE)):
        found, row = [], 0
        firsts = batch.column("firsts")
        for data, offsets in slices(batch.column("text")):
            for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                columns = anchors(data[a:b])
                likely = np.isin(columns[2], firsts[row].values.to_numpy())
                found.append((np.full(likely.sum(), row), *(c[likely] for c in columns)))
                row += 1
        if not found:
            continue
        of, anchor, whole, start, end = (np.concatenate(x) for x in zip(*found))
        doc_ids = batch.column("doc_id").to_numpy()[of]
        order = np.lexsort((doc_ids, whole, anchor))
        a, w = anchor[order], whole[order]
        new = np.r_[True, (a[1:] != a[:-1]) | (w[1:] != w[:-1])][:len(order)]
        least = doc_ids[order][np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
        repeat = np.zeros(len(order), bool)
        repeat[order] = doc_ids[order] > least
        done, left = _joined(of[repeat], start[repeat], end[repeat]), ~repeat
        of, start, end = (np.r_[x, y[left]].astype(np.int32) for x, y in zip(done, (of, start, end)))
        known = np.arange(len(of)) < len(done[0])
        hashes = [pa.array(np.r_[np.zeros(len(done[0]), np.int64), x[left]], mask=known)
                  for x in (anchor, whole)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(of)), batch.column("text_hash").take(pa.array(of)),
             pa.array(start), pa.array(end), *hashes],
            ["doc_id", "text_hash", "start", "end", "anchor", "whole"])


_PIECE = pa.schema([("key", pa.int64()), ("doc_id", pa.int64()), ("text_hash", pa.int64()),
                    ("start", pa.int32()), ("piece", pa.binary())])


@returns_memory
def _cut_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of ``stretches``: whole, keyed by anchor, or for a crowded
    anchor each window alone, without a key."""
    def packed(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [[]] * len(_PIECE)
        return pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(columns, _PIECE)], schema=_PIECE)

    rows = []
    for batch in batches:
        for doc_id, text, text_hash, stretches in zip(*batch.columns):
            doc_id, text_hash, data = doc_id.as_py(), text_hash.as_py(), text.as_py().encode()
            fields = (stretches.values.field(k).to_pylist() for k in range(4))
            for anchor, start, end, crowded in zip(*fields):
                if crowded:
                    rows += [(None, doc_id, text_hash, k, data[k:k + WINDOW])
                             for k in range(start, end - WINDOW + 1)]
                else:
                    rows.append((anchor, doc_id, text_hash, start, data[start:end]))
            if len(rows) > 20_000:
                yield packed(rows)
                rows = []
    yield packed(rows)


@returns_memory
def _search_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeats among a shard's stretches, some anchors at a time."""
    for table in whole_groups(batches, SEARCHED_BYTES):
        which, start, end = repeated_ranges_of(table.column("piece").to_pylist(),
                                               table.column("doc_id").to_numpy())
        shift = table.column("start").to_numpy()[which]
        yield pa.RecordBatch.from_arrays(
            [*(table.column(c).combine_chunks().take(pa.array(which)) for c in ("doc_id", "text_hash")),
             pa.array((start + shift).astype(np.int32)), pa.array((end + shift).astype(np.int32))],
            _RANGE)


_RANGE = ["doc_id", "text_hash", "start", "end"]
_RANGE_TYPES = "doc_id bigint, text_hash bigint, start int, end int"


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, ranges``: bytes covered by 50-byte windows that a
    document with a smaller id has as well, as (start, end)."""
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    text_bytes = docs.agg(F.sum(F.octet_length("text").cast("bigint"))).first()[0] or 0
    ranges = max(partitions, -(-text_bytes // RANGE_BYTES))
    likely = materialize(
        docs.mapInArrow(_local_anchors(ranges), "place bigint, doc_id bigint, "
                        "firsts array<int>, anchors binary, doc_ids binary, positions binary")
        .repartition(partitions, "place").sortWithinPartitions("place")
        .mapInArrow(_merged_anchors, "doc_id bigint, first int")
        .groupBy("doc_id").agg(F.collect_list("first").alias("firsts")),
        "likely-documents")
    texts = docs.withColumn("text_hash", F.xxhash64("text"))
    # Texts are shuffled at every size, not only where the other side is large.
    marked = materialize(texts.join(likely.hint("merge"), "doc_id").mapInArrow(
        _marked_stretches, f"{_RANGE_TYPES}, anchor bigint, whole bigint"), "marked-stretches")

    # Whoever shares a whole stretch with an earlier document repeats all of it.
    stretches = marked.where("anchor is not null")
    owners = materialize(stretches.groupBy("anchor", "whole").agg(
        F.min("doc_id").alias("owner"), F.max(F.col("end") - F.col("start")).alias("size")),
        "stretch-owners")
    varied = materialize(owners.groupBy("anchor").agg(
        F.count("*").alias("kinds"), F.sum("size").alias("size")).where("kinds > 1").select(
        "anchor", ((F.col("kinds") > MANY_STRETCHES) | (F.col("size") > MANY_BYTES)).alias("crowded")),
        "varied-anchors")
    placed = materialize(
        stretches.join(owners.drop("size"), ["anchor", "whole"]).join(varied, "anchor", "left")
        .where("doc_id > owner or crowded is not null")
        .select(*_RANGE, "anchor", "crowded", (F.col("doc_id") > F.col("owner")).alias("repeat")),
        "placed-stretches")

    # The bytes of one document's stretch of each kind, where kinds differ.
    open_ = placed.where("not repeat")
    total = open_.agg(F.sum(F.col("end") - F.col("start"))).first()[0] or 0
    wanted = open_.groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct(
        "anchor", "start", "end", "crowded")).alias("stretches"))
    pieces = materialize(
        texts.join(wanted.hint("merge"), ["doc_id", "text_hash"])
        .select("doc_id", "text", "text_hash", "stretches")
        .mapInArrow(_cut_pieces, "key bigint, doc_id bigint, text_hash bigint, start int, piece binary"),
        "stretch-pieces")
    sorted_ = (pieces.where("key is not null")
               .repartition(max(partitions, -(-total // SHARD_BYTES)), "key").sortWithinPartitions("key")
               .mapInArrow(_search_shard, _RANGE_TYPES))
    windows = pieces.where("key is null").drop("key")
    least = materialize(windows.groupBy("piece").agg(F.min("doc_id").alias("owner")), "window-owners")
    single = windows.join(least, "piece").where("doc_id > owner").select(
        "doc_id", "text_hash", "start", (F.col("start") + WINDOW).alias("end"))
    return (marked.where("anchor is null").select(*_RANGE)
            .unionByName(placed.where("repeat").select(*_RANGE))
            .unionByName(sorted_).unionByName(single)
            .groupBy("doc_id", "text_hash")
            .agg(F.collect_list(F.struct("start", "end")).alias("ranges")))


def _merged(ranges: pa.StructArray) -> tuple[list[int], list[int]]:
    """The starts and ends of the runs that the ranges cover together."""
    start, end = (ranges.field(k).to_numpy(zero_copy_only=False) for k in (0, 1))
    order = np.argsort(start, kind="stable")
    start, end = start[order], np.maximum.accumulate(end[order]) if len(end) else end
    first = np.flatnonzero(np.r_[True, start[1:] > end[:-1]]) if len(end) else order
    return start[first].tolist(), end[np.r_[first[1:], len(end)] - 1].tolist() if len(end) else []


@returns_memory
def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, text, ranges in zip(*batch.columns):
            data = (text.as_py() or "").encode()
            first, end = _merged(ranges.values) if ranges.is_valid else ([], [])
            kept = b"".join(data[a:b] for a, b in zip([0, *end], [*first, len(data)]))
            rows.append((doc_id.as_py(), len(data), len(data) - len(kept), len(first), kept))
        columns = zip(*rows) if rows else [[]] * 5
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 4 + [pa.binary()])],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every row of ``docs``.

    ``kept`` are the bytes of the text (UTF-8) that no repeated 50-byte string
    covers; ``n_spans`` counts the removed runs. A null text is empty. Rows
    with equal ids count as one document's, and a missing id as the smallest.
    Other columns of ``docs`` are ignored.
    """
    none = F.lit(-(1 << 63)).cast("bigint")
    docs = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), none).alias("doc_id"), "text")
    found = materialize(repeated_ranges(docs), "repeats")
    return (docs.withColumn("text_hash", F.xxhash64("text"))
            .join(found, ["doc_id", "text_hash"], "left").select("doc_id", "text", "ranges")
            .mapInArrow(_kept, "doc_id bigint, n_bytes bigint, n_removed bigint, "
                               "n_spans bigint, kept binary")
            .withColumn("doc_id", F.nullif("doc_id", none)))

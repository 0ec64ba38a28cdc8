"""Document fingerprints from closed syncmers, in DataFrame functions only.

A run of seven words is an anchor when the smallest hash among its inner pairs
of words lies at its start or end. That depends on the seven words alone, so
texts that share a passage share its anchors, whatever surrounds it: any eleven
words in common hold at least one. About every third run is an anchor. A
fingerprint keeps all of them with their places, so it also tells where two
texts meet.

Scripts that don't part words by spaces give a word for each character, and
longer strings without spaces are cut, so such texts have anchors too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Thai to Burmese, Khmer, kana, and Chinese characters.
_UNSPACED = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"
WORD = rf"[{_UNSPACED}]|[^\x20\x09-\x0D{_UNSPACED}]{{1,24}}"
RUN = 7
# Before and after the words, so that short texts and edges have anchors too.
_EDGE = 4


def with_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """``df`` with ``name``: the fingerprint of column ``text``, an array of
    (at, hash) in order of the text, ``at`` being the number of words before the
    anchor (negative where it starts before the text). A null text, an empty one
    and one of white space are alike."""
    words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(f"({WORD})"), F.lit(1))
    edges = range(1, _EDGE + 1)
    # Each step is a column of its own, so that it is computed once a row.
    df = df.withColumn("_words", F.concat(
        F.array(*[F.lit(-k) for k in edges]).cast("array<bigint>"),
        F.transform(words, lambda w: F.xxhash64(w)),
        F.array(*map(F.lit, edges)).cast("array<bigint>")))
    df = df.withColumn("_pairs", F.zip_with(
        F.slice("_words", 1, F.size("_words") - 1), F.slice("_words", 2, F.size("_words") - 1),
        lambda a, b: F.xxhash64(a, b)))
    at = lambda i, k: F.get("_pairs", i + k)
    last = RUN - 2
    anchors = F.transform("_pairs", lambda first, i: F.when(
        F.least(first, at(i, last)) <= F.least(*[at(i, k) for k in range(1, last)]),
        F.struct((i - _EDGE).alias("at"),
                 F.xxhash64(first, *[at(i, k) for k in range(2, last, 2)], at(i, last)).alias("hash"))))
    # The last pairs start no whole run.
    whole = F.slice(anchors, 1, F.size("_pairs") - last)
    return df.withColumn(name, F.array_compact(whole)).drop("_words", "_pairs")


def likeness(a: str, b: str) -> Column:
    """The share of different anchors that both have, 0 to 1, 1 for equal texts."""
    own, other = F.array_distinct(F.col(a)["hash"]), F.array_distinct(F.col(b)["hash"])
    common = F.size(F.array_intersect(own, other))
    return F.coalesce(common / F.nullif(F.size(own) + F.size(other) - common, F.lit(0)), F.lit(1.0))


def as_text(fingerprint: str) -> Column:
    """``at:hash`` of each anchor."""
    return F.array_join(F.transform(fingerprint, lambda a: F.concat_ws(
        ":", a["at"], F.lower(F.hex(a["hash"])))), " ")


def _place(value: Column, bounds: list[int]) -> Column:
    """How many of the ascending ``bounds`` are at most ``value``, found in
    two steps of about the square root of their number."""
    if not bounds:
        return F.lit(0)
    step = max(1, round(len(bounds) ** 0.5))
    count = lambda array: F.size(F.filter(array, lambda b: b <= value))
    coarse = count(F.array(*map(F.lit, bounds[::step])))
    fine = count(F.slice(F.array(*map(F.lit, bounds)), F.greatest(coarse - 1, F.lit(0)) * step + 1,
                         step))
    return F.greatest(coarse - 1, F.lit(0)) * step + fine


def with_next_document(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``docs`` with ``next_<column>``: values of the document with the next
    smaller ``doc_id``; the smallest is followed by the largest.

    Documents are dealt into ranges of ``doc_id``, and each range also gets
    the first document of the one after it, so each row is moved once and no
    task orders all of them. Ties are ordered by the text's hash; a missing
    ``doc_id`` comes last.
    """
    spark = docs.sparkSession
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-(1 << 63)).cast("bigint"))
    bounds = docs.select(F.percentile_approx(key, [k / ranges for k in range(1, ranges)], 10_000)
                         ).first()[0] or []
    docs = docs.withColumn("_key", key).withColumn("_tie", F.xxhash64("text"))
    docs = docs.withColumn("_range", _place(F.col("_key"), sorted(set(bounds))))
    # One row a range: the first in descending order, and the range before it.
    heads = (docs.groupBy("_range").agg(F.max(F.struct("_key", "_tie")).alias("head")).collect())
    heads.sort(key=lambda r: -r["_range"])
    if not heads:
        return docs.select("*", *[F.col(c).alias(f"next_{c}") for c in columns]).drop(
            "_key", "_tie", "_range")
    follows = spark.createDataFrame(
        [(h.head["_key"], h.head["_tie"], heads[k - 1]["_range"]) for k, h in enumerate(heads)],
        "_key bigint, _tie bigint, _after int")
    extra = (docs.join(F.broadcast(follows), ["_key", "_tie"])
             .dropDuplicates(["_key", "_tie", "_after"]).withColumn("_range", F.col("_after"))
             .drop("_after").withColumn("_extra", F.lit(1)))
    order = Window.partitionBy("_range").orderBy("_extra", F.col("_key").desc(),
                                                 F.col("_tie").desc())
    both = docs.withColumn("_extra", F.lit(0)).unionByName(extra)
    return (both.select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns])
            .where("_extra = 0").drop("_key", "_tie", "_range", "_extra"))


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of each row's text and of an edited copy of it.

    In the copy, the last third of the text gives way to the start of the next
    document's. Returns ``doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next``. A null text is empty;
    repeated rows each get a row, and other columns of ``docs`` are ignored.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # Only texts are moved; their fingerprints are made where they arrive.
    both = with_next_document(docs, ["text"])
    n = F.length("text")
    third = F.floor(n / 3).cast("int")
    both = both.select("doc_id", "text", "next_text", n.cast("bigint").alias("n_chars"), F.concat(
        F.substring("text", F.lit(1), n - third), F.substring("next_text", F.lit(1), third)
    ).alias("edited"))
    for column, name in (("text", "own"), ("next_text", "next_own"), ("edited", "changed")):
        both = with_fingerprint(both, column, name)
    return both.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        as_text("own").alias("fingerprint"), as_text("changed").alias("edited_fingerprint"),
        likeness("own", "changed").alias("near_edited"),
        likeness("own", "next_own").alias("near_next"))

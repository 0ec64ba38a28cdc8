"""Personal data in whole texts, in DataFrame functions only.

Seed entities (e-mail and IP addresses, payment cards, phone numbers) are
found by their form. The words before them become lexical patterns. In the graph
of patterns and the instances that follow them, a pattern is trusted for a kind
if almost all its different instances are known as that kind; an unknown instance
then scores by the trusted share of the patterns that it follows, and counts as
an identifier from a certain score on. Identifiers found this way are known in
the next round and lead to further patterns.

The graph is never written as a whole: words and what follows them are read from
the texts again for each step, and only counts and what is trusted are kept.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.session import materialize

KINDS = ("email", "ip", "card", "phone")
# The forms, each written so that a failed attempt is not repeated from every
# character of a long run, and so that long runs need no recursion.
_FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
ROUNDS = 3
LEAST_SEEDS = 5  # different known instances that a trusted pattern has
LEAST_SCORE = 0.8  # their share of its instances
LEAST_INSTANCE_SCORE = 0.3
# Stands in place of a seed's first character, before the number of its kind.
_MARK = "\uE000"
_SPANS = "array<struct<start:int,kind:int,end:int>>"


def _valid(kind: str, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        return found.rlike(
            r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(?:\.|$)){4}$")
    if kind == "card":
        return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _placed(text: Column, form: str, found: Column,
            make: Callable[[Column, Column, Column], Column], kind: str) -> Column:
    """``make(match, start, end)`` for each of the ``found`` matches; positions
    are running sums of the lengths of the matches and the texts between."""
    nothing = F.array().cast(f"array<{kind}>")
    between = F.split(text, form, -1)

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["between"])
        end = start + F.length(pair["found"])
        return F.struct(end.alias("at"), F.concat(
            state["out"], F.array(make(pair["found"], start, end)).cast(f"array<{kind}>")
        ).alias("out"))

    pairs = F.zip_with(found, F.slice(between, 1, F.size(found)),
                       lambda f, b: F.struct(f.alias("found"), b.alias("between")))
    placed = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), nothing.alias("out")),
                         add, lambda state: state["out"])
    return F.when(F.size(found) > 0, placed).otherwise(nothing)


def _seed_spans(text: Column, found: dict[str, Column]) -> Column:
    """All valid seed entities of ``text`` as (start, kind, end), in order."""
    spans = []
    for k, kind in enumerate(KINDS):
        placed = _placed(text, _FORMS[kind], found[kind], lambda f, start, end, kind=kind, k=k:
                         F.when(_valid(kind, f), F.struct(
                             start.alias("start"), F.lit(k).alias("kind"), end.alias("end"))),
                         "struct<start:int,kind:int,end:int>")
        spans.append(F.filter(placed, lambda s: s.isNotNull()))
    return F.array_sort(F.concat(*spans))


def _all_of(form: str, text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"({form})"), F.lit(1))


def _marked(text: Column, seeds: Column) -> Column:
    """``text`` at its full length, with each seed as one word that tells its kind."""
    def mark(state: Column, s: Column) -> Column:
        begin = F.greatest(state["at"], s["start"])
        rest = lambda at: F.translate(F.substring(text, at + 1, s["end"] - at), "\x20", "_")
        return F.struct(
            F.greatest(state["at"], s["end"]).alias("at"),
            F.concat(state["out"], F.substring(text, state["at"] + 1, begin - state["at"]),
                     F.when(s["start"] >= state["at"], F.concat(
                         F.lit(_MARK), s["kind"].cast("string"), rest(begin + 2)))
                     .otherwise(rest(begin))).alias("out"))

    text = F.translate(text, _MARK, "?")
    whole = F.aggregate(seeds, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), mark,
                        lambda state: F.concat(state["out"], F.substring(
                            text, state["at"] + 1, F.length(text))))
    return F.when(F.size(seeds) > 0, whole).otherwise(text)


def _instances(found: DataFrame) -> DataFrame:
    """Every word as ``instance``, the lower-case word before it as ``pattern``
    (null for a text's first), and ``known``, its kind if it is a seed."""
    words = found.select("doc_id", "text_hash", F.split("marked", r"\s+").alias("words"))
    return words.select("doc_id", "text_hash", F.posexplode(F.transform("words", lambda w, i: F.struct(
        F.lower(F.get("words", i - 1)).alias("pattern"), w.alias("instance")))).alias("at", "w")).select(
        "doc_id", "text_hash", "at", "w.*", F.when(F.col("w.instance").contains(_MARK), F.substring(
            F.substring_index("w.instance", _MARK, -1), 1, 1).cast("int")).alias("known")).where(
        "instance != ''")


def _identifiers(found: DataFrame) -> DataFrame | None:
    """``instance, kind`` of identifiers that trusted patterns reveal, if any."""
    instances = _instances(found)
    unknown = instances.where("known is null").select("pattern", "instance")
    # A seed is no pattern for what follows it.
    follows = instances.where(F.col("pattern").isNotNull() & ~F.col("pattern").contains(_MARK))
    seeds = _instances(found.where(F.size("seeds") > 0)).where("known is not null").select(
        "pattern", "instance", F.col("known").alias("kind"))
    identifiers, count = None, 0
    for _ in range(ROUNDS):
        known = seeds if identifiers is None else seeds.unionByName(
            unknown.join(identifiers, "instance").select("pattern", "instance", "kind"))
        seeded = materialize(known.where(F.col("pattern").isNotNull() & ~F.col("pattern").contains(_MARK))
                             .distinct().groupBy("pattern", "kind").agg(F.count("*").alias("n"))
                             .where(F.col("n") >= LEAST_SEEDS), "seeded-patterns")
        # Small counts are exact; large ones need little memory.
        totals = follows.join(seeded.select("pattern").distinct(), "pattern").groupBy("pattern").agg(
            F.approx_count_distinct("instance", 0.02).alias("total"))
        trusted = materialize(seeded.join(totals, "pattern").withColumn(
            "score", F.least(F.lit(1.0), F.col("n") / (F.col("total") + 1)))
            .where(F.col("score") >= LEAST_SCORE).select("pattern", "kind", "score"), "trusted-patterns")
        if trusted.isEmpty():
            break
        revealed = materialize(unknown.join(trusted, "pattern").distinct().groupBy("instance", "kind").agg(
            F.sum("score").alias("score")), "revealed-instances")
        before = unknown.join(revealed.select("instance").distinct(), "instance").groupBy("instance").agg(
            F.approx_count_distinct(F.coalesce("pattern", F.lit("")), 0.02).alias("total"))
        identifiers = materialize(revealed.join(before, "instance").where(
            F.col("score") >= LEAST_INSTANCE_SCORE * F.col("total")).groupBy("instance").agg(
            F.max_by("kind", F.struct("score", "kind")).alias("kind")), "identifiers")
        count, last = identifiers.count(), count
        if count == last:
            break
    return identifiers if count else None


def _placed_identifiers(found: DataFrame, identifiers: DataFrame) -> DataFrame:
    """``of, of_hash, more``: the spans of identifiers in each text."""
    hits = (_instances(found).where("known is null").join(identifiers, "instance")
            .groupBy(F.col("doc_id").alias("of"), F.col("text_hash").alias("of_hash"))
            .agg(F.collect_set(F.struct("at", "kind")).alias("hits")))
    texts = found.select("doc_id", "text_hash", "marked").dropDuplicates(["doc_id", "text_hash"])
    # As many pieces as words, each with the white space after it.
    texts = texts.join(materialize(hits, "identifier-places"), _same_text()).select(
        "of", "of_hash", "marked", "hits", F.split("marked", r"(?<=\s)(?=\S)").alias("pieces"))

    def span(hit: Column) -> Column:
        start = F.aggregate(F.slice("pieces", 1, hit["at"]), F.lit(0), lambda n, p: n + F.length(p))
        # With any further groups of digits, and without signs around it.
        whole = F.regexp_extract(F.substring("marked", start + 1, F.length("marked")),
                                 r"^\S++(?:\x20[0-9()+.-]++)*+", 0)
        lead = start + F.length(F.regexp_extract(whole, r"^[^\p{L}0-9+(]*", 0))
        bare = F.regexp_extract(whole, r"^[^\p{L}0-9+(]*(.*?)[^\p{L}0-9)]*$", 1)
        return F.struct(lead.alias("start"), hit["kind"].alias("kind"), (lead + F.length(bare)).alias("end"))

    return materialize(texts.select("of", "of_hash", F.filter(
        F.transform("hits", span), lambda s: s["end"] > s["start"]).cast(_SPANS).alias("more")),
        "entities-by-context")


def _same_text() -> Column:
    return F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("text_hash") == F.col("of_hash"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, seeds, spans`` for every row of ``docs``.

    ``seeds`` are the entities found by form and ``spans`` those and the ones
    found by context, both as arrays of (start, kind, end) in order: code
    points from 0, end exclusive, kind an index into ``KINDS``. Spans of
    different kinds may overlap. A null text is empty and has none. Repeated
    rows each get a row; other columns of ``docs`` are ignored.
    """
    text = F.col("text")
    matched = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", "text", *[_all_of(_FORMS[k], text).alias(f"of_{k}") for k in KINDS])
    matched = matched.select("doc_id", "text", _seed_spans(
        text, {k: F.col(f"of_{k}") for k in KINDS}).alias("seeds"))
    found = materialize(matched.select("doc_id", F.xxhash64("text").alias("text_hash"), "seeds",
                                       _marked(text, F.col("seeds")).alias("marked")), "entities")
    identifiers = _identifiers(found)
    result = found.select("doc_id", "text_hash", "seeds")
    if identifiers is None:
        return result.withColumn("spans", F.col("seeds"))
    return result.join(_placed_identifiers(found, identifiers), _same_text(), "left").select(
        "doc_id", "text_hash", "seeds",
        F.array_sort(F.concat("seeds", F.coalesce("more", F.array().cast(_SPANS)))).alias("spans"))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", names[s["kind"]], s["start"], s["end"])), ",")


def masked(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind, as ``[EMAIL]``; a span
    that overlaps an earlier one lengthens that one's gap."""
    names = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])

    def cut(state: Column, s: Column) -> Column:
        apart = s["start"] >= state["at"]
        return F.struct(
            F.greatest(state["at"], s["end"]).alias("at"),
            F.when(apart, F.concat(state["out"], F.substring(
                text, state["at"] + 1, s["start"] - state["at"]), names[s["kind"]]))
            .otherwise(state["out"]).alias("out"))

    whole = F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), cut,
                        lambda state: F.concat(state["out"], F.substring(
                            text, state["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced; all rows and columns
    stay, and a null text stays null."""
    spans = (find_personal_data(docs).where(F.size("spans") > 0)
             .select(F.col("doc_id").alias("of"), F.col("text_hash").alias("of_hash"), "spans")
             .dropDuplicates(["of", "of_hash"]))
    # Written first: a plain table on both sides lets Spark split large keys.
    spans = materialize(spans, "spans-to-mask")
    # Own columns are kept in a struct, so that none can clash with the spans'.
    rows = docs.select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"),
                       F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    text = F.col("doc")["text"]
    return rows.join(spans, _same_text(), "left").select(*[
        (F.when(F.col("spans").isNull(), text).otherwise(masked(text, F.col("spans")))
         if c == "text" else F.col("doc")[c]).alias(c) for c in docs.columns])

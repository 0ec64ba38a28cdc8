"""Corpus operators against brute force, on small rows with odd ones among them.

All texts, addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import struct
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from tallyline.llm import byte_pairs, fingerprints, near_duplicates, personal_data, queries, repeats, toxicity
from tallyline.llm.fingerprints import edited_fingerprints
from tallyline.llm.licenses import find_licenses, patience_alignment
from tallyline.llm.mixing import mix_sources, mixed_documents
from tallyline.llm.nearest import top_inner_products
from tallyline.llm.preferences import conversation_turns, preference_examples

# A column whose name operators use inside must not disturb them.
SCHEMA = "doc_id bigint, text string, source string, size string, label int"
_rng = random.Random(5)


def prose(n, rng=_rng):
    return " ".join("".join(rng.choice("abcdeéßñ") for _ in range(rng.randint(1, 7)))
                    for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    base, passage = prose(300), prose(40)
    edited = base.split(" ")
    edited[150] = "changed"
    return [base, base, " ".join(edited), prose(60) + passage + prose(30), passage + " x",
            prose(3), "a  b\tc", "", " \n ", None, prose(9000), "é" * 70, "é" * 70 + "!", "A B c d e",
            "a b c d E"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, ("s1", "s2", None)[k % 3], "x", 1) for k, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0]], SCHEMA)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("doc_id < 0")


def shingles(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates(docs, texts, nothing):
    sets = [shingles(t) for t in texts]
    component = list(range(len(sets)))
    for _ in sets:
        for a in range(len(sets)):
            for b in range(a):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    got = near_duplicates.near_duplicates(docs, 85).collect()
    assert len(got) == len(texts) + 1
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got} == {
        (k, len(s), c, k == c) for k, (s, c) in enumerate(zip(sets, component))}
    kept = near_duplicates.without_near_duplicates(docs, 85)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(component))
    assert near_duplicates.near_duplicates(nothing).count() == 0


def test_a_family_of_copies_is_found_through_its_original(spark):
    rng = random.Random(1)
    base = prose(200, rng).split(" ")
    rows = []
    for k in range(60):
        words = list(base)
        for at in rng.sample(range(200), 0 if k == 30 else 2):
            words[at] = f"new{k}x{at}"
        rows.append((k, " ".join(words)))
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"), 85)
    sets = [shingles(t) for _, t in rows]
    linked = [k for k, s in enumerate(sets) if 100 * len(s & sets[30]) >= 85 * len(s | sets[30])]
    got = {r.doc_id: r.component_id for r in found.collect()}
    assert len({got[k] for k in linked}) == 1


def test_links_in_a_family_without_its_original(spark):
    rng = random.Random(13)
    base = prose(1000, rng).split(" ")
    rows = []
    for k in range(60):
        # Any two copies are too far apart, but for two that share three edits.
        edits = rng.sample(range(1000), 17)
        for own in (edits[:10], edits[7:])[:1 + (k == 0)]:
            words = list(base)
            for at in own:
                words[at] = f"new{k}x{at}"
            rows.append((len(rows), " ".join(words)))
    sets = {k: shingles(t) for k, t in rows}
    component = {k: k for k in sets}
    for a in sets:
        for b in sets:
            if a < b and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                old, new = sorted((component[a], component[b]), reverse=True)
                component = {k: new if c == old else c for k, c in component.items()}
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"), 85)
    assert {r.doc_id: r.component_id for r in found.collect()} == component
    assert [k for k, c in component.items() if k != c] == [1]


@pytest.mark.parametrize("many", [2000, 1])
def test_repeated_passages(docs, texts, nothing, monkeypatch, many):
    monkeypatch.setattr(repeats, "MANY_STRETCHES", many)
    seen, expected = {}, {}
    for k, t in enumerate(texts):
        data = (t or "").encode()
        covered = bytearray(len(data))
        for p in range(len(data) - 49):
            if seen.setdefault(data[p:p + 50], k) < k:
                covered[p:p + 50] = b"\1" * 50
        runs = len(re.findall(b"\1+", bytes(covered)))
        expected[k] = (len(data), sum(covered), runs,
                       bytes(b for b, c in zip(data, covered) if not c))
    got = repeats.without_repeats(docs).collect()
    assert len(got) == len(texts) + 1
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == expected
    assert expected[12][1] > 0 and repeats.without_repeats(nothing).count() == 0


def test_tokens_equal_tiktoken_and_decode_to_the_text(docs, texts, nothing):
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"],
                                               "byte_bpe_multi_50k.tiktoken"))
    known = tiktoken.Encoding("test", pat_str=byte_pairs.split_pattern(), special_tokens={},
                              mergeable_ranks=byte_pairs.Vocabulary(ranks).ranks)
    found = byte_pairs.decode_ids(byte_pairs.encode_texts(docs, ranks), ranks)
    for r in found.collect():
        text = texts[r.doc_id] or ""
        assert r.ids == known.encode_ordinary(text) and bytes(r.data).decode() == text
        assert r.ids_sha256 == hashlib.sha256(np.array(r.ids, "<u4").tobytes()).hexdigest()
    assert byte_pairs.encode_texts(nothing, ranks).count() == 0
    one_pass = byte_pairs.encode_and_decode(docs, ranks)
    assert sorted(map(str, one_pass.collect())) == sorted(map(str, found.collect()))

    # The ends of every run of new characters, and what lies beside them.
    ends = [int(end, 16) for run in byte_pairs.NEWER_CHARACTERS.split() for end in run.split("-")]
    rare = [f"x{chr(c)}{chr(c)}1 {chr(c)}é, {chr(c)}?" for end in ends for c in (end - 1, end, end + 1)]
    coded = byte_pairs.Vocabulary(ranks).encode([*rare, " ".join(rare)])
    for text, ids in zip([*rare, " ".join(rare)], coded, strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == known.encode_ordinary(text), text


def test_mix_comes_near_its_targets(spark, nothing):
    rng = random.Random(2)
    rows = [(k, "w " * rng.randint(0, 60), ("a", "b", "c", "d", None)[min(k % 9, 4)], "x", 1)
            for k in range(1200)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = mix_sources(docs).collect()
    source = {r[0]: r[2] for r in rows}
    size = {r[0]: r[1].count("w") for r in rows}
    total = {s: sum(n for k, n in size.items() if source[k] == s) for s in set(source.values())}
    targets, taken = {}, dict.fromkeys(total, 0)
    for r in got:
        assert r.size == size[r.doc_id] and r.source_size == total[source[r.doc_id]]
        assert r.taken % max(r.size, 1) == 0 and r.taken <= 3 * r.size
        targets[source[r.doc_id]] = r.target
        taken[source[r.doc_id]] += r.taken
    assert sum(targets.values()) == pytest.approx(sum(total.values()))
    free = {s: t / w for (s, t), w in zip(sorted(
        targets.items(), key=lambda x: (x[0] is None, x[0] or "")), (1, 2, 3, 1, 2))
        if t < 3 * total[s] - 1e-6}
    assert len({round(x, 6) for x in free.values()}) == 1
    assert all(abs(taken[s] - t) <= 0.02 * t + 5 for s, t in targets.items())
    assert sorted(got) == sorted(mix_sources(docs.repartition(7)).collect())
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert sum(r.text.count("w") for r in mixed.collect()) == sum(taken.values())
    assert mix_sources(nothing).count() == 0


FORMS = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def luhn(digits):
    doubled = [int(c) * (1 + k % 2) for k, c in enumerate(reversed(digits))]
    return sum(n - 9 * (n > 9) for n in doubled) % 10 == 0


def entities(text):
    out = []
    for kind, form in enumerate(FORMS):
        for m in re.finditer(form, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == 0 or kind == 1 and max(map(int, m[0].split("."))) < 256
                    or kind == 2 and 14 <= len(digits) <= 19 and luhn(digits)
                    or kind == 3 and 10 <= len(digits) <= 15):
                out.append((m.start(), kind, m.end()))
    return sorted(out)


def test_personal_data_by_form(spark, nothing):
    texts = ["é a@b.c_x@d.e-f.g 1.2.3.4.5.6.7.8 0.0.00.000 300.1.1.1", None, "", "1" * 30000 + "a" * 30000 + "@",
             "+1 (2) 345-6789 0 4111 1111-1111 1111 +12", "a.b" * 2000 + "@" + "c.d" * 5000, "1 " * 9000,
             "x@y.z@q.r %@a.b+1 23456789012 4111111111111111"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    for r in personal_data.find_personal_data(docs).collect():
        expected = entities(texts[r.doc_id]) if r.doc_id != 3 else []
        assert [tuple(s) for s in r.seeds] == expected
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(docs).collect()}
    assert masked[0] == "é [EMAIL][EMAIL] [IP].[IP] [IP] 300.1.1.1" and masked[1] is None
    assert personal_data.find_personal_data(nothing).count() == 0


def test_personal_data_counts_each_kind(spark, scratch):
    # Addresses and numbers are made up for the test.
    texts = ["a@b.example 1.2.3.4 5.6.7.8 c@d.example e@f.example", None, "+1 (743) 555-3824",
             "4111 1111 1111 1111 10.0.0.1", "10.0.0.2 10.0.0.3"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").write.parquet(
        f"{scratch}/documents.parquet")
    for r in queries.personal_data(spark, scratch).collect():
        kinds = [kind for _, kind, _ in entities(texts[r.doc_id])]
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [kinds.count(k) for k in range(4)]


def context_spans(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    return {r.doc_id: [tuple(s) for s in r.spans if s not in r.seeds]
            for r in personal_data.find_personal_data(docs).collect() if len(r.spans) > len(r.seeds)}


# Names, addresses and numbers in these texts are made up for the tests.
def test_personal_data_by_context(spark):
    letters = "abcdefgh"
    texts = [f"some words, mail: user.{a}{b}@mail.example.com and {a} more" for a in letters for b in letters[:5]]
    texts += ["more words, mail: anna.smith(at)mail.example.com, and so on", "about 12 more",
              "anna.smith(at)mail.example.com, é  wrote this", "some and other words and more"]
    name = "anna.smith(at)mail.example.com"
    start = texts[40].index(name)
    assert context_spans(spark, texts) == {40: [(start, 0, start + len(name))], 42: [(0, 0, len(name))]}


def test_found_identifiers_lead_to_further_patterns(spark):
    names = ["ada", "bob", "cid", "dot", "eve", "fay", "gil", "hal", "ivy", "jon"]
    texts = [f"é\n mail: user{k}@mail.example.com  and more" for k in range(60)]
    texts += [f"mail: {n}(at)example and more" for n in names] + [f"so reach {n}(at)example too" for n in names]
    texts.append("you can\treach zoe(at)example")
    found = context_spans(spark, texts)
    assert set(found) == set(range(60, 81))
    assert found[80] == [(14, 0, 14 + len("zoe(at)example"))]


def test_other_columns_never_clash(spark):
    names = ["_hash", "_of", "_spans", "_left", "_steps", "of", "spans", "size", "hash", "target", "doc", "a.b"]
    docs = spark.createDataFrame([(1, "write to a@b.example now", "s", *names)],
                                 ["doc_id", "text", "source", *names])
    for stage in (personal_data.mask_personal_data, mixed_documents, near_duplicates.without_near_duplicates):
        got = stage(docs)
        assert got.columns == docs.columns and got.first()[3:] == tuple(names)


def test_toxicity_on_held_out_texts(spark, nothing):
    rng = random.Random(3)

    def sentence(toxic):
        words = prose(12, rng).split(" ")
        if toxic:
            words[rng.randint(0, 11)] = rng.choice(["grumbolt", "snivelwort", "cragmuck"])
        return " ".join(words)

    rows = [(k, ".\n".join(sentence(k % 3 == 0 and j == 1) for j in range(4)), int(k % 3 == 0))
            for k in range(600)]
    model = toxicity.train_toxicity(spark.createDataFrame(
        [*rows[:400], (900, None, 1), (901, "x", None)], "doc_id bigint, text string, toxic int"))
    # Letters may be padded with signs or spaces, and texts may be missing.
    odd = [(700, "this g-r-u-m-b-o-l-t again"), (701, None), (702, ""), (703, "this g r u m b o l t again")]
    held = spark.createDataFrame([r[:2] for r in rows[400:]] + odd, "doc_id bigint, text string")
    score = {r.doc_id: r.score for r in toxicity.toxicity_scores(held, model).collect()}
    right = [(score[k] >= 0.3) == bool(y) for k, _, y in rows[400:]]
    assert np.mean(right) > 0.95 and score[700] > 0.3 > score[701] == score[702]
    assert score[703] > 0.3
    assert {r.doc_id for r in toxicity.without_toxic(held, model).collect()} >= {701, 702}
    empty = toxicity.train_toxicity(nothing.select("doc_id", "text", F.lit(1).alias("toxic")))
    assert toxicity.toxicity_scores(held, empty).where("score between 0 and 1").count() == 204


def test_memory_for_toxicity_does_not_grow_with_the_words():
    model = toxicity.ToxicityModel(np.ones(64 ** 3), 0.0, np.zeros(5))
    # Made-up texts without a word in common: 200,000 words in all.
    batches = [pa.record_batch({"text": [" ".join(f"w{k}x{j}" for j in range(100))
                                         for k in range(at, at + 500)]}) for at in range(0, 2000, 500)]
    tracemalloc.start()
    try:
        rows = sum(len(found) for _, found in toxicity.scored_parts(batches, 0, model))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert rows == 2000 and peak < 15e6


def test_the_corpus_loses_exactly_the_documents_predicted_toxic(spark, monkeypatch):
    docs = spark.createDataFrame([(k, " ".join(map(str, range(k)))) for k in range(40)],
                                 "doc_id bigint, text string")
    # Scores grow with the number of different words, from 0.1 to 0.8.
    model = toxicity.ToxicityModel(np.zeros(64 ** 3), 0.0, np.array([-2.2, 0, 0, 0, 5]))
    monkeypatch.setattr(queries, "read_documents", lambda spark, folder: docs)
    monkeypatch.setattr(queries, "toxicity_model", lambda spark, docs, folder: model)
    clean = {r.doc_id for r in queries.toxicity(spark, "").where("predicted = 0").collect()}
    assert 0 < len(clean) < 40
    assert {r.doc_id for r in corpus_pipeline.drop_toxic(spark, docs, "").collect()} == clean


def test_all_stages_over_a_folder(spark, tiny):
    docs = queries.read_documents(spark, tiny)
    sources = {r.doc_id: r.text for r in docs.collect()}
    got = corpus_pipeline.run(spark, tiny).collect()
    ids = {r.doc_id for r in got}
    kept = {r.doc_id for r in queries.near_duplicate_documents(spark, tiny).where("kept").collect()}
    assert len(sources) / 4 < len(ids) < len(sources) and ids < set(sources) and len(ids - kept) < 5
    same = [r for r in got if hashlib.sha256((sources[r.doc_id] or "").encode()).hexdigest() == r.decoded_sha256]
    # Most texts hold nothing private; the others changed, and each row counts its own ids.
    assert len(same) > len(got) / 2 and all(r.n_tokens == len(r.ids) for r in got)


def test_top_inner_products(spark):
    rng = np.random.default_rng(4)
    vectors = [(k, rng.integers(-20, 20, 8).tolist()) for k in range(300)]
    vectors += [(300 + k, [5] * 8) for k in range(40)]
    odd = [(None, [1] * 8), (400, None), (401, [None] * 8)]
    df = spark.createDataFrame(vectors + odd, "vec_id bigint, vector array<bigint>")
    got = top_inner_products(df, df.where("vec_id % 20 = 0"), 5)
    expected = set()
    for i, q in vectors[::20]:
        best = sorted((-int(np.dot(q, x)), k) for k, x in vectors if k != i)[:5]
        expected |= {(i, n, k, -s) for n, (s, k) in enumerate(best, 1)}
    assert {tuple(r) for r in got.collect()} == expected
    assert top_inner_products(df.where("vec_id < 0"), df, 5).count() == 0
    # Copies of the queries for every block would pass through the driver.
    assert "Broadcast" not in got._jdf.queryExecution().toString()


def hash_longs(*values):
    """Spark's hash of several numbers: each one's hash is the next one's seed."""
    seed = 42
    for v in values:
        seed = xxhash.xxh64_intdigest(struct.pack("<q", v), seed)
    return seed - (1 << 64) if seed >> 63 else seed


def anchors(text):
    words = re.findall(fingerprints.WORD.replace(r"\x{20000}-\x{3FFFF}", "\U00020000-\U0003FFFF"), text or "")
    hashes = [xxhash.xxh64_intdigest(w.encode(), 42) for w in words]
    hashes = [-1, -2, -3, -4, *(h - (1 << 64) if h >> 63 else h for h in hashes), 1, 2, 3, 4]
    pairs = [hash_longs(*p) for p in zip(hashes, hashes[1:])]
    runs = [(k - 4, pairs[k:k + 6]) for k in range(len(pairs) - 5)]
    return [(at, hash_longs(r[0], r[2], r[4], r[5])) for at, r in runs if min(r) in (r[0], r[5])]


def test_fingerprints(docs, texts, nothing):
    got = {r.doc_id: r for r in edited_fingerprints(docs.dropDuplicates(["doc_id"])).collect()}
    for k, text in enumerate(texts):
        text, following = text or "", texts[k - 1] or ""
        third = len(text) // 3
        edited = text[:len(text) - third] + following[:third]
        assert got[k].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        own, changed, after = anchors(text), anchors(edited), anchors(following)
        assert got[k].fingerprint == " ".join(f"{at}:{h % (1 << 64):x}" for at, h in own)
        for near, other in ((got[k].near_edited, changed), (got[k].near_next, after)):
            a, b = {h for _, h in own}, {h for _, h in other}
            assert near == pytest.approx(len(a & b) / len(a | b) if a | b else 1)
    assert got[0].fingerprint == got[1].fingerprint and got[1].near_next == 1
    assert edited_fingerprints(nothing).count() == 0


def test_long_texts_that_share_a_passage_share_anchors(spark):
    passage, chinese = prose(11), "".join(map(chr, _rng.choices(range(0x4E00, 0x9000), k=3000)))
    texts = [prose(5000), prose(5000) + f" {passage} " + prose(5000), prose(9000) + f" {passage}", chinese,
             "".join(_rng.choices("abcdef", k=6000))]
    got = edited_fingerprints(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    got = {r.doc_id: r for r in got.collect()}
    assert got[2].near_next > 0 == got[1].near_next
    assert got[3].near_edited > 0.4 and got[4].near_edited > 0


def test_licenses(spark, nothing):
    notice = "licensed UNDER the\nApache License - version 2.0"
    rows = [(1, f"é {notice}. {notice}"), (2, "licensed under nothing at all"), (3, None), (4, ""),
            (5, "Released under an MIT License")]
    found = find_licenses(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    text = dict(rows)
    assert sorted((r.doc_id, r.license, text[r.doc_id][r.start:r.end]) for r in found) == [
        (1, "Apache-2.0", notice), (1, "Apache-2.0", notice), (5, "MIT", rows[4][1])]
    assert patience_alignment(list("xabcy"), list("abzcy")) == [(1, 0), (2, 1), (3, 3), (4, 4)]
    assert find_licenses(nothing).count() == 0


def test_licenses_are_told_apart(spark):
    gnu = "under the terms of the GNU {}General Public License as published by the Free Software Foundation, "
    cases = [
        (gnu.format("") + "either version 3 of the License, or (at your option) any later version.", "GPL-3.0"),
        ("Licensed under the GNU General Public License as published by the Free Software Foundation, "
         "either version 3", "GPL-3.0"),
        (gnu.format("") + "version 2. See section 3 for more.", "GPL-2.0"),
        (gnu.format("Lesser ") + "either version 2.1 of the License", "LGPL-2.1"),
        ("It is licensed under the GNU General Public License, version 2", "GPL-2.0"),
        ("Licensed under CC BY 4.0", "CC-BY-4.0"), ("Licensed under CC BY-NC 4.0", "CC-BY-NC-4.0"),
        ("Licensed under CC BY-SA 4.0", "CC-BY-SA-4.0"), ("Licensed under CC BY 3.0", None),
        ("Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License", "CC-BY-SA-4.0"),
        ("Released under the ISC License", "ISC"), ("Released under the Foo License", None)]
    rows = [(k, f"Some words. {text} And more words.") for k, (text, _) in enumerate(cases)]
    found = find_licenses(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [
        (k, name) for k, (_, name) in enumerate(cases) if name]


def test_preferences(spark):
    turns = "array<struct<role:string,text:string>>"
    ask, good, bad = ("user", "hi"), ("assistant", "good day"), ("assistant", "no")
    rows = [(1, [ask, good], [ask, bad]), (2, [ask], [ask]), (3, None, [bad]), (4, [good], [good, ask])]
    got = {r.pair_id: r for r in preference_examples(spark.createDataFrame(
        rows, f"pair_id bigint, chosen {turns}, rejected {turns}")).collect()}
    assert got[1].prompt == "<|im_start|>user\nhi<|im_end|>\n" and got[1].shared_turns == 1
    [mask] = got[1].chosen_mask
    assert got[1].chosen[mask.start:mask.end] == "good day<|im_end|>\n"
    assert (got[2].chosen, got[2].rejected, got[2].shared_turns) == ("", "", 1)
    assert got[3].prompt == got[3].chosen == "" and got[4].rejected_mask == []
    table = spark.createDataFrame([(7, 1, "assistant", None), (7, 0, "user", "q"), (None, 0, "user", "x")],
                                  "conv_id bigint, turn int, role string, text string")
    [row] = conversation_turns(table).collect()
    assert [tuple(t) for t in row.turns] == [("user", "q"), ("assistant", "")]

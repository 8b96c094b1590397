"""Every operator on a small made-up corpus with odd rows, against brute-force versions.

The texts are invented; the addresses and numbers in them belong to no one.
"""

import base64
import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from vitalframe.llm import exact_dedup, mixing, near_dedup, packing, personal_data, quality_classifier, repeated_passages, sharding, tokeniser_quality, warc

WORD = r"[^\x20\x09-\x0D]+"
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, score string, kept string, shard string"


def corpus():
    rng = random.Random(7)
    vocabulary = ["".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 9))) for _ in range(400)]

    def prose(n):
        return " ".join(rng.choice(vocabulary) for _ in range(n))

    base, passage = prose(120).split(), prose(100)
    near = [*base]
    near[60] = "changed"
    texts = [" ".join(base), " ".join(near), " ".join(base) + " \n", prose(30), passage + " " + prose(20), prose(20) + "\n" + passage, "", None, " \t\n", "é" * 3, prose(6000),
             "write to a.b@c-d.example.org, 10.0.0.255 or 300.1.1.1", "call +49 (30) 1234-5678 or pay 4111 1111 1111 1111", "same same " * 300]
    rows = [(i, t, "en", f"s{i % 3}" if i % 5 else None, 1, "x", "x", "x", "x") for i, t in enumerate(texts)]
    rows += [rows[3], (None, texts[3], None, "s1", None, None, None, None, None), (None, None, None, None, None, None, None, None, None)]
    return rows + [(100 + i, prose(25), "en", "s0", 1, "x", "x", "x", "x") for i in range(20)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return re.findall(WORD, text or "")


def test_equal_texts_keep_the_longest_then_smallest(docs, none):
    groups = collections.defaultdict(list)
    for r in corpus():
        groups["".join(words(r[1]))].append((-len(r[1] or ""), r[0] is None, r[0]))
    got = exact_dedup.copy_groups(docs).collect()
    assert len(got) == len(corpus())
    by_digest = {hashlib.sha256(k.encode()).hexdigest(): (min(v, key=lambda x: (x[0], x[1], x[2] or 0))[2], len(v)) for k, v in groups.items()}
    assert all((r.keep_id, r.group_size) == by_digest[r.text_sha256] for r in got)
    assert sum(r.kept for r in got) == len(groups)
    assert exact_dedup.drop_copies(docs).count() == len(groups)
    assert exact_dedup.drop_copies(docs).columns == docs.columns
    assert exact_dedup.copy_groups(none).count() == exact_dedup.drop_copies(none).count() == 0


def test_frequent_texts_are_resolved_by_broadcast(spark):
    many = spark.range(6000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "copy").otherwise(F.concat(F.lit("t"), "id")).alias("text"))
    got = exact_dedup.copy_groups(many).filter("group_size > 1").agg(F.min("keep_id"), F.max("keep_id"), F.count("*"), F.sum(F.col("kept").cast("int"))).first()
    assert tuple(got) == (0, 0, 2000, 1)


def test_near_copies_share_a_group_and_others_do_not(docs, none):
    group = {r.doc_id: r.group_id for r in near_dedup.near_duplicate_groups(docs).collect()}
    assert group[0] == group[1] == group[2] == 0
    assert group[4] == 4 and group[5] == 5 and group[6] == group[7] == group[8] == 6
    assert near_dedup.drop_near_duplicates(docs).columns == docs.columns
    assert near_dedup.near_duplicate_groups(none).count() == 0


def test_words_of_punctuation_alone_tell_texts_apart():
    texts = ["***", "???", "a + b", "a - b", "a b", "(A) b!", ""]
    flat, offsets = near_dedup.word_hashes(pa.array(texts, pa.large_string()))
    words_of = [tuple(flat[i:j]) for i, j in zip(offsets[:-1], offsets[1:], strict=True)]
    assert [len(w) for w in words_of] == [1, 1, 3, 3, 2, 2, 0]
    assert words_of[4] == words_of[5] and len(set(words_of)) == len(texts) - 1


def test_twins_within_a_large_family_of_pages_are_found(spark):
    """Made-up pages of which 85% is one template: only a page's twin is similar enough, whatever else shares its sketches."""
    draw = np.random.default_rng(5)
    template, rows = [f"t{i}" for i in range(425)], []
    for page in range(300):
        own = [f"w{x}" for x in draw.integers(0, 10**9, 75)]
        twin = [f"{w}x" if i % 7 == 3 and i < 63 else w for i, w in enumerate(own)]
        rows += [(2 * page, " ".join(template + own)), (2 * page + 1, " ".join(template + twin))]
    got = near_dedup.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.group_id, r.group_size) for r in got} == {i: (i - i % 2, 2) for i in range(600)}


def test_pieces_tile_the_sequences(docs, none):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    got = packing.pack_documents(docs, path, length=100).orderBy("sequence_id", "offset").collect()
    at = 0
    for r in got:
        assert (r.sequence_id, r.offset) == divmod(at, 100) and r.offset + r.length <= 100
        at += r.length
    ids = Tokenizer.from_file(path).encode(corpus()[0][1], add_special_tokens=False).ids + [2]
    mine = b"".join(bytes(r.ids) for r in sorted((r for r in got if r.doc_id == 0), key=lambda r: r.start))
    assert mine == b"".join(i.to_bytes(4, "little") for i in ids)
    assert all(zlib.crc32(bytes(r.ids)) == r.ids_crc32 for r in got)
    assert packing.pack_documents(none, path).count() == 0


def test_sources_meet_their_targets(docs, none):
    mix = mixing.plan_mix(docs).collect()
    assert all(r["size"] == len(words(r.text)) and 0 <= r.taken <= 2 * r["size"] for r in mix)
    taken, target = collections.Counter(), {}
    for r in mix:
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert all(abs(taken[s] - t) <= 0.5 for s, t in target.items())
    assert abs(sum(target.values()) - 1.5 * sum(r["size"] for r in mix)) < 1e-6
    drawn = mixing.mixed_documents(docs)
    assert drawn.columns == docs.columns and sum(len(words(r.text)) for r in drawn.collect()) == sum(taken.values())
    assert mixing.plan_mix(none).count() == 0


def test_block_quotas_are_split_exactly():
    quotas = [1000, 3, 0, 77]
    split = mixing.split_quotas(quotas, 7)
    assert split.sum(axis=1).tolist() == quotas and (split >= 0).all()
    assert split.sum(axis=0).max() - split.sum(axis=0).min() <= 3


def test_shards_are_balanced_and_gapless(spark, none):
    rows = spark.range(5000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "a hot text").otherwise(F.repeat(F.lit("x"), (F.col("id") % 50).cast("int"))).alias("text"))
    got = sharding.shard_documents(rows, 8).collect()
    sizes, slots = collections.Counter(), collections.defaultdict(list)
    for r in got:
        assert r["size"] == len(r.text) + 8 and r.text_crc32 == zlib.crc32(r.text.encode())
        sizes[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    assert max(sizes.values()) - min(sizes.values()) < 0.01 * sizes[0] + 60
    assert sorted(slots) == list(range(8)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shard_documents(none).count() == 0


def test_pages_survive_the_archives(spark, tmp_path):
    pages = [(1, "http://a.example/ü\r\nx", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://b.example", None), (4, "u", ""), (5, "u", "\r\n\r\nWARC/1.1\r\n" * 9)]
    index = {int(r.record_id): r for r in warc.archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "w")).collect()}
    first = {1: None, 2: "1", 3: None, 4: "3", 5: None}
    for page_id, _, html in pages:
        payload, r = (html or "").encode(), index[page_id]
        assert (r.payload_bytes, r.payload_digest, r.refers_to) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), first[page_id])
        with open(r.archive.removeprefix("file:"), "rb") as f:
            f.seek(r.offset)
            record = zlib.decompress(f.read(r.length), 31)
        assert record.startswith(b"WARC/1.1\r\nWARC-Type: " + r.record_type.encode())
        assert r.refers_to is not None or record.endswith(b"\r\n\r\n" + payload + b"\r\n\r\n")


def test_personal_data_spans(docs, none):
    got = {r.doc_id: r for r in personal_data.find_personal_data(docs).collect()}
    text = dict((r[0], r[1]) for r in corpus())
    found = {i: [(personal_data.KINDS[s.kind], text[i][s.start : s.end]) for s in got[i].base] for i in (11, 12)}
    assert found[11] == [("email", "a.b@c-d.example.org"), ("ip", "10.0.0.255")]
    assert found[12] == [("card", "4111 1111 1111 1111"), ("phone", "+49 (30) 1234-5678")]
    assert not got[0].spans and not got[6].spans
    assert personal_data.find_personal_data(none).count() == 0


def test_looser_forms_of_personal_data_are_added(spark):
    """Invented addresses and numbers: strict ones to learn from, then looser ones, and numbers that are no one's."""
    rng = random.Random(6)
    rows = [(i, f"please write to user{i}@mail{i % 9}.example.org or call +49 {rng.randrange(20, 90)} {rng.randrange(10**6, 10**7)} today") for i in range(400)]
    loose = {1000: ("write to jane [at] example [dot] org today", "jane [at] example [dot] org"), 1001: ("or call 49 30 7654321 today", "49 30 7654321")}
    # A card number that fails its check sum, followed by another number.
    others = {1005: "pay 4111 1111 1111 1112 123 456 now", 1002: "the key is f3a49307654321bc now", 1003: "your order no. 49307654321 was sent", 1004: "we meet @ noon. Then we go"}
    texts = {k: v[0] for k, v in loose.items()} | others
    got = {r.doc_id: r for r in personal_data.find_personal_data(spark.createDataFrame(rows + list(texts.items()), "doc_id long, text string")).collect()}
    assert {i: [texts[i][s.start : s.end] for s in got[i].spans] for i in texts} == {i: [v[1]] for i, v in loose.items()} | {i: [] for i in others}


def test_personal_data_in_long_texts(spark):
    """Made-up rows of digits and an address with very many parts."""
    texts = {1: "1 2 3 4 5 6 7 8 " * 5000, 2: "a@" + "b.c" * 20000, 3: "10.1.2.3, " * 3000 + "x@y.org"}
    found = personal_data.candidates(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).select("doc_id", "base.start", "base.end", "around.before")
    got = {r.doc_id: r for r in found.collect()}
    assert (got[1].start, got[2].start, got[2].end) == ([], [0], [len(texts[2])])
    assert got[3].start == [len(texts[3]) - 7, *range(0, 30000, 10)]
    assert got[3].before == [texts[3][max(0, s - personal_data.AROUND) : s] for s in got[3].start]


def test_personal_data_is_learned_from_every_match(spark):
    """Invented addresses."""
    docs = spark.range(1500).selectExpr("id AS doc_id", "concat('write to user', id, '@example.org') AS text")
    examples = personal_data._examples(personal_data.candidates(docs))
    assert examples.select("doc_id.draw").distinct().count() == 1500


def test_quality_counts(docs, none):
    path = os.path.join(os.environ["TOKENIZER_DIR"], tokeniser_quality.VOCABULARY)
    text = dict((r[0], r[1]) for r in corpus())
    for r in tokeniser_quality.judge_documents(docs, path).collect():
        if r.doc_id is None:
            continue
        w = words(text[r.doc_id])
        places = collections.defaultdict(list)
        for i in range(len(w) - 7):
            places[tuple(w[i : i + 8])].append(i)
        repeated = {j for v in places.values() if len(v) > 1 for i in v for j in range(i, i + 8)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(repeated))
        assert r.base_failed == (len(w) < 20 or 100 * len(repeated) > 30 * len(w)) and not (r.base_failed and r.kept)
    assert tokeniser_quality.judge_documents(none, path).count() == 0


def test_documents_are_held_against_their_own_language(spark):
    """Made-up languages: the rarer ones split into shorter tokens than the common one, at every length."""
    rng = random.Random(4)
    common = "people water house little between country another school together important children mountain question world family".split()
    common = [a + b for a in common for b in ("", "s", "ly", "ing", "ed")]
    rare = ["".join(rng.choice("bcdfgjklmnpqrtvxz") for _ in range(rng.randrange(4, 9))) for _ in range(75)]

    def texts(vocabulary, n, length):
        return [" ".join(rng.choice(vocabulary) for _ in range(length + rng.randrange(20))) for _ in range(n)]

    groups = [("common", texts(common, 150, 70) + texts(common, 150, 140)), ("rare", texts(rare, 80, 70)), ("rare", texts(rare, 10, 140)), ("tiny", texts(rare, 5, 140))]
    groups.append(("rare", [" ".join(chr(0x2500 + rng.randrange(250)) * 3 for _ in range(140))]))
    rows = [(k, text, lang) for k, (lang, of) in enumerate(groups) for text in of]
    path = os.path.join(os.environ["TOKENIZER_DIR"], tokeniser_quality.VOCABULARY)
    judged = tokeniser_quality.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string"), path)
    kept = {r.doc_id: r.share for r in judged.groupBy("doc_id").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert kept[0] > 0.97 and kept[1] > 0.95 and kept[2] == kept[3] == 1 and kept[4] == 0


def test_repeated_strings_are_found_in_any_block():
    """Made-up texts of few letters, so that strings repeat, overlap and end together."""
    draw = random.Random(7)
    for _ in range(300):
        length = draw.randint(1, 6)
        texts = [bytes(draw.choices(b"ab\x00\xff", k=draw.randint(0, 40))) for _ in range(draw.randint(1, 5))]
        strings = [[t[i : i + length] if i + length <= len(t) else None for i in range(len(t))] for t in texts]
        count = collections.Counter(s for row in strings for s in row)
        assert [x.tolist() for x in repeated_passages.repeated_starts(texts, length)] == [[s is not None and count[s] > 1 for s in row] for row in strings]


def test_repeated_passages_are_removed_byte_for_byte(docs, none):
    length, texts = 60, [(r[1] or "").encode() for r in corpus()]
    seen = collections.Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    expected = collections.Counter()
    for row, t in zip(corpus(), texts, strict=True):
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        expected[row[0], len(t), sum(gone), bytes(b for b, g in zip(t, gone, strict=True) if not g)] += 1
    got = repeated_passages.remove_repeats(docs, length).collect()
    assert collections.Counter((r.doc_id, r.n_bytes, r.n_removed, bytes(r.kept)) for r in got) == expected
    assert repeated_passages.remove_repeats(none).count() == 0


def test_classifier_holds_on_documents_it_has_not_seen(spark, sf001, docs, none):
    table, labels = spark.read.parquet(f"{sf001}/documents.parquet"), spark.read.parquet(f"{sf001}/labels.parquet")
    model = quality_classifier.train(table, labels)
    unseen = quality_classifier.score_documents(table, model).join(labels, "doc_id").filter(quality_classifier.held_out(F.col("doc_id")))
    assert unseen.filter("predicted = quality").count() >= 0.95 * unseen.count() > 50
    scored = quality_classifier.score_documents(docs, model).collect()
    assert len(scored) == len(corpus()) and all(0 <= r.score <= 1 for r in scored)
    assert quality_classifier.score_documents(none, quality_classifier.train(none, labels)).count() == 0


def test_statistics_of_a_text_do_not_depend_on_its_neighbours():
    texts = ["one two", "two three one two", "", "three one", "one two one two " * 50, "two"]
    together = quality_classifier.text_statistics(pa.array(texts * 2, pa.large_string()))
    alone = np.vstack([quality_classifier.text_statistics(pa.array([t], pa.large_string())) for t in texts * 2])
    assert (together == alone).all()


def test_alignment_counts_shingles_in_order():
    rng = random.Random(2)
    for _ in range(200):
        a = [rng.randrange(60) for _ in range(rng.randrange(1, 60))]
        b = [x for x in a if rng.random() > 0.07] + [rng.randrange(60) for _ in range(rng.randrange(3))]
        longest = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                longest[i + 1][j + 1] = longest[i][j] + 1 if x == y else max(longest[i][j + 1], longest[i + 1][j])
        exact = longest[-1][-1] / (len(a) + len(b) - longest[-1][-1])
        assert near_dedup.alignment_similarity(a, b) == (pytest.approx(exact) if exact >= 0.8 else 0)


def test_profiles_never_rule_out_a_similar_pair(spark):
    """Random edits of made-up texts: whatever the alignment accepts, the profile filter lets through."""
    draw = np.random.default_rng(3)
    rows = []
    for edits in [0, 1, 2, 5, 10, 30, 80] * 6:
        a = draw.integers(1, 60 if edits % 2 else 5000, 200).astype(np.uint32)
        b = a.copy()
        b[draw.integers(0, 200, edits)] = draw.integers(1, 5000, edits)
        shingles, offsets = near_dedup.shingle_hashes(np.concatenate([a, b]), np.array([0, 200, 400]))
        one, other = near_dedup.profiles(shingles, offsets).reshape(2, -1).tolist()
        alike = near_dedup.alignment_similarity(shingles[: offsets[1]].tolist(), shingles[offsets[1] :].tolist()) > 0
        rows.append(((196, one), (196, other), alike))
    side = "struct<size: long, profile: array<tinyint>>"
    pairs = spark.createDataFrame(rows, f"a {side}, b {side}, alike boolean")
    found = pairs.select("alike", near_dedup.may_be_similar(F.col("a"), F.col("b")).alias("passed")).collect()
    assert all(r.passed for r in found if r.alike) and any(r.alike for r in found)
    assert not all(r.passed for r in found)

"""Benchmark passages in documents, against a search for every window. The passages are made up for the tests."""

import random
import re

from vitalframe.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCS = "n_hit string, text string, doc_id long"


def words_of(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs: dict, items: dict, window: int = 10) -> dict:
    out = {}
    for doc_id, text in docs.items():
        have, hit, found = words_of(text), set(), set()
        for item_id, item in items.items():
            want = words_of(item)
            size = min(window, len(want))
            for i in range(len(want) - size + 1) if want else ():
                for j in range(len(have) - size + 1):
                    if have[j : j + size] == want[i : i + size]:
                        hit.update(range(j, j + size))
                        found.add("" if item_id is None else str(item_id))
        out[doc_id] = (len(have), len(hit), sorted(found))
    return out


def tables(spark):
    draw = random.Random(11)
    vocabulary = ["Der", "the", "a", "É", "été", "x1", "of", "no"]
    say = lambda n: " ".join(draw.choice(vocabulary) + draw.choice(["", ",", "\n", "!?"]) for _ in range(n))
    items = {i: say(draw.choice([12, 15, 40])) for i in range(10, 30)} | {1: "Short ITEM", 2: "", 3: None, None: say(12), 31: "a of no", 32: "?!"}
    items[33] = items[10]
    docs = {i: say(draw.randrange(60)) for i in range(40)}
    docs |= {100 + i: f"{say(5)} {items[i].upper()}-{items[i + 1]}" for i in range(10, 20)}
    docs |= {200: None, 201: "", 202: "a short item.", 203: "ashort item", 204: say(30_000) + " " + items[12], 205: " ".join(items[10].split()[:9])}
    frame = spark.createDataFrame([("x", t, i) for i, t in docs.items()], DOCS)
    return docs, items, frame, spark.createDataFrame(list(items.items()), "item_id long, text string")


def test_hits_equal_a_search_for_every_window(spark):
    docs, items, frame, benchmark = tables(spark)
    want = expected(docs, items)
    for block_bytes in (1 << 24, 300):
        found = decontamination.find_benchmark_passages(frame, benchmark, block_bytes=block_bytes).collect()
        assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in found} == want
        for r in found:
            cut = [(docs[r["doc_id"]] or "").encode()[s["start"] : s["end"]].decode() for s in r["spans"]]
            assert sum(len(words_of(c)) for c in cut) == r["n_hit"]


def test_removal(spark):
    docs, items, frame, benchmark = tables(spark)
    hit = {i for i, (_, n, _) in expected(docs, items).items() if n}
    assert {r["doc_id"] for r in decontamination.drop_contaminated(frame, benchmark).collect()} == docs.keys() - hit
    left = decontamination.cut_contaminated(frame, benchmark)
    assert left.columns == frame.columns
    texts = {r["doc_id"]: r["text"] for r in left.collect()}
    assert texts[202] == "a ."
    assert {i: t for i, t in texts.items() if i not in hit} == {i: t for i, t in docs.items() if i not in hit}


def test_empty_tables(spark):
    docs, _, frame, benchmark = tables(spark)
    assert decontamination.find_benchmark_passages(frame.limit(0), benchmark).count() == 0
    assert decontamination.find_benchmark_passages(frame, benchmark.limit(0)).filter("n_hit > 0 or size(items) > 0").count() == 0

"""The manifest against a plain build of the same tree in memory."""

import hashlib
import random

import pytest

from vitalframe.llm import manifest

SCHEMA = "text string, doc_id long, lang string, source string, n_chars long, leaf string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row: dict) -> str:
    values = [row[c] for c in manifest.FIELDS]
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(hashes: list[str], at: int, present: str) -> tuple[str, str, list[str]]:
    """The root over `hashes`, the one with `present` at place `at`, and the siblings on the way."""
    siblings = []
    while len(hashes) > 1:
        start = at - at % 8
        run = hashes[start : start + 8]
        siblings += [h for i, h in enumerate(run, start) if i != at]
        present = sha("".join(present if i == at else h for i, h in enumerate(run, start)))
        hashes = [sha("".join(hashes[i : i + 8])) for i in range(0, len(hashes), 8)]
        at //= 8
    return hashes[0], present, siblings


def expected(rows: list[dict], now: dict) -> dict:
    langs = sorted({r["lang"] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = [sorted((r for r in rows if r["lang"] == lang), key=lambda r: r["doc_id"]) for lang in langs]
    hashes = [[leaf_of(r) for r in tree] for tree in trees]
    subroots = [climb(h, 0, h[0])[0] for h in hashes]
    out = {}
    for t, tree in enumerate(trees):
        for i, row in enumerate(tree):
            subroot, folded, below = climb(hashes[t], i, leaf_of(now[row["doc_id"]]))
            root, folded, above = climb(subroots, t, folded)
            out[row["doc_id"]] = (hashes[t][i], subroot, root, sha("".join(below + above)), folded, folded == root)
    return out


def documents(n: int, langs: list) -> list[dict]:
    draw = random.Random(7)
    texts = [None, "", "Grüße,\nWelt", "long " * 5000]
    rows = [{"text": draw.choice(texts), "doc_id": i * 3, "lang": draw.choice(langs), "source": draw.choice(["web", None]), "n_chars": draw.choice([None, i]), "leaf": "not the leaf"} for i in range(n)]
    return rows


def result(spark, rows, now, crown=manifest.CROWN_RUNS):
    before, after = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(list(now.values()), SCHEMA)
    found = manifest.verify(manifest.build_manifest(before), after, crown).collect()
    return {r["doc_id"]: tuple(r)[1:] for r in found}, len(found)


@pytest.mark.parametrize(("n", "langs", "crown"), [(150, ["en", "de", None, "ü"], 1 << 16), (150, ["en", "de", None, "ü"], 3), (1, ["en"], 1 << 16), (9, [f"l{i}" for i in range(20)], 1 << 16)])
def test_every_document_is_proved(spark, n, langs, crown):
    rows = documents(n, langs)
    now = {r["doc_id"]: r | {"text": "changed"} if r["doc_id"] % 4 == 0 else r for r in rows}
    found, count = result(spark, rows, now, crown)
    assert count == n
    assert found == expected(rows, now)


def test_removed_and_repeated_documents(spark):
    rows = documents(20, ["en"])
    found, _ = result(spark, rows, {r["doc_id"]: r for r in rows[1:]})
    assert found[rows[0]["doc_id"]][4:] == (None, False)
    assert all(f[5] for doc_id, f in found.items() if doc_id != rows[0]["doc_id"])
    twice = spark.createDataFrame(rows + rows, SCHEMA)
    assert manifest.verify(manifest.build_manifest(twice), twice).filter("verified").count() == 40


def test_no_documents(spark):
    none = spark.createDataFrame([], SCHEMA)
    built = manifest.build_manifest(none)
    assert built.root == sha("")
    assert manifest.verify(built, none).count() == 0

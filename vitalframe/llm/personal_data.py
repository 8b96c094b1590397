"""Finding personal data: strict formats first, then a model for looser ones.

Strict rules find e-mail addresses, IP addresses, payment cards and phone
numbers. Generators with a higher recall propose further spans, which may
overlap. Boosted trees score each proposal by its format and what stands around
it, and a threshold per kind, calibrated on held-out examples, decides which
are added. They learn from strict matches rewritten into looser forms, and from
numbers that are parts of tokens, identifiers, amounts and prices. The trees are written out as one SQL expression, so documents are
searched where they are read and nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.store import checkpoint_table

KINDS = ("email", "ip", "card", "phone")
STRICT = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: The same matches in a form that never steps back, so that neither the time nor the stack grows with a long run of characters.
SEARCHED = STRICT | {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
}
#: What a text must hold to have a strict match at all.
MARKS = {"email": r"@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]"}
#: Looser forms: addresses spelled out, spaced or odd IP numbers, cards with other separators, phones without a plus.
#: They never begin or end within a number, and a phone number is never a part of a longer row of numbers.
PROPOSED = {
    "email": r"[A-Za-z0-9._%+-]{1,64}\x20?(?:@|[\[(]at[\])])\x20?[A-Za-z0-9-]{1,63}(?:\x20?(?:\.|[\[(]dot[\])])\x20?[A-Za-z0-9-]{1,63}){1,8}",
    "ip": r"(?<![0-9])[0-9]{1,3}(?:\x20?\.\x20?[0-9]{1,3}){3}(?![0-9])",
    "card": r"(?<![0-9])[0-9]{4}([\x20._/-]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4,7}(?![0-9])",
    "phone": r"(?<![0-9])(?<![0-9][\x20()./-])(?:\+|00|\()?[0-9](?:[\x20()./-]{0,2}[0-9]){6,14}(?![\x20()./-]{0,2}[0-9])",
}
PROPOSED_MARK = r"[0-9]{3}|[0-9]\x20?\.\x20?[0-9]|@|[\[(]at[\])]"
CONTEXT = r"(?i)(mail|contact|write|ip|host|address|card|visa|credit|iban|phone|tel|call|fax|mobile)[^A-Za-z0-9]{0,4}$"
#: Words before a number that is no personal data, and signs that a span is only a part of a longer token.
NAMED = r"(?i)(\b(order|invoice|item|ref|no|nr|id|serial|part|version|price|costs?|usd|eur)|[$€£#])[^A-Za-z0-9]{0,4}$"
JOINED_BEFORE, JOINED_AFTER = r"[A-Za-z0-9_=][._/-]?$", r"^[._/-]?[A-Za-z0-9_=]"
FEATURES = ("kind", "length", "digits", "separators", "luhn", "plus", "at", "dots", "context", "largest_part", "named", "joined")
#: Characters kept on each side of a strict match.
AROUND = 24
#: Matches, and characters, that are handled together in a long text.
BLOCK = 256
TREES, DEPTH = 10, 4
#: An added span's score is one at which this share of held-out examples was right.
PRECISION = 0.995
#: Scores are compared in steps of this size, so that there are few of them however many examples there are.
SCORE_STEP = 0.001
#: Strict matches whose examples one task describes.
TASK_MATCHES = 2_000


def _passes_luhn(text: Column) -> Column:
    digits = F.reverse(F.regexp_replace(text, "[^0-9]", ""))
    values = F.transform(F.sequence(F.lit(1), F.greatest(F.length(digits), F.lit(1))), lambda i: F.substring(digits, i, F.lit(1)).try_cast("int") * F.when(i % 2 == 0, 2).otherwise(1))
    return F.aggregate(values, F.lit(0), lambda total, v: total + F.when(v > 9, v - 9).otherwise(v)) % 10 == 0


def _is_valid(kind: str, found: Column) -> Column:
    digits = F.length(F.regexp_replace(found, "[^0-9]", ""))
    return {
        "email": F.lit(True),
        "ip": found.rlike(r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"),
        "card": F.when(digits.between(16, 19), _passes_luhn(found)).otherwise(False),
        "phone": digits.between(8, 15),
    }[kind]


SPAN = "struct<kind:int,start:int,end:int,found:string>"


def _none(of: str) -> Column:
    return F.array().cast(f"array<{of}>")


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with `value` computed once a row however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _matches(text: Column, pattern: str, kind: str) -> Column:
    """All matches of `pattern` from left to right: kind's number, start, end (code points, end exclusive) and the text.

    Each step copies the spans before it, so they are gathered in blocks, and a text with many matches takes no square of their number.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("found"))

    def step(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["gap"])
        end = begin + F.coalesce(F.length(pair["found"]), F.lit(0))
        span = F.struct(F.lit(KINDS.index(kind)).alias("kind"), begin.alias("start"), end.alias("end"), pair["found"].alias("found"))
        return F.struct(end.alias("at"), F.when(pair["found"].isNull(), state["spans"]).otherwise(F.concat(state["spans"], F.array(span))).alias("spans"))

    def add_block(state: Column, block: Column) -> Column:
        start = F.struct(state["at"].alias("at"), _none(SPAN).alias("spans"))
        return F.aggregate(block, start, step, lambda s: F.struct(s["at"].alias("at"), F.concat(state["blocks"], F.array(s["spans"])).alias("blocks")))

    blocks = _bound(pairs, lambda p: F.transform(F.sequence(F.lit(1), F.greatest(F.size(p), F.lit(1)), F.lit(BLOCK)), lambda i: F.slice(p, i, F.lit(BLOCK))))
    return F.aggregate(blocks, F.struct(F.lit(0).alias("at"), _none(f"array<{SPAN}>").alias("blocks")), add_block, lambda state: F.flatten(state["blocks"]))


def _strict_matches(text: Column, kind: str) -> Column:
    return F.filter(_matches(text, SEARCHED[kind], kind), lambda s: _is_valid(kind, s["found"]))


def _pieces(text: Column) -> Column:
    """`text` cut into pieces of BLOCK characters, since finding a place in a long text means reading all before it."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))


def _around(pieces: Column, span: Column) -> tuple[Column, Column]:
    def part(begin: Column, length: Column) -> Column:
        piece = F.floor(begin / BLOCK).cast("int")
        return F.substring(F.array_join(F.slice(pieces, piece + 1, F.lit(2)), ""), begin - piece * BLOCK + 1, length)

    begin = F.greatest(span["start"] - AROUND, F.lit(0))
    return part(begin, span["start"] - begin), part(span["end"], F.lit(AROUND))


def _features(pieces: Column, span: Column) -> list[Column]:
    """What the trees see of a proposal, in the order of FEATURES."""
    found = span["found"]
    digits, luhn = F.length(F.regexp_replace(found, "[^0-9]", "")), F.coalesce(_passes_luhn(found), F.lit(False))
    before, after = _around(pieces, span)
    parts = F.filter(F.split(found, "[^0-9]+"), lambda part: part != "")
    values = [
        span["kind"], F.length(found), digits, F.length(F.regexp_replace(found, "[A-Za-z0-9]", "")), luhn.cast("int"), found.startswith("+").cast("int"),
        found.contains("@").cast("int"), F.length(F.regexp_replace(found, r"[^.]", "")), before.rlike(CONTEXT).cast("int"),
        F.coalesce(F.array_max(F.transform(parts, lambda part: F.substring(part, 1, 15).try_cast("double"))), F.lit(0.0)),
        before.rlike(NAMED).cast("int"), (before.rlike(JOINED_BEFORE) | after.rlike(JOINED_AFTER)).cast("int"),
    ]
    return [v.cast("double").alias(name) for v, name in zip(values, FEATURES, strict=True)]


def candidates(docs: DataFrame) -> DataFrame:
    """doc_id, base (spans by the strict rules), proposed (looser spans with their features) and the text around each of base."""
    text = F.coalesce(docs["text"], F.lit(""))
    base = [F.when(text.rlike(MARKS[k]), _strict_matches(text, k)).otherwise(_none(SPAN)) for k in KINDS]
    loose = F.concat(*[_matches(text, PROPOSED[k], k) for k in KINDS])
    described = _bound(_pieces(text), lambda pieces: F.transform(loose, lambda s: F.struct(s.alias("span"), F.struct(*_features(pieces, s)).alias("features"))))
    kind = f"struct<span:{SPAN},features:struct<{','.join(f'{f}:double' for f in FEATURES)}>>"
    found = docs.select("doc_id", text.alias("text"), F.concat(*base).alias("base"), F.when(text.rlike(PROPOSED_MARK), described).otherwise(_none(kind)).alias("proposed"))
    around = _bound(_pieces(F.col("text")), lambda pieces: F.transform("base", lambda s: F.struct(*(c.alias(n) for c, n in zip(_around(pieces, s), ("before", "after"), strict=True)))))
    return found.select("doc_id", "base", "proposed", around.alias("around"))


def _overlaps(span: Column, others: Column) -> Column:
    return F.exists(others, lambda o: (o["start"] < span["end"]) & (span["start"] < o["end"]))


@dataclass
class SpanModel:
    """Boosted trees as nested tuples (feature, threshold, left, right), their weights, and a least score per kind."""

    trees: list
    weights: list[float]
    least: dict[int, int]

    def score(self, features: Column) -> Column:
        """The trees' score in whole steps of SCORE_STEP."""

        def walk(node) -> Column:
            if isinstance(node, float):
                return F.lit(node)
            feature, threshold, left, right = node
            return F.when(features[FEATURES[feature]] <= threshold, walk(left)).otherwise(walk(right))

        return F.floor(sum((walk(t) * w for t, w in zip(self.trees, self.weights, strict=True)), F.lit(0.0)) / SCORE_STEP)

    def accepts(self, proposal: Column) -> Column:
        kind, score = proposal["span"]["kind"], self.score(proposal["features"])
        return F.coalesce(*[F.when(kind == k, score >= least) for k, least in self.least.items()], F.lit(False))


def _tree(node) -> float | tuple:
    if node.getClass().getSimpleName() == "LeafNode":
        return float(node.prediction())
    return node.split().featureIndex(), float(node.split().threshold()), _tree(node.leftChild()), _tree(node.rightChild())


def _examples(found: DataFrame) -> DataFrame:
    """Short texts made from every strict match: text, and as doc_id the kind, start, end, whether it is personal data, and a draw."""
    spans = found.select(F.explode(F.arrays_zip("base", "around")).alias("s")).select("s.base.kind", "s.base.found", "s.around.before", "s.around.after")
    spans = spans.withColumn("draw", F.xxhash64("found"))
    whole, digits = F.col("found"), F.regexp_replace("found", "[^0-9]", "")
    name, host = F.substring_index(whole, "@", 1), F.substring_index(whole, "@", -1)
    grouped = [F.regexp_replace(digits, "([0-9]{4})(?=[0-9])", f"$1{mark}") for mark in "./_"]
    looser = {
        "email": [F.concat(name, F.lit(at), F.regexp_replace(host, r"\.", dot)) for at, dot in ((" [at] ", " [dot] "), ("(at)", "(dot)"), (" (at) ", "."))],
        "ip": [F.regexp_replace(whole, r"\.", " . ")],
        "card": grouped,
        "phone": [F.substring(whole, 2, 99), F.concat(F.lit("00"), F.substring(whole, 2, 99))],
    }
    short = F.substring(digits, 1, 9)
    other = [("key a7f", digits, "c2e"), ("token 9b-", digits, "-d41f"), ("order no. ", digits, " was sent"), ("id ", grouped[0], " in the list"), ("in all ", short, " pieces"), ("costs ", F.concat(short, F.lit(".90")), " today")]
    other = [F.struct(F.lit(x).alias("before"), y.alias("form"), F.lit(z).alias("after"), F.lit(False).alias("personal")) for x, y, z in other]
    prose = F.struct(F.lit("we meet ").alias("before"), F.concat(F.lit("again @ noon. "), F.initcap(F.regexp_extract(name, "[A-Za-z]+", 0))).alias("form"), F.lit(" comes").alias("after"), F.lit(False).alias("personal"))
    made = F.array(prose)
    for kind, forms in looser.items():
        right = [F.struct("before", f.alias("form"), "after", F.lit(True).alias("personal")) for f in forms]
        made = F.when(F.col("kind") == KINDS.index(kind), F.array(*right, *([prose] if kind == "email" else other))).otherwise(made)
    start = F.length("m.before")
    about = F.struct("kind", start.alias("start"), (start + F.length("m.form")).alias("end"), "m.personal", "draw")
    return spans.select("kind", "draw", F.explode(made).alias("m")).select(about.alias("doc_id"), F.concat("m.before", "m.form", "m.after").alias("text"))


def fit_spans(found: DataFrame) -> SpanModel:
    """Learn to tell looser forms of personal data from other numbers, by all strict matches.

    The examples of a quarter of the matches are held out; a kind's threshold is
    the lowest score from which on at least PRECISION of them are right. Examples
    that look the same to the trees are one row with their number as its weight.
    """
    spark = found.sparkSession
    matches = found.agg(F.sum(F.size("base"))).first()[0] or 0
    made = candidates(_examples(found).repartition(1 + matches // TASK_MATCHES)).select("doc_id", "base", F.explode("proposed").alias("p"))
    same = (F.col("p.span.kind") == F.col("doc_id.kind")) & (F.col("p.span.start") == F.col("doc_id.start")) & (F.col("p.span.end") == F.col("doc_id.end"))
    made = made.filter(_overlaps(F.col("p.span"), F.array("doc_id")) & ~_overlaps(F.col("p.span"), F.col("base")))
    seen = made.select((same & F.col("doc_id.personal")).cast("double").alias("label"), "p.features.*", (F.pmod("doc_id.draw", F.lit(4)) == 0).alias("checked"))
    seen = checkpoint_table(spark, seen.groupBy("checked", "label", *FEATURES).agg(F.count(F.lit(1)).cast("double").alias("weight")))
    learn = VectorAssembler(inputCols=list(FEATURES), outputCol="vector").transform(seen.filter(~F.col("checked")))
    if learn.select("label").distinct().count() < 2:
        return SpanModel([], [], {})
    fitted = GBTClassifier(featuresCol="vector", labelCol="label", weightCol="weight", maxIter=TREES, maxDepth=DEPTH, seed=1).fit(learn.select("vector", "label", "weight"))
    model = SpanModel([_tree(t._call_java("rootNode")) for t in fitted.trees], [float(w) for w in fitted.treeWeights], {})
    step = model.score(F.struct(*FEATURES)).alias("step")
    steps = seen.filter("checked").groupBy("kind", step).agg(F.sum(F.col("label") * F.col("weight")).alias("right"), F.sum("weight").alias("all"))
    from_here = Window.partitionBy("kind").orderBy(F.desc("step"))
    precise = steps.select("kind", "step", (F.sum("right").over(from_here) / F.sum("all").over(from_here)).alias("precision")).filter(F.col("precision") >= PRECISION)
    model.least = {int(r["kind"]): r["step"] for r in precise.groupBy("kind").agg(F.min("step").alias("step")).collect()}
    return model


def _joined(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """doc_id, base and all spans of each document; `spans` are the strict ones and those that the model adds.

    An added span never overlaps a strict one. Spans are ordered by kind, then
    start. A missing or empty text has none; rows that repeat give equal rows.
    """
    found = checkpoint_table(docs.sparkSession, candidates(docs))
    model = fit_spans(found)
    added = F.transform(F.filter("proposed", lambda p: model.accepts(p) & ~_overlaps(p["span"], F.col("base"))), lambda p: p["span"])
    return found.select("doc_id", "base", F.array_sort(F.array_distinct(F.concat("base", added))).alias("spans"))


def redact(text: Column, spans: Column) -> Column:
    """`text` with every span's characters replaced by a mark; overlapping spans give one mark each run."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))))

    def step(state: Column, s: Column) -> Column:
        gap = F.concat(F.substring(text, state["at"] + 1, s["start"] - state["at"]), F.lit("[removed]"))
        out = F.concat(state["out"], F.when(s["start"] >= state["at"], gap).otherwise(F.lit("")))
        return F.when(s["end"] <= state["at"], state).otherwise(F.struct(s["end"].alias("at"), out.alias("out")))

    return F.aggregate(ordered, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step, lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text))))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds e-mail addresses, IP addresses, card and phone numbers."""
    found = find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [F.size(F.array_remove(kinds, k)) for k in range(len(KINDS))]
    counts = [(F.size(kinds) - others).cast("long").alias(f"n_{name}") for others, name in zip(counts, KINDS, strict=True)]
    return found.select("doc_id", *counts, F.sha2(_joined(F.col("base")), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))

"""Keys that name a document row by content, to filter documents by a narrow table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_keys(docs: DataFrame) -> list[Column]:
    """id_key and text_key: 64-bit hashes of a row's doc_id and of its whole text, never null."""
    return [F.xxhash64(docs["doc_id"]).alias("id_key"), F.xxhash64(docs["text"], F.lit(1)).alias("text_key")]


def keep_rows(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of `docs` whose keys are in `kept`, each once; rows equal in id and text count as one."""
    rows = docs.select(*row_keys(docs), F.struct(*[docs[c] for c in docs.columns]).alias("document"))
    found = rows.join(kept.select("id_key", "text_key"), ["id_key", "text_key"], "left_semi")
    return found.dropDuplicates(["id_key", "text_key"]).select("document.*")


def join_crowded(rows: DataFrame, facts: DataFrame, keys: list[str], crowded: Column) -> DataFrame:
    """The inner join of `rows` with `facts`, which has one row per key.

    Facts that `crowded` marks, a bounded number, are broadcast, so that the many
    rows that they belong to stay where they are. The rest is shuffled.
    """
    hot = F.broadcast(facts.filter(crowded))
    return rows.join(hot, keys).unionByName(rows.join(hot.select(keys), keys, "left_anti").join(facts, keys))

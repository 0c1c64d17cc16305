"""For misspelt or unknown values, the key of a reference list that looks most like them.

Two texts are as similar as the share of their character pairs that both have. Only values and keys that
share one of their rarest pairs are compared: texts without one in common can't reach the least similarity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def plain_text(text: Column) -> Column:
    """Upper case, without white space at both ends and with single spaces inside."""
    return F.trim(F.regexp_replace(F.upper(text), r"\s+", " "))


def character_pairs(text: Column) -> Column:
    """The distinct pairs of neighbouring characters of plain_text, its two ends marked by spaces."""
    marked = F.concat(F.lit(" "), plain_text(text), F.lit(" "))
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.length(marked) - 1), lambda i: F.substring(marked, i, F.lit(2))))


def _rarest_first(texts: DataFrame, counts: DataFrame, least: int) -> DataFrame:
    """(group, text, pairs, pair): a row for each of the rare pairs of which a similar text shares at least one."""
    ranked = (
        texts.select("group", "text", F.explode(character_pairs(F.col("text"))).alias("pair"))
        .join(counts, ["group", "pair"], "left")
        .groupBy("group", "text")
        .agg(F.array_sort(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "pair")))["pair"].alias("pairs"))
    )
    size = F.size("pairs")
    shared = F.ceil(size * least / 100 - 1e-9).cast("int")
    return ranked.select("group", "text", "pairs", F.explode(F.slice("pairs", F.lit(1), size - shared + 1)).alias("pair"))


def nearest_keys(values: DataFrame, keys: DataFrame, least: int = 30) -> DataFrame:
    """(group, value, key, similarity, equally_near): the most similar key of the same group for each distinct value.

    values is (group, value), keys is (group, key). Similarity is the number of shared character pairs by that of
    all pairs of both; case and surplus white space don't count. Equally similar keys go by the fewest edits, then
    by order; equally_near counts those with as few edits. Values without a key of at least `least` percent have no row, nulls neither.
    """
    keys = keys.toDF("group", "text").dropna().distinct()
    values = values.toDF("group", "text").dropna().distinct()
    counts = keys.select("group", F.explode(character_pairs(F.col("text"))).alias("pair")).groupBy("group", "pair").agg(F.count("*").alias("n"))
    left = _rarest_first(values, counts, least).withColumnsRenamed({"text": "value", "pairs": "value_pairs"})
    right = _rarest_first(keys, counts, least).withColumnsRenamed({"text": "key", "pairs": "key_pairs"})
    shared = F.size(F.array_intersect("value_pairs", "key_pairs"))
    compared = left.join(right, ["group", "pair"]).select(
        "group", "value", "key", shared.alias("shared"), (F.size("value_pairs") + F.size("key_pairs") - shared).alias("all")
    )
    similar = compared.where(F.col("shared") * 100 >= F.col("all") * least).distinct()
    edits = F.levenshtein(plain_text(F.col("value")), plain_text(F.col("key")))
    return (
        similar.groupBy("group", "value", (F.col("shared") / F.col("all")).alias("similarity"), edits.alias("edits"))
        .agg(F.min("key").alias("key"), F.count("*").alias("equally_near"))
        .groupBy("group", "value")
        .agg(F.min(F.struct((-F.col("similarity")).alias("unlike"), "edits", "key", "similarity", "equally_near")).alias("best"))
        .select("group", "value", "best.key", "best.similarity", "best.equally_near")
    )

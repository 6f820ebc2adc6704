"""Families of values that small edits connect: base passwords and their variants."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordsift.functions.text import code_points
from wordsift.operators.components import components

# Longer texts travel as their SHA-256.
LONG = 64


def _key(text: Column) -> Column:
    return F.when(code_points(text) > LONG, F.concat(F.lit("#"), F.sha2(text, 256))).otherwise(text)


def one_edit_groups(values: DataFrame) -> DataFrame:
    """Arrays of ``id`` whose values are all one edit apart, for distinct values in (id, value).

    An edit inserts, deletes or replaces one code point.  Each value is sent to
    what is left of it without each of its characters, and to itself.  Values
    that meet there without the character at the same place differ in that
    character only; one that meets a whole value has one character more.  Any two
    values one edit apart are in exactly one array.  No group grows with the
    corpus, only with the number of different characters.

    The work for a value grows with the square of its length.
    """
    v = F.col("value")
    cut = F.transform(F.sequence(F.lit(1), code_points(v)), lambda i: F.struct(
        i.alias("place"), _key(F.concat(F.substr(v, F.lit(1), i - 1), F.substr(v, i + 1))).alias("rest")))
    whole = values.select("id", F.lit(0).alias("place"), _key(v).alias("rest"))
    parts = values.where(v != "").select("id", F.inline(cut)).unionByName(whole)
    met = parts.groupBy("rest").agg(F.collect_list(F.struct("place", "id")).alias("met")).where(F.size("met") > 1)
    own = F.filter("met", lambda m: m["place"] == 0)
    others = F.filter("met", lambda m: m["place"] > 0)
    longer = F.transform(F.array_distinct(F.transform("others", lambda m: m["id"])), lambda i: F.array(F.get("own", F.lit(0))["id"], i))
    replaced = F.transform(F.array_distinct(F.transform("others", lambda m: m["place"])), lambda place: F.transform(
        F.filter("others", lambda m: m["place"] == place), lambda m: m["id"]))
    none = F.array().cast("array<array<bigint>>")
    groups = F.concat(F.when(F.size("own") > 0, longer).otherwise(none), replaced)
    return met.select(own.alias("own"), others.alias("others")).select(F.explode(groups).alias("ids")).where(F.size("ids") > 1)


def value_families(counts: DataFrame) -> DataFrame:
    """(value, n, n_links, family, family_size) for each value in (value, n) that is one edit away from another.

    ``family`` is the value with most lines among all that links connect, ties by
    bytes.  Values are numbered in that order, so that it has the least number
    of its family, and only numbers are joined.
    """
    ranked = counts.orderBy(F.desc("n"), "value").withColumn("id", F.monotonically_increasing_id()).checkpoint()
    groups = one_edit_groups(ranked.select("id", "value")).checkpoint()
    links = groups.select(F.explode("ids").alias("id"), (F.size("ids") - 1).alias("n")).groupBy("id").agg(F.sum("n").alias("n_links"))
    edges = groups.select(F.array_min("ids").alias("u"), F.explode("ids").alias("v"))
    found = components(edges)
    sizes = found.groupBy("root").agg((F.count("*") + 1).alias("family_size"))
    families = sizes.join(ranked.select(F.col("id").alias("root"), F.col("value").alias("family")), "root").checkpoint()
    members = found.select(F.col("node").alias("id"), "root").unionByName(families.select(F.col("root").alias("id"), "root"))
    return (members.join(families, "root").join(links, "id").join(ranked, "id")
            .select("value", "n", "n_links", "family", "family_size"))

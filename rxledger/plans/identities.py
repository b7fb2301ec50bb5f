"""Prescribers who appear under several provider ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxledger.config import shared_dir
from rxledger.operators.linking import linked_groups

PLACE = ("first_name", "city", "state", "specialty")


def _letters(column: str) -> Column:
    return F.regexp_replace(F.upper(column), r"[^\p{L}]", "")


def _at_each_letter(replacement: str) -> Column:
    """The last name once for each of its letters, with that letter replaced."""
    name = F.col("last_name")
    return F.transform(
        F.sequence(F.lit(1), F.char_length(name)),
        lambda i: F.concat(name.substr(F.lit(1), i - 1), F.lit(replacement), name.substr(i + 1, F.char_length(name))),
    )


def same_person_links(providers: DataFrame) -> DataFrame:
    """Links ``(a, b)`` between ids that connect all ids with matching rows.

    Rows match when first name, city, state and specialty are equal and the last
    names are equal or one inserted, removed or replaced letter apart. Names count
    by their letters only, in upper case; a row that lacks one of the five matches
    nothing. Rows are never compared in pairs: equal names lead to the smallest id
    that has them, names with one replaced letter share a pattern, and a name with
    one letter less is looked up.
    """
    rows = providers.select(
        "npi", _letters("last_name").alias("last_name"), _letters("first_name").alias("first_name"), "city", "state",
        _letters("specialty").alias("specialty"),
    )
    for column in ("last_name", *PLACE):
        rows = rows.filter(F.col(column) != "")
    rows = rows.distinct().checkpoint()
    names = rows.groupBy(*PLACE, "last_name").agg(F.min("npi").alias("b")).checkpoint()
    equal = rows.join(names, [*PLACE, "last_name"]).select(F.col("npi").alias("a"), "b")

    patterns = names.select(*PLACE, F.col("b").alias("a"), F.explode(_at_each_letter("_")).alias("pattern"))
    shared = patterns.groupBy(*PLACE, "pattern").agg(F.min("a").alias("b"), F.count(F.lit(1)).alias("names")).filter("names > 1")
    replaced = patterns.join(shared, [*PLACE, "pattern"]).select("a", "b")

    shorter = names.select(*PLACE, F.col("b").alias("a"), F.explode(F.array_distinct(_at_each_letter(""))).alias("last_name"))
    removed = shorter.join(names, [*PLACE, "last_name"]).select("a", "b")
    return equal.unionByName(replaced).unionByName(removed)


def prescriber_identities(providers: DataFrame) -> DataFrame:
    """The person behind each provider id: ``person_id`` is their smallest id, ``id_count`` how many they have."""
    shared_dir(providers.sparkSession)
    groups = linked_groups(same_person_links(providers)).withColumnRenamed("id", "npi")
    persons = providers.select("npi").distinct().join(groups, "npi", "left").select(
        "npi", F.coalesce("group_id", "npi").alias("person_id")
    )
    counts = persons.groupBy("person_id").agg(F.count(F.lit(1)).alias("id_count"))
    return persons.join(counts, "person_id").select("npi", "person_id", "id_count")

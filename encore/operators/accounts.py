"""Find customers who hold several accounts under slightly different names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions.text import country_key as normal_text
from encore.operators.components import connected_components
from encore.session import scratch_table

#: Single characters that may be added, removed or replaced between two names of one customer.
MAX_EDITS = 2


def _shortened(name: Column) -> Column:
    """The name and everything that is left of it when one or two characters are taken out."""
    cut = lambda text: F.transform(F.sequence(F.lit(1), F.greatest(F.char_length(text), F.lit(1))), lambda at: F.overlay(text, F.lit(""), at, F.lit(1)))
    return F.array_distinct(F.concat(F.array(name), cut(name), F.flatten(F.transform(cut(name), cut))))


def matching_accounts(accounts: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that join all accounts with nearly the same name and shared contact data.

    Names match if at most two single-character edits lie between them, contact data if the email or both country and
    postal code are equal; case, outer blanks and Unicode form do not matter, and what is missing matches nothing.

    Accounts that share contact data and the whole name are linked to the first of them, so copies are never paired with
    each other.  The different names at one contact meet only where taking out up to two characters leaves the same
    text, as it does for all names that match, so a postal code with very many customers is not compared pair by pair.
    A name of n characters makes some n * n / 2 such texts, which suits names and not long texts; only their hashes and
    account ids are shuffled, and names and contacts are looked up again for the pairs that met.
    """
    blank = lambda name: F.coalesce(F.col(name), F.lit(""))
    texts = accounts.select("customer_id", normal_text(F.concat_ws(" ", blank("first_name"), blank("last_name"))).alias("name"),
                            *(normal_text(blank(name)).alias(name) for name in ("email", "country", "postal_code"))).filter("name <> ''")
    contact = lambda **parts: F.struct(*(parts.get(name, F.lit("")).alias(name) for name in ("email", "country", "postal_code")))
    contacts = F.array(F.when(F.col("email") != "", contact(email=F.col("email"))),
                       F.when((F.col("country") != "") & (F.col("postal_code") != ""), contact(country=F.col("country"), postal_code=F.col("postal_code"))))
    reachable = texts.select("customer_id", "name", F.explode(F.array_compact(contacts)).alias("contact"))
    first = scratch_table(reachable.groupBy("contact", "name").agg(F.min("customer_id").alias("first")))
    same_name = reachable.join(first, ["contact", "name"]).select(F.col("customer_id").alias("a"), F.col("first").alias("b"))

    crowded = first.groupBy("contact").agg(F.count(F.lit(1)).alias("names")).filter("names > 1")
    keyed = first.join(crowded.select("contact"), "contact").select(
        "contact", "first", F.explode(_shortened(F.col("name"))).alias("left_over")).select(
        F.xxhash64("contact", "left_over").alias("meeting"), "first")
    met = keyed.alias("one").join(keyed.alias("other"), F.expr("one.meeting = other.meeting and one.first < other.first")).select(
        F.col("one.first").alias("a"), F.col("other.first").alias("b")).distinct()
    side = lambda id: first.select(F.col("first").alias(id), F.col("contact").alias(f"{id}_contact"), F.col("name").alias(f"{id}_name"))
    edits = F.levenshtein("a_name", "b_name", MAX_EDITS)
    similar_name = met.join(side("a"), "a").join(side("b"), "b").where(
        (F.col("a_contact") == F.col("b_contact")) & edits.between(0, MAX_EDITS)).select("a", "b")
    return same_name.unionByName(similar_name).filter("a <> b").distinct()


def duplicate_accounts(accounts: DataFrame) -> DataFrame:
    """Each account that any chain of matches joins to others, and the lowest id (``kept_id``) among all of them."""
    groups = connected_components(matching_accounts(accounts), "a", "b").select(F.col("node").alias("customer_id"), "component")
    kept = groups.groupBy("component").agg(F.min("customer_id").alias("kept_id"))
    return groups.join(kept, "component").select("customer_id", "kept_id")

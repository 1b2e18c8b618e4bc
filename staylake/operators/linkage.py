"""Leads of one guest, found although names, email or phone were mistyped.

Probabilistic record linkage: four fields of two leads are compared, each
comparison counts as much as it tells guests apart, and that is learnt from the
leads themselves. How often values agree by chance comes from random pairs and
from how common a value is; how often they agree for one guest comes from
expectation maximisation over the likely pairs.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.session import written

FIELDS = ("first", "last", "email", "phone")
LEVELS = ("equal", "near", "different")

#: Profiles that may share a contact before it no longer makes pairs by itself.
#: A contact of that many people tells no one apart: its pairs need another
#: equal field, and those are found through the other keys.
SHARED = 50

#: Random partners of each profile in the sample that shows chance agreement.
PARTNERS = 8


def profiles_of(leads: DataFrame) -> DataFrame:
    """Each distinct contact once, with a number and how common its values are."""
    people = written(leads.groupBy(*FIELDS).agg(F.min("uid").alias("profile")).filter("email is not null or phone is not null"))
    for field in FIELDS:
        uses = people.filter(F.col(field).isNotNull()).groupBy(field).agg(F.count("*").alias(f"{field}_uses"))
        people = people.join(uses, field, "left")
    return written(people)


def level(field: str) -> Column:
    """How two values agree: equal, near, different, or null when one is missing.

    Near values differ by one typing error: a character too many, too few or
    replaced, or two characters that changed places.
    """
    a, b = F.col(f"a.{field}"), F.col(f"b.{field}")
    swapped = (F.levenshtein(a, b, 2) == 2) & (F.array_sort(F.split(a, "")) == F.array_sort(F.split(b, "")))
    near = (F.levenshtein(a, b, 1) >= 0) | swapped
    return F.when(a == b, "equal").when(a.isNull() | b.isNull(), None).when(near, "near").otherwise("different")


def compared(pairs: DataFrame, people: DataFrame) -> DataFrame:
    """The pairs ``a, b`` of profile numbers with the level of each field, and
    the share of profiles that have an equal value."""
    a, b = (people.select(F.col("profile").alias(side), F.struct(*FIELDS, *[f"{f}_uses" for f in FIELDS]).alias(f"{side}_")) for side in "ab")
    both = pairs.join(a, "a").join(b, "b").select(
        F.col("a").alias("profile_a"), F.col("b").alias("profile_b"), F.col("a_").alias("a"), F.col("b_").alias("b"))
    return both.select("profile_a", "profile_b", *[level(f).alias(f) for f in FIELDS], *[F.col(f"a.{f}_uses").alias(f"{f}_uses") for f in FIELDS])


def candidate_pairs(people: DataFrame) -> DataFrame:
    """Pairs of profiles that may belong to one guest.

    They share an email or a phone, or a contact's first or last characters
    beside a name. A typing error leaves either the start or the end of a value
    as it was, so two mistyped values still leave a key in common.
    """
    local = F.substring_index("email", "@", 1)
    whole = [F.when(F.col(f"{c}_uses") <= SHARED, F.concat(F.lit(f"{c} "), c)) for c in ("email", "phone")]
    names = {"first": F.col("first"), "last": F.col("last"), "both": F.concat("first", F.lit(" "), "last")}
    pieces = {"email": F.col("email"), "phone": F.col("phone"), "phone start": F.expr("left(phone, length(phone) - 6)"),
              "phone end": F.right("phone", F.lit(5)), "email start": F.left(local, F.lit(4)), "email end": F.right(local, F.lit(4))}
    parts = [F.concat(F.lit(f"{name} {piece} "), names[name], F.lit(" "), pieces[piece]) for name, piece in (
        ("first", "email"), ("first", "phone"), ("last", "email"), ("last", "phone"), ("both", "phone start"), ("both", "phone end"),
        ("both", "email start"), ("both", "email end"))]
    keyed = people.select("profile", F.explode(F.array_distinct(F.array_compact(F.array(*whole, *parts)))).alias("key")).select(
        "profile", F.xxhash64("key").alias("key"))
    return keyed.withColumnRenamed("profile", "a").join(keyed.withColumnRenamed("profile", "b"), "key").filter("a < b").select("a", "b").distinct()


def random_pairs(people: DataFrame, count: int) -> DataFrame:
    """About ``PARTNERS`` pairs for each profile, drawn by a hash."""
    groups = max(1, count // (2 * PARTNERS))
    dealt = people.select("profile", F.pmod(F.xxhash64("profile"), F.lit(groups)).alias("group"))
    return dealt.withColumnRenamed("profile", "a").join(dealt.withColumnRenamed("profile", "b"), "group").filter("a < b").select("a", "b")


def counted(pairs: DataFrame) -> list[tuple]:
    """How many pairs have each combination of levels: at most 256 rows."""
    return [tuple(r) for r in pairs.groupBy(*FIELDS).count().collect()]


def learnt_weights(likely: list[tuple], chance: list[tuple], profiles: int, rounds: int = 30) -> tuple[dict, dict, float]:
    """The probability of each level for one guest and by chance, and that of a random pair being one guest.

    ``chance`` counts random pairs. ``likely`` counts candidate pairs, of which
    expectation maximisation finds out how many belong to one guest.
    """
    by_chance = {}
    for i, field in enumerate(FIELDS):
        seen = {lev: sum(row[-1] for row in chance if row[i] == lev) for lev in LEVELS}
        # Half a pair more for each level: what was never seen can still happen.
        by_chance[field] = {lev: (n + 0.5) / (sum(seen.values()) + 1.5) for lev, n in seen.items()}
    one_guest = {f: dict(zip(LEVELS, (0.9, 0.05, 0.05))) for f in FIELDS}
    all_pairs = max(1.0, profiles * (profiles - 1) / 2)
    prior = min(0.5, max(1, sum(row[-1] for row in likely)) / 2 / all_pairs)
    for _ in range(rounds):
        sums = {f: dict.fromkeys(LEVELS, 0.0) for f in FIELDS}
        matches = 0.0
        for *levels, n in likely:
            if not {"equal", "near"} & set(levels[2:]):
                continue  # without a contact in common, a pair isn't linked
            odds = prior / (1 - prior) * math.prod(one_guest[f][lev] / by_chance[f][lev] for f, lev in zip(FIELDS, levels) if lev)
            share = n * odds / (1 + odds)
            matches += share
            for f, lev in zip(FIELDS, levels):
                if lev:
                    sums[f][lev] += share
        # One pair more, spread as above, keeps levels that no pair has possible.
        one_guest = {f: {lev: (sums[f][lev] + extra) / (sum(sums[f].values()) + 1) for lev, extra in zip(LEVELS, (0.9, 0.05, 0.05))} for f in FIELDS}
        prior = min(0.5, max(matches, 0.5) / all_pairs)
    return one_guest, by_chance, prior


def probability(one_guest: dict, by_chance: dict, prior: float, profiles: int) -> Column:
    """The probability that a compared pair is one guest. An equal value counts more the rarer it is."""
    score = F.lit(math.log(prior / (1 - prior)))
    for f in FIELDS:
        m, u = one_guest[f], by_chance[f]
        equal = F.lit(math.log(m["equal"])) - F.log(F.col(f"{f}_uses") / F.lit(float(profiles)))
        score += F.when(F.col(f) == "equal", equal).when(F.col(f) == "near", math.log(m["near"] / u["near"])).when(
            F.col(f) == "different", math.log(m["different"] / u["different"])).otherwise(0.0)
    return 1 / (1 + F.exp(-score))


def link_guests(leads: DataFrame, least: float = 0.9) -> tuple[DataFrame, list[tuple]]:
    """Pairs of leads that belong to one guest, and what was learnt.

    ``leads`` has ``uid`` and the cleaned ``first, last, email, phone``. The
    first result has ``lead_a, lead_b, probability`` with ``lead_a`` before
    ``lead_b``. Leads are only linked through a contact that is equal or nearly
    so: common names alone link no one. The second result has a row for each
    field and level: how often it occurs for one guest, and how often by chance.
    """
    people = profiles_of(leads)
    count = people.count()
    likely = written(compared(candidate_pairs(people), people))
    one_guest, by_chance, prior = learnt_weights(counted(likely), counted(compared(random_pairs(people, count), people)), count)
    scored = probability(one_guest, by_chance, prior, count)
    contact = F.col("email").isin("equal", "near") | F.col("phone").isin("equal", "near")
    same = people.select(F.col("profile").alias("profile_a"), F.col("profile").alias("profile_b"), *[
        F.when(F.col(f).isNotNull(), "equal").alias(f) for f in FIELDS], *[f"{f}_uses" for f in FIELDS])
    linked = likely.unionByName(same).filter(F.coalesce(contact, F.lit(False))).select("profile_a", "profile_b", scored.alias("probability")).filter(
        F.col("probability") >= least)
    match = reduce(Column.__and__, [F.col(f"l.{f}").eqNullSafe(F.col(f"p.{f}")) for f in FIELDS])
    members = written(leads.alias("l").join(people.alias("p"), match).select("uid", "profile"))
    a, b = (members.select(F.col("uid").alias(f"uid_{s}"), F.col("profile").alias(f"profile_{s}")) for s in "ab")
    pairs = linked.join(a, "profile_a").join(b, "profile_b").filter(
        (F.col("profile_a") != F.col("profile_b")) | (F.col("uid_a") < F.col("uid_b")))
    weights = [(f, lev, one_guest[f][lev], by_chance[f][lev]) for f in FIELDS for lev in LEVELS]
    return pairs.select(F.least("uid_a", "uid_b").alias("lead_a"), F.greatest("uid_a", "uid_b").alias("lead_b"), "probability"), weights

"""Follow "previous contact" links to each contact's chain root.

Every contact names at most one previous contact, so the links form a
functional graph.  Walking it one step per join would need as many joins as
the longest chain; pointer doubling needs only about log2 of it.  A contact is
settled once its pointer reaches the root of its chain.  Each level moves the
pointers of the contacts that are still open, twice as far as the level
before; settled contacts are only looked up, so a root that many contacts
share does not gather them again at every level.

While an open chain exists, every level settles some of it.  A level that
settles nothing therefore leaves only contacts whose links run into a cycle
(including a contact that names itself).  They have no root; doubling goes on
among them alone until every pointer lies on its cycle, and a second doubling
pass counts the steps taken before entering it.

Each level is written as a Parquet table under the shared checkpoint folder
and read back: the self-join would otherwise double the lineage at every
level, and a written level is computed exactly once and survives the loss
of the executors that computed it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contactlake.session import new_work_folder


def chain_roots(contacts: DataFrame, key: str = "contact_id", prev: str = "previous_contact_id") -> DataFrame:
    """``(contact_id, root_contact_id, depth)`` for every contact.

    The walk starts at the contact and steps to its previous contact while
    that id is non-NULL and is itself a known contact.  The root is the last
    contact reached and depth the number of steps.  When a step would revisit
    a contact already on the path, root is NULL and depth is the number of
    distinct contacts on the path minus one.
    """
    work = new_work_folder(contacts.sparkSession, "contact-chains")
    nodes = contacts.select(F.col(key).alias("id"), F.col(prev).alias("prev")).filter(F.col("id").isNotNull())
    links = _materialise(_first_links(nodes), f"{work}/links")
    settled, pending = links.filter("settled"), links.filter("NOT settled")
    number = 0
    while not pending.isEmpty():
        level = _materialise(_advance(pending, settled.unionByName(pending)), f"{work}/level-{number}")
        reached = level.filter("settled")
        if reached.isEmpty():
            looped = links.join(pending.select("id"), "id", "left_semi")
            return _result(settled).unionByName(_cycle_depths(looped, work))
        settled, pending = settled.unionByName(reached), level.filter("NOT settled")
        number += 1
    return _result(settled)


def _first_links(nodes: DataFrame) -> DataFrame:
    """Every contact with its known previous contact; one without is its own root."""
    ids = nodes.select(F.col("id").alias("target"))
    # Contacts without a previous id skip the join: a NULL key would send all
    # of them to one task.
    with_prev = nodes.filter(F.col("prev").isNotNull())
    linked = with_prev.join(ids, F.col("prev") == F.col("target"), "left").unionByName(
        nodes.filter(F.col("prev").isNull()).withColumn("target", F.lit(None).cast("string")))
    return linked.select("id", F.coalesce("target", "id").alias("jump"),
                         F.col("target").isNotNull().cast("long").alias("moves"), F.col("target").isNull().alias("settled"))


def _advance(pending: DataFrame, known: DataFrame) -> DataFrame:
    """Move every pending pointer on to where the contact it points to has got."""
    return pending.alias("a").join(known.alias("b"), F.col("a.jump") == F.col("b.id")).select(
        "a.id", "b.jump", (F.col("a.moves") + F.col("b.moves")).alias("moves"), "b.settled")


def _result(settled: DataFrame) -> DataFrame:
    return settled.select(F.col("id").alias("contact_id"), F.col("jump").alias("root_contact_id"),
                          F.col("moves").cast("int").alias("depth"))


def _materialise(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _cycle_depths(links: DataFrame, work: str) -> DataFrame:
    """Distinct contacts on the way, less one, for contacts whose links all run into cycles.

    Level k holds the contact reached after 2**k steps and the smallest id
    seen on the way, which labels the cycle once 2**k covers all contacts.
    """
    levels = [_materialise(links.select("id", "jump", F.least("id", "jump").alias("low")), f"{work}/cycle-0")]
    total = levels[0].count()
    while 2 ** (len(levels) - 1) < total:
        a, b = levels[-1].alias("a"), levels[-1].alias("b")
        doubled = a.join(b, F.col("a.jump") == F.col("b.id")).select(
            "a.id", "b.jump", F.least("a.low", "b.low").alias("low"))
        levels.append(_materialise(doubled, f"{work}/cycle-{len(levels)}"))
    top = levels[-1]
    on_cycle = top.select(F.col("jump").alias("id")).distinct()
    labels = top.join(on_cycle, "id").select(F.col("id").alias("entry"), "low")
    sizes = labels.groupBy("low").agg(F.count(F.lit(1)).alias("cycle_len"))
    # Steps before entering the cycle: one doubling pass over the stored levels.
    tails = levels[0].join(on_cycle.withColumn("inside", F.lit(True)), "id", "left").select(
        "id", F.col("inside").isNull().cast("long").alias("tail"))
    for k, level in enumerate(levels[:-1]):
        ahead = tails.select(F.col("id").alias("jump"), F.col("tail").alias("further"))
        hop = level.select("id", "jump").join(ahead, "jump").select("id", "further")
        tails = _materialise(tails.join(hop, "id").select("id", (F.col("tail") + F.col("further")).alias("tail")),
                             f"{work}/tail-{k}")
    entries = top.select("id", F.col("jump").alias("entry")).join(labels, "entry").join(sizes, "low")
    return entries.join(tails, "id").select(
        F.col("id").alias("contact_id"), F.lit(None).cast("string").alias("root_contact_id"),
        (F.col("tail") + F.col("cycle_len") - 1).cast("int").alias("depth"))

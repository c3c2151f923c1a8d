"""Mix document sources to target weights along a training curriculum."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contactlake.llm.tables import free_name, join_equal, staged, total_before

WORD = r"[^\x20\x09-\x0D]+"


def source_sizes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 source_column: str = "source") -> DataFrame:
    """``id``, ``source`` and ``size`` in words, written once so that each text is read once.

    Rows that repeat an id are one document with the sum of their words and
    the smallest of their sources.
    """
    words = F.coalesce(F.regexp_count(text_column, F.lit(WORD)), F.lit(0)).cast("long")
    sized = docs.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"), words.alias("size"))
    return staged(sized.groupBy("id").agg(F.min("source").alias("source"), F.sum("size").alias("size")), "sizes")


def source_targets(sizes: DataFrame, schedule: DataFrame, share: float, max_repeats: int) -> DataFrame:
    """How many words to take of each source, and when.

    ``schedule`` has rows ``source``, ``start``, ``weight``: from ``start``
    (0 to 1, the first is 0) to the source's next start, it is drawn with
    ``weight`` relative to the others.  A source's demand is the integral of its
    weight.  All demands together make ``share`` times all words; a source
    gives at most ``max_repeats`` times its own, and what it lacks is dealt to
    the others by demand until none is above its limit.

    Works on one row per source.  Returns ``source``, ``source_size``,
    ``target`` and ``phases``: (start, weight, demand before the start) in order.
    """
    phase = Window.partitionBy("source").orderBy("start")
    area = F.col("weight") * (F.lead("start", 1, 1.0).over(phase) - F.col("start"))
    steps = schedule.withColumn("area", area).withColumn(
        "before", F.coalesce(F.sum("area").over(phase.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
    demands = steps.groupBy("source").agg(
        F.sum("area").alias("demand"), F.array_sort(F.collect_list(F.struct("start", "weight", "before"))).alias("phases"))
    sources = join_equal(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), demands, ["source"], "left")
    sources = (sources.fillna(0.0, "demand").withColumn("limit", F.col("source_size") * F.lit(float(max_repeats)))
               .withColumn("filled_at", F.try_divide("limit", "demand")))
    # The level at which all demands, each cut at its limit, make the total: sources fill up in the order of
    # limit / demand, and the level that is left for the others is highest where the first unfilled one comes.
    everything = Window.partitionBy()
    order = everything.orderBy(F.col("filled_at").asc_nulls_last(), "source")
    full = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_demand = F.sum("demand").over(order.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(everything) * F.lit(float(share))
    return (sources.withColumn("level", F.try_divide(total - full, open_demand))
            .withColumn("level", F.max("level").over(everything))
            .withColumn("target", F.coalesce(F.least("limit", F.col("level") * F.col("demand")), F.lit(0.0)))
            .select("source", "source_size", "target", "phases"))


def mix_sources(docs: DataFrame, schedule: DataFrame, share: float = 1.5, max_repeats: int = 2, seed: int = 7,
                id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
                sizes: DataFrame | None = None) -> DataFrame:
    """Decide how often each document is taken, how much of it, and at which points of the training.

    Documents of a source queue up in an order fixed by ``seed``; a source that
    gives more than its words starts over, and the document at its target's end
    is taken in part.  The place of a document in the queue is the demand that
    must have built up before it is due; inverting the source's accumulated
    demand gives its position between 0 and 1.  See ``source_targets`` for
    ``schedule``, ``share`` and ``max_repeats``; sources that the schedule lacks
    are not taken.

    Returns one row per id, sorted by first position over range partitions:
    the id, ``size``, ``source_size``, ``target``, ``taken`` (words, repeats
    counted), ``position`` and ``positions`` (one for each time it starts;
    empty if it is not taken).  NULL and blank texts have size 0.  NULL is a
    source, and a document id, like any other.
    """
    if sizes is None:
        sizes = source_sizes(docs, id_column, text_column, source_column)
    targets = staged(source_targets(sizes, schedule, share, max_repeats), "targets")
    queue = total_before(sizes.withColumn("key", F.xxhash64("id", F.lit(seed))), ["source"], "key", "size", "earlier")
    due = F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)), lambda lap: F.col("earlier") + lap * F.col("source_size"))
    goal = F.round("target").cast("long")
    lots = F.filter(F.col("due"), lambda start: start < goal)
    taken = F.aggregate("due", F.lit(0).cast("long"), lambda total, start: total + F.greatest(
        F.lit(0).cast("long"), F.least(F.col("size"), goal - start)))

    def position(start):
        demand = F.element_at("phases", -1)
        whole = demand["before"] + demand["weight"] * (1 - demand["start"])
        wanted = start / goal * whole
        phase = F.element_at(F.filter("phases", lambda p: (p["before"] <= wanted) & (p["weight"] > 0)), -1)
        return phase["start"] + (wanted - phase["before"]) / phase["weight"]

    mixed = (join_equal(queue, targets, ["source"]).withColumn("due", due).withColumn("taken", taken)
             .withColumn("positions", F.transform(lots, position)))
    return (mixed.select(F.col("id").alias(id_column), "size", "source_size", "target", "taken",
                         F.get("positions", F.lit(0)).alias("position"), "positions")
            .orderBy(F.col("position").asc_nulls_last(), id_column))


def training_order(docs: DataFrame, mix: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The documents of a mix in training order, whole and once for each time they start, with their own columns only."""
    position = free_name(docs.columns, "position")
    starts = mix.select(F.col(id_column).alias("mixed_id"), F.explode("positions").alias("mixed_position"))
    starts = starts.withColumnsRenamed({"mixed_position": position})
    placed = docs.join(starts, docs[id_column].eqNullSafe(starts["mixed_id"]))
    return placed.select(*[docs[c] for c in docs.columns], position).orderBy(position, id_column).drop(position)


def repeating_weights(sizes: DataFrame, weights: list[float]) -> DataFrame:
    """A schedule of constant weights, dealt in turn to the sources in code-point order, NULL last."""
    order = Window.partitionBy().orderBy(F.col("source").asc_nulls_last())
    turn = F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(order) - 1) % len(weights))
    return sizes.select("source").distinct().select("source", F.lit(0.0).alias("start"), turn.alias("weight"))


def tempered_schedule(sizes: DataFrame, exponent: float = 0.8) -> tuple[DataFrame, float]:
    """A curriculum that gives small sources more room in its second half, and the share at which no source loses words.

    Sources are drawn in proportion to their size up to the middle of the
    training, and to their size to the power of ``exponent`` from there on.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").cast("double").alias("size"))
    powers = F.pow("size", F.lit(exponent))
    everything = Window.partitionBy()
    tempered = sources.withColumn("later", F.coalesce(
        F.try_divide(powers * F.sum("size").over(everything), F.sum(powers).over(everything)), F.lit(0.0)))
    share = tempered.agg(F.max(F.try_divide("size", (F.col("size") + F.col("later")) / 2))).first()[0] or 1.0
    phases = F.array(F.struct(F.lit(0.0).alias("start"), F.col("size").alias("weight")),
                     F.struct(F.lit(0.5).alias("start"), F.col("later").alias("weight")))
    return tempered.select("source", F.inline(phases)), share

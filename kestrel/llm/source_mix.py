"""Mixing sources to target weights by pivotal dependent rounding.

All steps are DataFrame functions.  Every document of a source is wanted the
same number of times, usually not a whole one.  Its whole part is granted; the
fractions of the source's documents, largest document first, meet in pairs.  A pair
exchanges words at random, without changing their sum or anyone's expectation, until
one of the two is taken or left out as a whole, and the other goes on.  Blocks of
documents reduce to one open fraction each, blocks of blocks likewise, down to one
per source.  So a source misses its target by part of one document: a small one, unless
the source has few documents or one that holds a large share of its words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.host_quality import text_words
from kestrel.llm.repeated_rows import other_columns
from kestrel.llm.scratch import Scratch
from kestrel.operators.common import dense_index

MOST_COPIES = 3
WEIGHTS = (1, 2, 3)
STEPS = 1 << 40
BLOCK = 256


def source_targets(sources: DataFrame, scratch: Scratch) -> DataFrame:
    """Target words per source, from ``source`` and ``source_size``.

    Sources in code point order, null last, weigh 1, 2, 3 in turn and share the
    sum of all sizes.  A target stops at ``MOST_COPIES`` times its source; what
    is over goes to the others by weight until none is above.
    """
    ranked = dense_index(sources, [F.col("source").asc_nulls_last()], "rank")
    weighted = scratch.save(ranked.withColumn("weight", F.element_at(
        F.array(*map(F.lit, WEIGHTS)), (F.col("rank") % len(WEIGHTS) + 1).cast("int"))).drop("rank"))
    limit, share, full = F.col("source_size") * MOST_COPIES, 0.0, -1
    while True:
        over = limit <= F.col("weight") * share
        now = weighted.agg(F.count(F.when(over, 1)).alias("full"), F.sum("source_size").alias("all"),
                           F.sum(F.when(over, limit).otherwise(0)).alias("fixed"),
                           F.sum(F.when(~over, F.col("weight"))).alias("weight")).first()
        if now["full"] == full or not now["weight"]:
            return weighted.withColumn("target", F.least(limit.cast("double"), F.col("weight") * share))
        full, share = now["full"], (now["all"] - now["fixed"]) / now["weight"]


def _reduce(units: Column, level: int, seed: int) -> Column:
    """Let the units of a block meet one after the other: the open one, and the settled ones with their copies."""
    settled = lambda unit, extra: F.struct(unit["row"].alias("row"), F.lit(extra).cast("int").alias("extra"))
    carry = lambda unit, share: F.struct(unit["at"].alias("at"), F.greatest(F.lit(0.0), F.least(F.lit(1.0), share)).alias("share"), unit["row"].alias("row"))
    end = lambda open_unit, done: F.struct(open_unit.alias("open"), done.alias("settled"))

    def meet(done: Column, b: Column) -> Column:
        a = done["open"]
        luck = F.pmod(F.xxhash64(F.lit(seed), F.lit(level), a["at"], b["at"]), F.lit(STEPS)) / STEPS
        s, t = a["row"]["size"], b["row"]["size"]
        # Words that can go from b to a, and from a to b, before one of them is whole.
        gain, loss = F.least((1 - a["share"]) * s, b["share"] * t), F.least(a["share"] * s, (1 - b["share"]) * t)
        pair = (F.when(t == 0, end(a, settled(b, (luck < b["share"]))))
                .when(luck * (gain + loss) < loss, F.when(gain == (1 - a["share"]) * s, end(carry(b, b["share"] - gain / t), settled(a, 1)))
                      .otherwise(end(carry(a, a["share"] + gain / s), settled(b, 0))))
                .when(loss == a["share"] * s, end(carry(b, b["share"] + loss / t), settled(a, F.round(a["share"] - loss / s))))
                .otherwise(end(carry(a, a["share"] - loss / s), settled(b, 1))))
        # Named once, so that the pair is worked out once.
        return F.transform(F.array(pair), lambda x: F.struct(x["open"].alias("open"), F.concat(done["settled"], F.array(x["settled"])).alias("settled")))[0]

    first = F.get(units, 0)
    none = F.filter(F.array(settled(first, 0)), lambda x: F.lit(False))
    return F.aggregate(F.slice(units, 2, BLOCK), end(carry(first, first["share"]), none), meet)


def draw_copies(docs: DataFrame, seed: int = 0) -> DataFrame:
    """How often the mix takes each document: a row per input row.

    Takes ``doc_id``, ``text`` and ``source``; returns ``doc_id``, ``size``
    (words; 0 for null), ``source``, ``source_size``, ``target``, ``copies`` (0
    to 3) and ``text_key`` (a hash of the text).  Documents without a source
    form one source.  The same rows and seed give the same copies.
    """
    scratch = Scratch(docs.sparkSession, "source-mix")
    sizes = scratch.save(docs.select("doc_id", "source", F.size(text_words("text")).cast("long").alias("size"),
                                     F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key")))
    targets = scratch.save(source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), scratch))
    named = targets.select(F.col("source").alias("name"), "source_size", "target")
    wanted = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    whole = F.floor(wanted + 1e-12)
    rows = (sizes.join(named, F.col("source").eqNullSafe(F.col("name"))).drop("name")
            .withColumn("whole", whole.cast("int")).withColumn("share", F.greatest(wanted - whole, F.lit(0.0))))
    ranked = dense_index(rows, ["source", F.col("size").desc(), "doc_id", "text_key"], "at")
    level, settled = 0, []
    units = ranked.select("source", "at", "share", F.struct(
        "doc_id", "size", "source_size", "target", "whole", "text_key").alias("row"))
    while True:
        blocks = (units.groupBy("source", F.floor(F.col("at") / BLOCK).alias("block"))
                  .agg(F.sort_array(F.collect_list(F.struct("at", "share", "row"))).alias("units")))
        reduced = scratch.save(blocks.select("source", "block", _reduce(F.col("units"), level, seed).alias("done")))
        settled.append(reduced.select("source", F.explode("done.settled").alias("x")).select("source", "x.row.*", "x.extra"))
        units = reduced.select("source", F.col("block").alias("at"), "done.open.share", "done.open.row")
        if not units.groupBy("source").count().where("count > 1").limit(1).count():
            break
        level += 1
    last = F.pmod(F.xxhash64(F.lit(seed), "source", "row.doc_id"), F.lit(STEPS)) / STEPS < F.col("share")
    decided = units.select("source", "row.*", last.cast("int").alias("extra"))
    for part in settled:
        decided = decided.union(part)
    return decided.select("doc_id", "size", "source", "source_size", "target", (F.col("whole") + F.col("extra")).alias("copies"), "text_key")


def mix_sources(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The documents of the mix, unchanged, each as often as it is taken."""
    names, numbered = docs.columns, docs.toDF(*[f"c{i}" for i in range(len(docs.columns))])
    column = lambda name: F.col(f"c{names.index(name)}")
    drawn = draw_copies(docs, seed).groupBy(F.col("doc_id").alias("id"), F.col("source").alias("from"), F.col("text_key").alias("key")).agg(
        F.sum("copies").alias("copies"), F.count("*").alias("rows")).where("copies > 0")
    same = (column("doc_id").eqNullSafe(F.col("id")) & column("source").eqNullSafe(F.col("from"))
            & (F.xxhash64(F.coalesce(column("text"), F.lit(""))) == F.col("key")))
    # Rows that repeat id, source and text share their copies evenly.
    place = F.row_number().over(Window.partitionBy("id", "from", "key").orderBy(other_columns(numbered, names)))
    times = F.floor((F.col("copies") + F.col("rows") - place) / F.col("rows")).cast("int")
    taken = numbered.join(drawn, same).withColumn("times", times)
    return taken.withColumn("time", F.explode(F.array_repeat(F.lit(1), F.col("times")))).select(numbered.columns).toDF(*names)

"""Mixing sources to target weights by capped water-filling, with DataFrame functions only.

Every source may be repeated up to a maximum number of epochs.  The budget is
shared by weight; sources whose share exceeds what their epochs can give are
held at that maximum, and the excess is shared again among the others, until no
source is above its maximum.  A target of 2.4 epochs then takes every document
twice, and a seeded draw of documents worth 0.4 epochs a third time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldsales.llm.columns import free_name
from fieldsales.session import materialize

# Documents of one source that the draw sorts in one task, on average.
_ROWS_PER_BUCKET = 5000


def count_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def water_fill(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to (source, size, weight) rows, so that targets sum to the budget as far as epochs allow.

    Only two sums a round reach the driver.  Sources without weight or size get 0.
    """
    weight, most = F.coalesce(F.greatest("weight", F.lit(0.0)), F.lit(0.0)), F.col("size") * float(max_epochs)
    level, held = 0.0, -1
    while True:
        full = most <= weight * level
        row = sources.agg(F.sum(F.when(full, most)), F.sum(F.when(~full, weight)), F.sum(full.cast("int"))).first()
        if not row[1] or row[2] == held:
            break
        held, level = row[2], max(level, (budget - (row[0] or 0.0)) / row[1])
    return sources.withColumn("target", F.least(most, weight * level))


def mix_sources(docs: DataFrame, weights: DataFrame, doc_id: str = "doc_id", text: str = "text",
                source: str = "source", into: str = "mix", max_epochs: int = 3, share: float = 1.0,
                seed: int = 17) -> DataFrame:
    """Add a struct column ``into``: size, source_size, target and epochs, the times the mix takes the document.

    ``weights`` has a row (source, weight) for each source; a source it lacks is
    not taken.  The budget is ``share`` of all words.  What is taken of a source
    misses its target by at most about one document.  The draw depends on the
    seed, id and text alone, so reruns agree; equal rows are taken together.
    Null is a source like any other.  Documents without words take no room and
    follow the draw of their source.  An existing column ``into`` is replaced.
    """
    key = F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text))
    sizes = materialize(docs.select(F.col(source).alias("source"), key.alias("key"),
                                    count_words(F.col(text)).alias("size")), "mix-sizes")
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n_docs"))
    wanted = weights.select(F.col("source").alias("for_source"), F.col("weight").cast("double").alias("weight"))
    per_source = materialize(per_source.join(wanted, F.col("source").eqNullSafe(F.col("for_source")), "left")
                             .drop("for_source"), "mix-sources")
    total = per_source.agg(F.sum("size"), F.sum("n_docs")).first()
    targets = water_fill(per_source, share * (total[0] or 0), max_epochs)

    whole = F.when(F.col("size") > 0, F.floor(F.col("target") / F.col("size"))).otherwise(0).cast("int")
    targets = (targets.withColumn("whole", whole)
               .withColumn("room", F.col("target") - F.col("whole") * F.col("size")))
    shift = 64 - max(1, ((total[1] or 0) // _ROWS_PER_BUCKET).bit_length())
    plan = materialize(_draw(sizes, targets, shift), "mix-plan")

    mine, drawn = free_name("mix_source", docs), free_name("mix_plan", docs)
    rule = plan.select(F.col("source").alias(mine), F.struct("size", "target", "whole", "cut_bucket", "cut_key").alias(drawn))
    p, bucket = F.col(drawn), F.shiftright(key, shift)
    extra = (bucket < p["cut_bucket"]) | ((bucket == p["cut_bucket"]) & (key <= p["cut_key"]))
    return (docs.join(rule, F.col(source).eqNullSafe(F.col(mine)), "left")
            .withColumn(into, F.struct(count_words(F.col(text)).alias("size"), p["size"].alias("source_size"),
                                       p["target"].alias("target"),
                                       (p["whole"] + F.coalesce(extra, F.lit(False)).cast("int")).alias("epochs")))
            .drop(mine, drawn))


def _draw(sizes: DataFrame, targets: DataFrame, shift: int) -> DataFrame:
    """Find for each source the key up to which documents, in key order, fill its room.

    Bucket totals (few rows) tell in which range of keys the room ends; only
    that range's documents are sorted.
    """
    keyed = sizes.withColumn("bucket", F.shiftright("key", shift))
    up_to = Window.partitionBy("source").orderBy("bucket")
    totals = (keyed.groupBy("source", "bucket").agg(F.sum("size").alias("in_bucket"))
              .withColumn("after", F.sum("in_bucket").over(up_to)))
    same = lambda a, b: F.col(f"{a}.source").eqNullSafe(F.col(f"{b}.source"))
    ends = (totals.alias("b").join(targets.alias("t"), same("b", "t"))
            .where((F.col("after") - F.col("in_bucket") < F.col("room")) & (F.col("after") >= F.col("room")))
            .select("b.source", F.col("b.bucket").alias("cut_bucket"),
                    (F.col("room") - F.col("after") + F.col("in_bucket")).alias("left")))
    by_key = Window.partitionBy("k.source").orderBy("key")
    cuts = (keyed.alias("k").join(ends.alias("e"), same("k", "e") & (F.col("bucket") == F.col("cut_bucket")))
            .select("k.source", "cut_bucket", "key", "left", "size", F.sum("size").over(by_key).alias("filled"))
            .groupBy("source").agg(
                F.first("cut_bucket").alias("cut_bucket"),
                F.max(F.when(F.col("filled") - F.col("size") / 2 <= F.col("left"), F.col("key"))).alias("cut_key")))
    return (targets.alias("t").join(cuts.alias("c"), same("t", "c"), "left")
            .select("t.*", "cut_bucket", "cut_key"))


def repeat_documents(mixed: DataFrame, into: str = "mix") -> DataFrame:
    """The mixed corpus itself: each row as often as the mix takes it, without the ``into`` column."""
    turn = free_name("turn", mixed)
    times = F.coalesce(F.col(into)["epochs"], F.lit(0))
    return (mixed.where(times > 0)
            .withColumn(turn, F.explode(F.array_repeat(F.lit(0), times))).drop(turn, into))

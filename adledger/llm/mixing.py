"""Mix sources to target weights by Pareto order sampling, with DataFrame functions only.

Each source has a target number of words. Longer documents are wanted more often, by
a weight that grows with the logarithm of their size, so each document has its own
expected number of copies. The whole part of it is certain. For the rest, documents
are ranked by random odds over inclusion odds, and the first ones whose words fill
the remaining target get one more copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adledger.llm.storage import stored, table

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
SEED = 17
#: Ranks are summed in this many steps per source, and the step that fills the target again in as many.
STEPS = 1 << 8
RANK_STEPS = STEPS * STEPS


def word_count(text: Column) -> Column:
    """Number of runs of characters other than space, tab, line feed, vertical tab, form feed, return."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """``(source, source_size, target)`` from ``sizes(source, source_size)``, one row per source.

    Sources in code point order, null last, take the weights in turn. The targets
    share the sum of all sizes; where one would exceed ``most_copies`` times its
    source, the excess goes to the others by weight. All targets are thus
    min(most_copies * size, weight * level) with one level for all sources, found
    by running sums over the sources ordered by the level at which each is full.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (turn % len(weights) + 1).cast("int"))
    cap = F.col("source_size") * F.lit(float(most_copies))
    each = sizes.withColumn("weight", weight).withColumn("cap", cap).withColumn("full_at", F.col("cap") / F.col("weight"))
    order = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    # The running level rises while it fills sources and falls after, so its maximum is the common one.
    levels = each.withColumn("level", level)
    common = F.max("level").over(everything)
    return levels.withColumn("common", common).select(
        "source", "source_size", F.least("cap", F.col("weight") * F.coalesce("common", F.lit(0.0))).alias("target")
    )


def length_class(size: Column) -> Column:
    """Number of binary digits of a document's size, the weight by which it is wanted."""
    return F.length(F.bin(F.greatest(size, F.lit(1)))).cast("int")


def expected_copies(classes: DataFrame, most_copies: int = MOST_COPIES) -> DataFrame:
    """``classes(source, class, words, target)`` with ``expected``, the copies of a document of the class.

    A document of a class is expected min(most_copies, class * level) times, with one
    level per source, at which the expected words are the source's target. A source
    has at most 64 classes.
    """
    most = float(most_copies)
    # Long documents reach the most copies first.
    order = Window.partitionBy("source").orderBy(F.col("class").desc())
    full = F.coalesce(F.sum("words").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) * most
    rest = F.sum(F.col("words") * F.col("class")).over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = classes.withColumn("level", F.when(rest > 0, (F.col("target") - full) / rest))
    # As for sources, the running level is highest where it is the common one.
    level = F.coalesce(F.max("level").over(Window.partitionBy("source")), F.lit(0.0))
    return levels.withColumn("expected", F.least(F.lit(most), F.col("class") * level)).drop("level")


def filling_step(steps: DataFrame) -> DataFrame:
    """``(source, edge, before)``: the step in which each source's words pass the wanted number, and the words before it.

    ``steps(source, step, words, wanted, start)`` has at most STEPS rows per source.
    """
    upto = F.col("start") + F.sum("words").over(Window.partitionBy("source").orderBy("step"))
    passed = steps.withColumn("upto", upto).where("upto > wanted")
    first = passed.groupBy("source").agg(F.min(F.struct("step", (F.col("upto") - F.col("words")).alias("before"))).alias("first"))
    return first.select(F.col("source").alias("of_source"), F.col("first.step").alias("edge"), F.col("first.before").alias("before"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_copies: int = MOST_COPIES, seed: int = SEED) -> DataFrame:
    """``(doc_id, source, text_hash, size, source_size, target, copies, taken)`` per row of ``docs(doc_id, text, source)``.

    Null texts have size 0 and, like wordless texts, take nothing. Repeated rows
    are sampled each for itself; rows equal in id and text are interchangeable.
    A null source is a source of its own. Reruns agree, as the random numbers are
    hashes of the rows. Other columns are ignored.
    """
    rows = stored(docs.select("doc_id", "source", F.xxhash64("text").alias("text_hash"), word_count(F.col("text")).alias("size")))
    classes = stored(rows.groupBy("source", length_class(F.col("size")).alias("class")).agg(F.sum("size").alias("words")))
    targets = stored(source_targets(classes.groupBy("source").agg(F.sum("words").alias("source_size")), weights, most_copies))
    same_source = F.col("source").eqNullSafe(F.col("of_source"))
    aims = classes.join(targets.withColumnRenamed("source", "of_source"), same_source).drop("of_source")
    planned = expected_copies(aims, most_copies).withColumn("whole", F.floor(F.col("expected") + 1e-12))
    certain = F.sum(F.col("whole") * F.col("words")).over(Window.partitionBy("source"))
    planned = stored(planned.withColumn("wanted", F.col("target") - certain).drop("words"))
    # At most 64 classes for each source.
    sized = rows.join(planned.withColumnsRenamed({"source": "of_source", "class": "of_class"}),
                      same_source & (length_class(F.col("size")) == F.col("of_class"))).drop("of_source", "of_class")
    chance = F.greatest(F.col("expected") - F.col("whole"), F.lit(0.0))
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", "text_hash", F.lit(seed)), 11) + 0.5) / float(1 << 53)
    odds = chance / (1 - chance)
    pareto = (F.col("uniform") / (1 - F.col("uniform"))) / F.col("odds")
    # Ranks lie between 0 and infinity; r / (1 + r) spreads them over (0, 1) in the same order.
    ranked = (
        sized.withColumn("odds", odds).withColumn("uniform", uniform)
        .withColumn("rank", F.when(F.col("odds") > 0, pareto / (1 + pareto)).otherwise(1.0))
        .withColumn("step", F.least(F.floor(F.col("rank") * RANK_STEPS), F.lit(RANK_STEPS - 1)))
    )
    # In each source, one step holds the row at which the remaining target is full.
    fine = stored(ranked.groupBy("source", "step").agg(F.sum("size").alias("words"), F.first("wanted").alias("wanted")))
    coarse = fine.groupBy("source", F.floor(F.col("step") / STEPS).alias("step")).agg(F.sum("words").alias("words"), F.first("wanted").alias("wanted"))
    wide = stored(filling_step(coarse.withColumn("start", F.lit(0))))
    inside = F.col("source").eqNullSafe(F.col("of_source")) & (F.floor(F.col("step") / STEPS) == F.col("edge"))
    edges = stored(filling_step(fine.join(wide, inside).select("source", "step", "words", "wanted", F.col("before").alias("start"))))
    placed = ranked.join(edges, F.col("source").eqNullSafe(F.col("of_source")), "left")
    at_edge = F.col("step") == F.col("edge")
    clear = placed.where(F.col("edge").isNull() | ~at_edge).withColumn("extra", (F.col("edge").isNull() | (F.col("step") < F.col("edge"))).cast("long"))
    in_order = Window.partitionBy("source").orderBy("rank", "doc_id", "text_hash").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # The row that crosses the target is taken if that ends nearer to it.
    middle = F.col("before") + F.sum("size").over(in_order) - F.col("size") / 2
    close = placed.where(at_edge).withColumn("extra", (middle <= F.col("wanted")).cast("long"))
    copies = F.when(F.col("size") > 0, F.col("whole") + F.when(F.col("odds") > 0, F.col("extra")).otherwise(0)).otherwise(0)
    return (
        clear.unionByName(close).withColumn("copies", copies.cast("long"))
        .select("doc_id", "source", "text_hash", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes from every document."""
    return mix_sources(table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def apply_mix(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix, each repeated as often as the mix takes it."""
    mix = mix_sources(docs, **options).where("copies > 0")
    # Rows equal in id, source and text share their copies, so that each row is met once.
    key = ["mix_id", "mix_source", "mix_text"]
    counts = stored(mix.groupBy(F.col("doc_id").alias(key[0]), F.col("source").alias(key[1]), F.col("text_hash").alias(key[2]))
                    .agg(F.sum("copies").alias("mix_copies"), F.count("*").alias("mix_rows")))
    same = (
        F.col("doc_id").eqNullSafe(F.col(key[0])) & F.col("source").eqNullSafe(F.col(key[1])) & (F.xxhash64("text") == F.col(key[2]))
    )
    # Copies of a group are dealt evenly; a remainder goes to rows by a hash-free rounding up of the share.
    times = F.ceil(F.col("mix_copies") / F.col("mix_rows")).cast("int")
    return docs.join(counts, same).withColumn("mix_copy", F.explode(F.sequence(F.lit(1), times))).select(docs.columns)

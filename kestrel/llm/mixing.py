"""Mixing sources to target weights.

Every source gets a budget of words.  Its documents are put in the order of a
hash of their id, prefix sums of their sizes are computed in parallel, and the
order is cut where the budget ends.  A budget above the source's own size takes
whole further epochs first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.common import documents, stored, with_total_before, word_count

SEED = 20_240_601
WEIGHTS = (5.0, 2.0, 1.0)


def source_targets(sizes: DataFrame, weights=WEIGHTS, most_epochs: int = 3) -> DataFrame:
    """Add ``target``, the words each source contributes, to one row per source.

    ``sizes`` has ``source`` and ``source_size``.  Sources in code-point order,
    NULL last, weigh ``weights`` in turn and share the total size.  No target
    exceeds ``most_epochs`` times its source's size; what is cut off goes to
    the others by weight.  With sources ordered by size per weight, those up to
    some place are full and the rest share one level, which prefix sums find.
    """
    position = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    by_fill = Window.orderBy("fill", "position")
    to_here = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    from_here = by_fill.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("position") % len(weights) + 1).cast("int"))
    level = (F.col("total") - F.coalesce(F.sum("room").over(to_here), F.lit(0))) / F.sum("weight").over(from_here)
    return (
        sizes.withColumn("position", position)
        .withColumn("weight", weight)
        .withColumn("room", F.col("source_size") * most_epochs)
        .withColumn("fill", F.col("room") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(everything))
        .withColumn("level", level)
        # The level of the first source that is not filled up holds for all after it.
        .withColumn("shared", F.min(F.when(F.col("level") <= F.col("fill"), F.struct("fill", "position", "level")))
                    .over(everything)["level"])
        .withColumn("target", F.least(F.col("room").cast("double"), F.col("shared") * F.col("weight")))
        .select("source", "source_size", "target")
    )


def mix_sources(docs: DataFrame, weights=WEIGHTS, most_epochs: int = 3, seed: int = SEED) -> DataFrame:
    """How often the mix takes each document.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``,
    ``target`` (its source's budget), ``copies`` and ``taken`` (``copies``
    times ``size``).  Documents are taken whole: the cut falls at the document
    boundary nearest to the budget, so a source misses it by half a document at
    most.  The order depends on ``doc_id`` and ``seed`` alone, so reruns agree.
    A NULL text has no words; NULL sources form one source of their own;
    documents without words are taken when the cut lies behind them; repeated
    rows count one by one; an empty table gives an empty result.
    """
    sized = stored(
        docs.select(
            docs["doc_id"], docs["source"], word_count(docs["text"]).alias("size"),
            F.coalesce(F.concat(F.lit("="), docs["source"]), F.lit("")).alias("source_key"),
            F.xxhash64(docs["doc_id"], F.lit(seed)).alias("draw"),
        ),
        "sizes",
    )
    sizes = sized.groupBy("source_key", "source").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(sizes, weights, most_epochs), "targets").select(
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source_key"), "source_size", "target")
    placed = with_total_before(sized, "source_key", "draw", "size", "words_before", ties=("doc_id", "size"))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.col("target") - F.col("epochs") * F.col("source_size")
    return (
        placed.join(targets, "source_key")
        .withColumn("epochs", epochs)
        .withColumn("copies", (F.col("epochs") + (F.col("words_before") + F.col("size") / 2 < rest).cast("int"))
                    .cast("int"))
        .select("doc_id", "source", "size", "source_size", "target", "copies",
                (F.col("copies") * F.col("size")).alias("taken"))
    )


def mixed_documents(docs: DataFrame, weights=WEIGHTS, most_epochs: int = 3, seed: int = SEED) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it, columns unchanged.

    Rows that repeat both ``doc_id`` and size are counted together and get the
    same number of copies.
    """
    plan = stored(
        mix_sources(docs, weights, most_epochs, seed)
        .groupBy("doc_id", "source", "size").agg(F.max("copies").alias("copies")).where("copies > 0"), "mix")
    row = F.struct(*[docs[c] for c in docs.columns]).alias("document")
    rows = docs.select(row, word_count(docs["text"]).alias("words"))
    same = (F.col("document.doc_id").eqNullSafe(F.col("doc_id")) & F.col("document.source").eqNullSafe(F.col("source"))
            & (F.col("words") == F.col("size")))
    return (
        rows.join(plan.hint("merge"), same)  # one row per document: too many to broadcast
        .select("document", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*")
    )


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """All documents mixed so that their sources weigh 5, 2, 1, 5, 2, 1, ..."""
    return mix_sources(documents(spark, folder))

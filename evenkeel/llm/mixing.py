"""Mix sources to target weights by whole documents, without sorting any.

Every source gets a share of the total size by its weight, up to a number of repeats of its own
size. All its documents are repeated alike, as near to the target as that comes; the difference is
taken or left out by a threshold on a hash of the document id. The threshold comes from a histogram of sizes by source and hash bucket:
the bucket in which the budget ends is found from running sums and refined once, so the documents
themselves are only aggregated and filtered. Where one long document at the threshold would miss the
budget by much, it is passed over, and what is missing comes from shorter documents behind it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evenkeel.operators.joins import materialize

#: Hash bits of a histogram level. Two levels give 2**24 cells per source.
LEVEL_BITS = 12

#: Part of its target by which a source may miss it before shorter documents make up for that, and
#: how often thresholds are looked for, the first one included. Each one about halves the miss.
TOLERANCE = 0.01
THRESHOLDS = 6

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words of ``text``; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def _source_key(source: Column) -> Column:
    """A key without NULLs, so that documents without a source are a source of their own."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def _cell(doc_id: Column) -> Column:
    """The document's cell among 2**24, from a hash of its id."""
    return F.shiftrightunsigned(F.xxhash64(doc_id), 64 - 2 * LEVEL_BITS)


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: float = 3.0
) -> DataFrame:
    """Target size per source from ``sizes`` (``key``, ``source``, ``source_size``).

    Sources in code point order (NULL last) take the weights in turn, repeating. All targets
    together equal all sizes; a target stops at ``max_repeats`` times its source's size, and what
    is over is shared again by weight among the rest. Filling sources in the order in which they
    reach their limit gives that fixed point directly: the common rate is the one at which the
    next source stays below its limit.
    """
    ordered = Window.orderBy(F.col("source").isNull(), "source")
    turn = (F.row_number().over(ordered) - 1) % len(weights)
    weighted = sizes.withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1)
    ).withColumn("limit", F.col("source_size") * F.lit(float(max_repeats)))
    filling = Window.orderBy(F.col("limit") / F.col("weight"), "key")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    rates = weighted.withColumns({
        "left": F.sum("source_size").over(everything)
        - F.coalesce(F.sum("limit").over(before), F.lit(0.0)),
        "weights_left": F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing)),
    }).withColumn("rate", F.col("left") / F.col("weights_left"))
    # The first source that the rate does not fill to its limit sets the rate of all after it.
    stays = F.col("rate") * F.col("weight") <= F.col("limit")
    common = F.min(F.when(stays, F.struct(F.col("limit") / F.col("weight"), "key", "rate"))).over(
        everything
    )["rate"]
    return rates.withColumn(
        "target", F.least("limit", F.coalesce(common * F.col("weight"), F.col("limit")))
    ).select("key", "source", "source_size", "target")


def _cuts(histogram: DataFrame, by: str, budget: DataFrame) -> DataFrame:
    """Per source, the first value of ``by`` with which the running size passes ``rest``, its
    ``size``, and what is ``left`` of ``rest`` before it. ``by`` is NULL for a source whose whole
    size is within its budget."""
    running = Window.partitionBy("key").orderBy(by)
    sums = histogram.withColumn("up_to", F.sum("size").over(running)).join(budget, "key")
    passing = F.when(F.col("up_to") > F.col("rest"), F.struct(by, "up_to", "size"))
    found = sums.groupBy("key").agg(
        F.min(passing).alias("at"), F.first("rest").alias("rest"), F.max("up_to").alias("all")
    )
    before = F.coalesce(F.col("at.up_to") - F.col("at.size"), F.col("all"))
    return found.select("key", f"at.{by}", "at.size", (F.col("rest") - before).alias("left"))


def _threshold(sizes: DataFrame, coarse: DataFrame, budget: DataFrame) -> DataFrame:
    """Per source, the ``cell`` in which its budget ends, as in :func:`_cuts`, from a histogram by
    bucket and one of the cells in the last bucket."""
    edge = materialize(_cuts(coarse, "bucket", budget).drop("size").coalesce(1))
    fine = (
        sizes.join(edge.select("key", "bucket"), "key")
        .where(F.shiftright("cell", LEVEL_BITS) == F.col("bucket"))
        .groupBy("key", "cell")
        .agg(F.sum("size").alias("size"))
    )
    cells = _cuts(fine, "cell", edge.select("key", F.col("left").alias("rest")))
    end = F.shiftleft(F.coalesce("bucket", F.lit((1 << LEVEL_BITS) - 1)) + 1, LEVEL_BITS)
    return edge.select("key", end.alias("end"), F.col("left").alias("whole")).join(
        cells, "key", "left"
    ).select(
        "key", F.coalesce("cell", "end").cast("bigint").alias("cell"),
        F.coalesce("size", F.lit(0)).alias("size"), F.coalesce("left", "whole").alias("left"),
    )


def _by_bucket(sizes: DataFrame, *more: str) -> DataFrame:
    return sizes.groupBy("key", *more, F.shiftright("cell", LEVEL_BITS).alias("bucket")).agg(
        F.sum("size").alias("size")
    )


def _takes(sizes: DataFrame, coarse: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source, the ranges of cells whose documents together have the size ``rest``:
    ``begin``, ``end`` and ``longest``, the size up to which documents of the range count."""
    budget = targets.where("rest > 0").select(
        "key", "rest", (F.col("target") * TOLERANCE).alias("near"),
        F.lit(0).cast("bigint").alias("begin"), F.lit((1 << 63) - 1).alias("longest"),
    )
    takes = None
    for last in [False] * (THRESHOLDS - 1) + [True]:
        over = F.col("size") - F.col("left")
        miss = F.least("left", F.when(F.col("size") > 0, over))
        # Without a size at the threshold, no document is left that could still be taken.
        done = F.lit(last) | (miss <= F.col("near")) | (F.col("size") == 0)
        found = materialize(
            _threshold(sizes, coarse, budget.select("key", "rest")).join(budget.drop("rest"), "key")
            .withColumn("done", done)
            .withColumn("end", F.col("cell") + F.when(done & (over > 0) & (over < F.col("left")), 1).otherwise(0))
            .coalesce(1)
        )
        ranges = found.select("key", F.struct("begin", "end", "longest").alias("take"))
        takes = ranges if takes is None else takes.union(ranges)
        budget = found.where("not done").select(
            "key", F.col("left").alias("rest"), "near", (F.col("cell") + 1).alias("begin"),
            F.floor("left").alias("longest"),
        )
        if last or budget.isEmpty():
            break
        shorter = sizes.join(budget.select("key", "begin", "longest"), "key").where(
            "cell >= begin and size <= longest"
        )
        sizes = shorter.select("key", "cell", "size")
        coarse = _by_bucket(sizes)
    return takes.groupBy("key").agg(F.collect_list("take").alias("takes"))


def mixing_plan(
    documents: DataFrame,
    weights: Sequence[float] = (1, 2, 3),
    max_repeats: float = 3.0,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> tuple[DataFrame, DataFrame]:
    """``(sizes, plan)``: per document its id, source key, cell and size; per source its size,
    target, the ``repeats`` of every document nearest to it, and ``takes``, the ranges of cells
    in which a document is taken once more (``step`` 1) or once less (-1) to reach it.

    The outcome depends only on ids, texts and sources, so reruns agree. Rows with equal ids
    share their fate. A NULL text has size 0, a NULL source is a source. The plan has one row per
    source; both are written tables.
    """
    sizes = materialize(
        documents.select(
            F.col(id_col).alias("doc_id"),
            F.col(source_col).alias("source"),
            _source_key(F.col(source_col)).alias("key"),
            _cell(F.col(id_col)).alias("cell"),
            word_count(F.col(text_col)).alias("size"),
        )
    )
    coarse = materialize(_by_bucket(sizes, "source"))
    totals = coarse.groupBy("key", "source").agg(F.sum("size").alias("source_size"))
    repeats = F.coalesce(F.round(F.try_divide("target", "source_size")), F.lit(0)).cast("int")
    missing = F.col("target") - F.col("repeats") * F.col("source_size")
    targets = (
        source_targets(totals, weights, max_repeats)
        .withColumn("repeats", repeats)
        .withColumns({"rest": F.abs(missing), "step": F.signum(missing).cast("int")})
    )
    targets = materialize(targets.coalesce(1))
    takes = _takes(sizes.select("key", "cell", "size"), coarse.drop("source"), targets)
    plan = targets.join(takes, "key", "left").select(
        "key", "source_size", "target", "repeats", "step", "takes"
    )
    return sizes, materialize(plan.coalesce(1))


def _copies(plan: Callable[[str], Column], cell: Column, size: Column) -> Column:
    """How often a document is taken. Its size only matters in ranges for shorter documents."""
    chosen = F.exists(plan("takes"), lambda t: (cell >= t["begin"]) & (cell < t["end"]) & (
        (t["longest"] == (1 << 63) - 1) | (size <= t["longest"])
    ))
    return plan("repeats") + F.when(chosen, plan("step")).otherwise(0)


def mixed_sizes(documents: DataFrame, **options) -> DataFrame:
    """Per document: ``doc_id``, ``size``, its source's ``source_size`` and ``target``, and
    ``taken``, the words that the mix takes from it with repeats counted. Options as in
    :func:`mixing_plan`. An empty table gives no rows; other columns are ignored."""
    sizes, plan = mixing_plan(documents, **options)
    copies = _copies(F.col, F.col("cell"), F.col("size"))
    return sizes.join(plan, "key", "left").select(
        "doc_id", "size", "source_size", "target",
        (F.col("size") * copies).alias("taken"),
    )


def mixed_documents(
    documents: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
    source_col: str = "source", **options
) -> DataFrame:
    """The mix itself: every document as many times as it is taken, with its own columns.

    A document without words adds nothing to any size and is kept as often as its cell says."""
    _, plan = mixing_plan(
        documents, id_col=id_col, text_col=text_col, source_col=source_col, **options
    )
    plan = plan.select(F.struct("repeats", "step", "takes").alias("_mix"), F.col("key").alias("_mix_key"))
    copies = _copies(
        F.col("_mix").getField, _cell(F.col(id_col)), word_count(F.col(text_col))
    )
    return (
        documents.join(plan, _source_key(F.col(source_col)) == F.col("_mix_key"))
        .withColumn("_mix_copy", F.explode(F.array_repeat(F.lit(True), copies)))
        .select(*[documents[c] for c in documents.columns])
    )

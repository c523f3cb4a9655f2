"""Mix text sources to target weights by Sainte-Lague apportionment.

Words are allocated in equal blocks.  Each source first gets a target: its share
by weight of the words to take, never above ``max_repeats`` times its own size;
what a full source cannot take goes to the others by weight.  The blocks of the
whole mix then go to the sources with the highest quotients
``target / (2 * blocks so far + 1)``, and each source's blocks go in the same way
to its shards.  Inside a shard the documents are put in a seeded order, and the
shard's blocks are taken from the front of that order, starting over when the
shard has been taken whole.

All steps are DataFrame operations.  Only (document, size) rows are ordered, in
shards of bounded size, so a source holding a third of all rows is spread over
many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.tables import read, saved

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: list[float], share: float, max_repeats: int) -> DataFrame:
    """Words to take from each source.

    ``sources`` has ``source`` (one row each, null allowed) and ``source_size``.
    Weights repeat over the sources in code-point order, null last.  A source is
    full when the water level ``level * weight`` exceeds its limit; sources are
    visited by limit over weight, so the level is found in one pass.
    """
    # One row per source name: small next to the documents, so one ordering task serves.
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy(F.col("fills_at"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(1))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("at") % len(weights) + 1).cast("int"))
    ranked = (
        sources.withColumn("at", F.row_number().over(by_name) - 1)
        .withColumn("weight", weight)
        .withColumn("limit", F.col("source_size") * float(max_repeats))
        .withColumn("fills_at", F.col("limit") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(everything) * float(share))
        .withColumn("left", F.col("total") - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
        .withColumn("open_weight", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        .withColumn("level_here", F.col("left") / F.col("open_weight"))
        .withColumn("level", F.max(F.when(F.col("fills_at") >= F.col("level_here"), F.col("level_here"))).over(everything))
    )
    target = F.when(F.col("level").isNull(), F.col("limit")).otherwise(F.least("limit", F.col("level") * F.col("weight")))
    return ranked.select("source", "source_size", target.alias("target"))


def apportion(parties: DataFrame, group: list[str], claim: str, seats: Column, order: list[Column]) -> DataFrame:
    """Sainte-Lague: add ``blocks``, the seats each party wins within its group.

    The highest quotients win.  With m parties and s seats, the winning divisor
    lies within m / (2 s - m) of ``sum / s``, so a party's seats lie that close to
    its exact share (and one more for rounding).  Only quotients in that range
    compete; the seats below it are given outright.
    """
    whole = Window.partitionBy(*[F.col(c) for c in group]) if group else Window.partitionBy(F.lit(1))
    fair = (
        parties.withColumn("seats", seats.cast("long"))
        .withColumn("parties", F.count(F.lit(1)).over(whole))
        .withColumn("claims", F.sum(claim).over(whole))
        .withColumn("fair", F.when(F.col("claims") > 0, F.col(claim) / F.col("claims") * F.col("seats")).otherwise(0.0))
        .withColumn("stray", F.col("fair") * F.col("parties") / F.greatest(F.lit(1), 2 * F.col("seats") - F.col("parties")))
        .withColumn("reach", F.ceil(F.least(F.col("stray"), F.col("parties") / 2)) + 1)
        .withColumn("given", F.greatest(F.lit(0), F.floor("fair") - F.col("reach")).cast("long"))
        .withColumn("open_seats", F.col("seats") - F.sum("given").over(whole))
    )
    bids = fair.select(
        "*", F.explode(F.sequence(F.col("given"), F.ceil("fair").cast("long") + F.col("reach").cast("long"))).alias("seat")
    ).withColumn("quotient", F.col(claim) / (2 * F.col("seat") + 1))
    best = (Window.partitionBy(*[F.col(c) for c in group]) if group else Window.partitionBy(F.lit(1))).orderBy(
        F.col("quotient").desc(), *order, F.col("seat")
    )
    won = bids.withColumn("wins", (F.row_number().over(best) <= F.col("open_seats")) & (F.col(claim) > 0))
    return won.groupBy(*parties.columns).agg((F.first("given") + F.sum(F.col("wins").cast("long"))).alias("blocks"))


def mix_documents(
    docs: DataFrame,
    weights: list[float] = (3, 1, 2),
    share: float = 1.5,
    max_repeats: int = 2,
    block_words: int = 64,
    shard_words: int = 1_000_000,
    seed: int = 7,
) -> DataFrame:
    """Decide how many words the mix takes from every document.

    ``docs`` has ``doc_id``, ``source`` and ``text``; other columns are ignored.
    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target``
    (words wanted from the source) and ``taken``: ``size`` for each full pass plus
    the part of a last, broken pass.  ``taken`` never exceeds ``max_repeats *
    size``.  Null and empty texts have size 0 and take 0; null sources form one
    source, ordered last; repeated rows are separate documents; an empty table
    gives an empty result.  The same rows and seed give the same mix.  If ``docs`` has
    ``row_id``, a value of its own for every row, the result has it too.
    """
    keys = [c for c in ("row_id",) if c in docs.columns]
    sized = docs.select("doc_id", *keys, "source", word_count(F.col("text")).alias("size"), F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"))
    sized = saved(sized, "mix-sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(totals, list(weights), share, max_repeats)
    seats = F.round(F.sum("target").over(Window.partitionBy(F.lit(1))) / block_words)
    quotas = apportion(targets, [], "target", seats, [F.col("source").asc_nulls_last()])
    quotas = quotas.withColumnRenamed("blocks", "source_blocks").withColumn("shards", F.ceil(F.col("source_size") / shard_words) + 1)

    # Few rows, one per source: the join is broadcast where their measured size allows.
    placed = sized.join(quotas.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).withColumn(
        "shard", F.pmod(F.xxhash64("draw"), F.col("shards"))
    )
    shards = placed.groupBy("source", "shard", "source_blocks").agg(F.sum("size").alias("shard_size"))
    shards = apportion(shards, ["source"], "shard_size", F.col("source_blocks"), [F.col("shard")])
    shards = shards.select(F.col("source").alias("in_source"), F.col("shard").alias("in_shard"), "shard_size", "blocks")

    seeded = Window.partitionBy("source", "shard").orderBy("draw", F.col("doc_id").asc_nulls_last(), *keys)
    laid = placed.withColumn("end", F.sum("size").over(seeded.rowsBetween(Window.unboundedPreceding, 0)))
    words = F.least(F.col("blocks") * block_words, F.col("shard_size") * max_repeats)
    passes = F.when(F.col("shard_size") > 0, F.floor(words / F.col("shard_size"))).otherwise(0)
    broken = words - passes * F.col("shard_size")
    part = F.greatest(F.lit(0), F.least(F.col("size"), broken - (F.col("end") - F.col("size"))))
    return laid.join(shards, F.col("source").eqNullSafe(F.col("in_source")) & (F.col("shard") == F.col("in_shard"))).select(
        "doc_id", *keys, "source", "size", "source_size", "target", (passes * F.col("size") + part).cast("long").alias("taken")
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table mixed with weights 3, 1, 2 to 150 % of its words."""
    mixed = mix_documents(read(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def take_words(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """The mix as documents: each one repeated for every full pass, then once
    more cut after its last taken word if a pass was broken inside it.

    ``mixed`` is the result of :func:`mix_documents` over ``docs``, which needs
    ``doc_id``, ``text`` and ``n_chars``.  Keeps the columns of ``docs``.  The taken
    words are matched to rows by ``row_id``.  Without it ``doc_id`` must be unique: rows
    that repeat one, or have none, all take the smallest number of words among them.
    """
    key = "row_id" if "row_id" in docs.columns else "doc_id"
    taken = mixed.groupBy(F.col(key).alias("mixed_id")).agg(F.min("taken").alias("_taken"), F.min("size").alias("_size"))
    passes = F.floor(F.col("_taken") / F.col("_size"))
    rest = F.col("_taken") - F.col("_size") * passes
    # Each piece is one word with the space before it, so the pieces join to the text's own start.
    pieces = F.regexp_extract_all("text", F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0))
    head = F.array_join(F.slice(pieces, F.lit(1), rest.cast("int")), "")
    copies = F.concat(F.array_repeat(F.lit(False), passes.cast("int")), F.array_repeat(F.lit(True), F.when(rest > 0, 1).otherwise(0)))
    drawn = (
        docs.join(taken.where("_taken > 0"), F.col(key).eqNullSafe(F.col("mixed_id")))
        .withColumn("_cut", F.explode(copies))
        .withColumn("text", F.when(F.col("_cut"), head).otherwise(F.col("text")))
    )
    return drawn.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)

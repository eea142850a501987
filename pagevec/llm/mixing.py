"""Mixing the sources of a corpus to target weights by repeating documents.

A source's target is its share, by weight, of all words. Its repetition rate
is target / size. Each document is emitted floor(rate) times, plus one more
copy with a probability equal to the fraction, drawn from a hash of its id
and text, so reruns agree. Only one row per source is sorted or broadcast; documents
never move, and a hot source is summed in every task that holds it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pagevec.llm.text import free_name, word_count
from pagevec.operators.common import bounded_broadcast, materialize
from pagevec.sources.tables import read_table

#: Weights dealt to the sources in their order, again and again.
WEIGHTS = (5.0, 2.0, 1.0)
#: No source is repeated more often than this.
MAX_REPEATS = 3.0
#: The first seed of the draws, and how many are tried for each source.
SEED, SEEDS = 17, 24


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """Adds ``weight``: the sources in code point order, null last, get ``weights`` in turn."""
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    return sources.withColumn("weight", F.get(F.array(*map(F.lit, weights)), turn))


def source_targets(sources: DataFrame, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Adds ``target`` to rows of (source, source_size, weight).

    All targets add up to all sizes. A source is full at ``max_repeats`` times
    its size; what it can't take is shared by weight among the others. Sources
    fill in the order of full / weight, so the ones that end up full are found
    from running sums over one row per source.
    """
    full = F.col("source_size") * F.lit(float(max_repeats))
    order = Window.orderBy(full / F.col("weight"), F.col("source").asc_nulls_last())
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    every = Window.partitionBy()
    filled = (F.sum(full).over(so_far)
              + full / F.col("weight") * (F.sum("weight").over(every) - F.sum("weight").over(so_far)))
    marked = sources.withColumn("is_full", filled <= F.sum("source_size").over(every))
    rest = F.sum("source_size").over(every) - F.sum(F.when(F.col("is_full"), full).otherwise(0.0)).over(every)
    open_weight = F.sum(F.when(~F.col("is_full"), F.col("weight")).otherwise(0.0)).over(every)
    return (marked.withColumn("target", F.when(F.col("is_full"), full)
                              .otherwise(F.least(full, rest * F.col("weight") / F.nullif(open_weight, F.lit(0.0)))))
            .drop("is_full"))


def source_rates(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                 max_repeats: float = MAX_REPEATS) -> DataFrame:
    """One row per source of (source, size) rows: ``source_size``, ``target`` and ``rate``."""
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    return (source_targets(cyclic_weights(totals, weights), max_repeats).drop("weight")
            .withColumn("rate", F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0))))


def copies(rate: str, key: str, seed: Column) -> Column:
    """floor(rate), plus 1 with a probability equal to the fraction, by the key's hash."""
    draw = F.pmod(F.xxhash64(key, seed), F.lit(1 << 52)) / F.lit(float(1 << 52))
    whole = F.floor(rate)
    return (whole + F.when(draw < F.col(rate) - whole, 1).otherwise(0)).cast("int")


def draw_key(text: str = "text") -> Column:
    """What a document's draw depends on: its id and its text, so rows without an id are drawn one by one."""
    return F.xxhash64("doc_id", text)


def planned_rates(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: float = MAX_REPEATS,
                  seed: int = SEED) -> DataFrame:
    """``source_rates`` with the ``seed`` of each source, from rows of (key, source, size).

    A source of few or very uneven documents may miss its target by chance. Its
    words are summed for ``SEEDS`` seeds at once, and the nearest to the target is kept.
    """
    rates = materialize(source_rates(sizes, weights, max_repeats).withColumnRenamed("source", "named"))
    tries = [seed + i for i in range(SEEDS)]
    drawn = (sizes.join(bounded_broadcast(rates, cheap=True), sizes["source"].eqNullSafe(F.col("named"))).groupBy("named")
             .agg(F.array(*[F.struct(F.abs(F.sum(F.col("size") * copies("rate", "key", F.lit(s))) - F.first("target")).alias("off"),
                                     F.lit(s).alias("seed")) for s in tries]).alias("tries")))
    best = drawn.select(F.col("named").alias("source"), F.array_min("tries")["seed"].alias("seed"))
    return materialize(best.join(rates, best["source"].eqNullSafe(rates["named"])).drop("source"))


def plan_mix(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
             max_repeats: float = MAX_REPEATS, seed: int = SEED) -> DataFrame:
    """``source_size``, ``target``, ``rate`` and ``copies`` for rows of (key, source, size).

    Rows with one key and source get the same draw. A null source is a
    source of its own. Where all sizes are 0, nothing is taken.
    """
    rates = bounded_broadcast(planned_rates(sizes, weights, max_repeats, seed), cheap=True)
    return (sizes.join(rates, sizes["source"].eqNullSafe(rates["named"])).drop("named")
            .withColumn("copies", copies("rate", "key", F.col("seed"))).drop("seed"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                max_repeats: float = MAX_REPEATS, seed: int = SEED) -> DataFrame:
    """The mixed corpus: each row of ``docs``, with all its columns, as often as its copies say.

    Needs ``doc_id``, ``text`` and ``source``. A document without words is
    repeated at its source's rate like any other. Rows are drawn by doc_id and
    text, so only equal ones share a draw. An empty table gives an empty table.
    """
    sizes = materialize(docs.select(draw_key().alias("key"), "source", word_count("text").alias("size")))
    named, rate, own = (free_name(docs, c) for c in ("mix_source", "mix_rate", "mix_seed"))
    rates = bounded_broadcast(planned_rates(sizes, weights, max_repeats, seed).select(
        F.col("named").alias(named), F.col("rate").alias(rate), F.col("seed").alias(own)), cheap=True)
    key = free_name(docs, "mix_key")
    joined = docs.withColumn(key, draw_key()).join(rates, docs["source"].eqNullSafe(rates[named]))
    return (joined.withColumn(named, F.explode(F.array_repeat(F.lit(1), copies(rate, key, F.col(own)))))
            .select(*[f"`{c}`" for c in docs.columns]))


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes from every document, and its source's size and target.

    Reads ``documents`` once: sizes are kept, then weighed.
    """
    docs = read_table(spark, tables_dir, "documents")
    sizes = materialize(docs.select("doc_id", draw_key().alias("key"), "source", word_count("text").alias("size")))
    return (plan_mix(sizes)
            .select("doc_id", "size", "source_size", "target",
                    (F.col("size") * F.col("copies")).alias("taken"), "copies"))

"""Mixing sources to target weights with whole-number quotas of equal blocks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.sources.workdir import cut_lineage

#: Words of one block, the unit that quotas count.
BLOCK_WORDS = 32
#: Documents of a source that are laid out in one shard, about.
SHARD_ROWS = 2000
#: Rows up to which a summary table is broadcast; a larger one is joined by shuffle.
BROADCAST_ROWS = 200_000


def word_count(text: Column) -> Column:
    """Stretches without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _summary(df: DataFrame) -> DataFrame:
    """Stores a summary table; marks it for broadcast if its row count allows that."""
    df = cut_lineage(df)
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def capped_targets(sources: DataFrame, share: float, most_repeats: float) -> DataFrame:
    """Adds ``target``: words per source, in proportion to ``weight`` where size allows.

    Targets add up to ``share`` times all words. None exceeds ``most_repeats`` times
    its source's ``source_size``; what lies above is given to the others by weight,
    until none is above. In order of how soon sources fill up, the level
    (words per weight) that the others would share is highest where the last full
    source has been left out, and that level holds for all.
    """
    cap = F.col("source_size") * F.lit(float(most_repeats))
    everyone = Window.partitionBy(F.lit(0))
    by_fill = everyone.orderBy(F.try_divide(cap, F.col("weight")).asc_nulls_last(), "s")
    before = F.coalesce(F.sum(cap).over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(everyone) * F.lit(float(share))
    return (
        sources.withColumn("level", F.try_divide(total - before, left))
        .withColumn("target", F.coalesce(F.least(cap, F.max("level").over(everyone) * F.col("weight")), F.lit(0.0)))
        .drop("level")
    )


def sainte_lague(parties: DataFrame, group: list[str], party: str, votes: str, seats: str) -> DataFrame:
    """Adds ``quota``: the ``seats`` of each group, given to the highest quotients.

    A party's quotients are its votes over 1, 3, 5 and so on. With two divisors that
    give surely not too many and surely enough seats, all but about two seats per
    party are known from its votes alone; only the quotients between are ranked.
    """
    whole = Window.partitionBy(*group) if group else Window.partitionBy(F.lit(0))
    n, total = F.count("*").over(whole), F.sum(votes).over(whole)
    exact = F.try_divide(F.col(votes) * F.lit(1.0), total)
    bounds = (
        parties.withColumn("low", F.floor(F.greatest(exact * (F.col(seats) - n / 2), F.lit(-0.5)) + 0.5))
        .withColumn("high", F.floor(exact * (F.col(seats) + n / 2) + 1.5))
        .withColumns({"low": F.coalesce("low", F.lit(0)), "high": F.coalesce("high", F.lit(0))})
        .withColumn("open", F.col(seats) - F.sum("low").over(whole))
    )
    keys = [*group, party]
    quotients = (
        bounds.where("high > low")
        .select(*keys, votes, "open", F.explode(F.sequence(F.col("low") + 1, F.col("high"))).alias("k"))
        .withColumn("quotient", F.col(votes) / (2 * F.col("k") - 1))
    )
    rank = F.row_number().over(whole.orderBy(F.desc("quotient"), party, "k"))
    won = quotients.withColumn("rank", rank).where("rank <= open").groupBy(*keys).agg(F.count("*").alias("won"))
    return (
        bounds.join(won, keys, "left")
        .withColumn("quota", (F.col("low") + F.coalesce("won", F.lit(0))).cast("long"))
        .drop("low", "high", "open", "won")
    )


def cycled_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Weights given in turn to sources by code point, the null source last."""
    place = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.asc_nulls_last("source"))) - 1
    values = F.array(*[F.lit(float(x)) for x in weights])
    return sources.select("source", F.element_at(values, (place % len(weights) + 1).cast("int")).alias("weight"))


def mix_sources(
    documents: DataFrame,
    weights: DataFrame | tuple[float, ...],
    share: float = 1.5,
    most_repeats: int = 2,
    seed: int = 1,
    carry: tuple[str, ...] = ("doc_id",),
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Says how many words of each document a mix of all sources takes.

    ``weights`` has the columns ``source`` and ``weight``, or is a cycle of weights
    for the sources in order; a source without a weight gets nothing. The mix holds
    ``share`` times as many words as the documents, see :func:`capped_targets`.

    Targets become quotas of equal blocks by Sainte-Laguë's method, first for sources,
    then for shards of about :data:`SHARD_ROWS` documents within each, so a source
    with a large share of all documents is spread over tasks. A shard's documents are
    laid out in a seeded order. Its quota takes them all as often as it can, and the
    rest as neighbouring blocks from a seeded one on, around the end if need be.

    Returns a row per document: ``row`` (a struct of the ``carry`` columns), ``size``
    (words), ``source_size``, ``target`` (both its source's), ``taken`` (words the mix
    takes, repeats counted), ``copies`` (times it is taken whole) and ``parts`` (ranges
    of words taken once more). Null texts have no words; rows without a source form
    one. Reruns give the same result.
    """
    docs = documents.select(
        F.struct(*carry).alias("row"),
        F.col(id_col).alias("id"),
        F.col(source_col).alias("source"),
        word_count(F.col(text_col)).alias("size"),
    )
    rows = docs.groupBy("source").agg(F.count("*").alias("n"))
    if isinstance(weights, tuple):
        weights = cycled_weights(rows, weights)
    names = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.asc_nulls_last("source")))
    sources = _summary(
        rows.join(weights.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")), "left")
        .withColumn("s", names)
        .select(
            F.col("source").alias("named"),
            "s",
            F.coalesce("weight", F.lit(0.0)).alias("weight"),
            F.ceil(F.col("n") / SHARD_ROWS).alias("shards"),
        )
    )
    number = F.xxhash64(F.lit(seed), F.col("id").cast("string"))
    placed = (
        docs.join(sources, F.col("source").eqNullSafe(F.col("named")))
        .withColumn("number", number)
        .withColumn("shard", F.pmod("number", "shards"))
        .select("row", "id", "size", "s", "weight", "shard", "number")
    )
    shards = cut_lineage(placed.groupBy("s", "weight", "shard").agg(F.sum("size").alias("shard_size")))
    totals = capped_targets(shards.groupBy("s", "weight").agg(F.sum("shard_size").alias("source_size")), share, most_repeats)
    blocks = F.round(F.sum("target").over(Window.partitionBy(F.lit(0))) / BLOCK_WORDS)
    totals = sainte_lague(totals.withColumn("blocks", blocks), [], "s", "target", "blocks")
    totals = totals.select("s", "source_size", "target", F.col("quota").alias("source_quota"))
    quotas = sainte_lague(shards.join(totals, "s"), ["s"], "shard", "shard_size", "source_quota")
    size = F.col("shard_size")
    first = F.pmod(F.xxhash64(F.lit(seed), "s", "shard"), F.greatest(F.ceil(size / BLOCK_WORDS), F.lit(1))) * BLOCK_WORDS
    quotas = _summary(
        quotas.withColumn("words", F.least(F.col("quota") * BLOCK_WORDS, size * most_repeats)).select(
            "s",
            "shard",
            "source_size",
            "target",
            "shard_size",
            F.coalesce(F.expr("try_divide(words, shard_size)").cast("long"), F.lit(0)).alias("copies"),
            F.coalesce(F.expr("try_mod(words, shard_size)"), F.lit(0)).alias("rest"),
            first.alias("first"),
        )
    )
    layout = Window.partitionBy("s", "shard").orderBy("number", "id", "size")
    stop = F.sum("size").over(layout.rowsBetween(Window.unboundedPreceding, 0))
    laid = placed.join(quotas, ["s", "shard"]).withColumn("stop", stop).withColumn("begin", F.col("stop") - F.col("size"))

    def part(shift: Column) -> Column:
        a = F.greatest(F.col("begin"), F.col("first") + shift) - F.col("begin")
        b = F.least(F.col("stop"), F.col("first") + F.col("rest") + shift) - F.col("begin")
        return F.struct(a.alias("begin"), b.alias("stop"))

    parts = F.filter(F.array(part(F.lit(0)), part(-F.col("shard_size"))), lambda p: p["stop"] > p["begin"])
    again = F.aggregate("parts", F.lit(0).cast("long"), lambda n, p: n + p["stop"] - p["begin"])
    return laid.withColumn("parts", parts).select(
        "row",
        "size",
        "source_size",
        "target",
        (F.col("copies") * F.col("size") + again).alias("taken"),
        "copies",
        "parts",
    )


def mixed_documents(documents: DataFrame, weights: DataFrame | tuple[float, ...], **options) -> DataFrame:
    """The mix itself: a row for each time a document is taken, with all its columns.

    A document that is taken in part has the words of that part, joined by one space,
    as its text. Documents without words are left out.
    """
    text_col = options.get("text_col", "text")
    mix = mix_sources(documents, weights, carry=tuple(documents.columns), **options)
    whole = F.array_repeat(F.lit(None).cast("struct<begin: bigint, stop: bigint>"), F.col("copies").cast("int"))
    taken = mix.where("taken > 0").select("row", F.explode(F.concat(whole, "parts")).alias("part"), "size")
    text = F.col(f"row.{text_col}")
    words = F.regexp_extract_all(text, F.lit(r"([^\x20\x09-\x0D]+)"))
    length = (F.col("part.stop") - F.col("part.begin")).cast("int")
    cut = F.array_join(F.slice(words, (F.col("part.begin") + 1).cast("int"), length), " ")
    everything = F.col("part").isNull() | (length == F.col("size"))
    return taken.withColumn("row", F.col("row").withField(text_col, F.when(everything, text).otherwise(cut))).select("row.*")


def weighted_source_mix(spark: SparkSession, root: str) -> DataFrame:
    """What a mix of all sources of ``documents``, weighted 3, 1, 2 in turn, takes of each row."""
    mix = mix_sources(spark.read.parquet(f"{root}/documents.parquet"), (3.0, 1.0, 2.0))
    return mix.select("row.doc_id", "size", "source_size", "target", "taken")

"""A training mixture that takes a set share of words from every source.

The words of each source are packed into blocks of fixed length, document after
document. The output is divided into shards of equally many slots. Every slot
draws a source in proportion to the targets; the draws are made without putting
back, so the counts per shard are multinomial while their totals meet the
targets. A source's slots run through pseudorandom permutations of its blocks,
as often as its target asks for, and a join on the block's number fills them.
Everything runs as DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens import workspace
from ledgerlens.llm.ranking import with_rank, with_sum_before

WORDS = r"[^\x20\x09-\x0D]+"
ROUNDS = 20
SLOTS_PER_ROW = 4096
SLOTS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class Mixture:
    """What the mixture takes.

    The sources, in the order of their names (NULL last), weigh ``weights`` in
    turn and share ``volume`` times all words; none gives more than ``max_passes``
    times what it has.
    """

    weights: tuple[int, ...] = (5, 2, 1)
    volume: float = 1.5
    max_passes: float = 2.0
    block_words: int = 64
    shard_slots: int = 1024
    seed: int = 7


def permuted(number: Column, size: Column, *key: Column) -> Column:
    """Where a pseudorandom permutation of 0 .. ``size`` - 1 puts ``number``; ``key`` picks the permutation.

    Each round pairs every number with another one by a reflection and lets a
    hash of the pair decide whether the two change places, so no round can send
    two numbers to one place.
    """

    def swap(at: Column, turn: Column) -> Column:
        other = F.pmod(F.xxhash64(turn, *key) % size - at, size)
        pair = F.xxhash64(turn, F.greatest(at, other), *key)
        return F.when(F.pmod(pair, F.lit(2)) == 1, other).otherwise(at)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), number.cast("long"), swap)


def sized_documents(documents: DataFrame, how: Mixture, with_text: bool) -> DataFrame:
    """``doc_id``, ``source``, ``size`` in words and ``draw``, which sets the order within a source."""
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("source").cast("string").alias("source"),
        F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(how.seed), "doc_id", "text").alias("draw"),
        *([F.col("text").cast("string").alias("text")] if with_text else []),
    )


def source_targets(sized: DataFrame, how: Mixture) -> DataFrame:
    """One row per source: its ``number`` in the order of names, ``source_size`` and ``target`` in words.

    What sources at their limit leave over is shared out again by weight until
    no source is above its limit. Each round needs two sums over the sources.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = with_rank(sizes, [F.col("source").asc_nulls_last()], "number")
    turn = F.pmod(F.col("number") - 1, F.lit(len(how.weights))).cast("int")
    weighed = ranked.withColumn("weight", F.get(F.array(*map(F.lit, how.weights)), turn))
    limit = how.max_passes * F.col("source_size")
    total = how.volume * (weighed.agg(F.sum("source_size")).first()[0] or 0)
    per_weight, before = 0.0, None
    while per_weight != before:
        before = per_weight
        full = F.col("weight") * F.lit(before) >= limit
        free, taken = weighed.agg(F.sum(F.when(~full, F.col("weight"))), F.sum(F.when(full, limit))).first()
        per_weight = max(before, (total - (taken or 0.0)) / free) if free else before
    return weighed.select("source", "number", "source_size", F.least(F.col("weight") * F.lit(per_weight), limit).cast("double").alias("target"))


def placed_documents(documents: DataFrame, how: Mixture = Mixture(), with_text: bool = False) -> DataFrame:
    """Every row with the words of its source before it: ``doc_id``, ``source``, ``size``, ``start``, and the columns of its source.

    The order of a source is drawn by document, so a large source lies in many
    ranges of rows, each summed up in its own task.
    """
    spark, path = documents.sparkSession, workspace.new_folder(documents.sparkSession, "sizes")
    sized_documents(documents, how, with_text).write.parquet(path)
    sized = spark.read.parquet(path)
    by_source = F.col("source").asc_nulls_last()
    targets = with_sum_before(source_targets(sized, how), [by_source], F.col("source_size"), "source_start")
    targets_path = workspace.new_folder(spark, "targets")
    targets.withColumnRenamed("source", "name").write.parquet(targets_path)
    placed = with_sum_before(sized, [by_source, F.col("draw"), F.col("doc_id"), F.col("size")], F.col("size"), "before")
    joined = placed.join(spark.read.parquet(targets_path), F.col("source").eqNullSafe(F.col("name")))
    return joined.withColumn("start", F.col("before") - F.col("source_start")).drop("name", "draw", "before", "source_start")


def draw_slots(targets: DataFrame, how: Mixture = Mixture()) -> DataFrame:
    """``shard``, ``slot``, ``number`` of the source and ``block`` of every slot of the output.

    ``targets`` holds ``number``, ``source_size`` and ``target`` of every source.
    A block that closes a source may be short, so slots are counted by the mean
    length of the source's blocks.
    """
    blocks = F.ceil(F.col("source_size") / how.block_words)
    slots = F.round(F.col("target") * blocks / F.col("source_size")).cast("long")
    counted = targets.where("source_size > 0").select("number", blocks.alias("blocks"), slots.alias("slots")).where("slots > 0")
    begun = with_sum_before(counted, [F.col("number")], F.col("slots"), "begin")
    n_slots = begun.agg(F.sum("slots")).first()[0] or 0
    # A large source has many slots; they are listed in groups dealt over the tasks.
    step = F.lit(SLOTS_PER_ROW).cast("long")
    groups = begun.withColumn("first", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slots") - 1, step)))
    turns = F.sequence(F.col("first"), F.least(F.col("first") + SLOTS_PER_ROW, F.col("slots")) - 1)
    tasks = max(targets.sparkSession.sparkContext.defaultParallelism, n_slots // SLOTS_PER_TASK)
    each = groups.repartition(tasks, "number", "first").withColumn("turn", F.explode(turns))
    seed, passes = F.lit(how.seed), F.floor(F.col("turn") / F.col("blocks"))
    drawn = each.select(
        "number",
        permuted(F.col("begin") + F.col("turn"), F.lit(n_slots), seed).alias("place"),
        permuted(F.pmod("turn", "blocks"), F.col("blocks"), seed, F.col("number"), passes).alias("block"),
    )
    return drawn.select(F.floor(F.col("place") / how.shard_slots).alias("shard"), F.pmod("place", F.lit(how.shard_slots)).alias("slot"), "number", "block")


def mix(placed: DataFrame, how: Mixture = Mixture()) -> DataFrame:
    """The mixture: one row per slot and document in it, from the result of ``placed_documents``.

    ``shard``, ``slot``, ``number`` and ``start`` (which together name the row of
    ``placed``), ``doc_id``, ``first`` (the first word taken, from 0), ``words``
    (their number) and, if ``placed`` has it, ``text`` with these words.
    """
    targets = placed.select("number", "source_size", "target").distinct()
    length, end = how.block_words, F.col("start") + F.col("size")
    with_text = "text" in placed.columns
    texts = [F.regexp_extract_all("text", F.lit(WORDS), F.lit(0)).alias("all_words")] if with_text else []
    blocks = F.explode(F.sequence(F.floor(F.col("start") / length), F.floor((end - 1) / length))).alias("block")
    pieces = placed.where("size > 0").select("doc_id", "number", "start", "size", *texts, blocks)
    first = F.greatest(F.col("start"), F.col("block") * length) - F.col("start")
    words = F.least(end, (F.col("block") + 1) * length) - F.col("start") - first
    pieces = pieces.select("doc_id", "number", "start", "block", first.alias("first"), words.alias("words"), *(["all_words"] if with_text else []))
    if with_text:
        taken = F.slice("all_words", F.col("first").cast("int") + 1, F.col("words").cast("int"))
        pieces = pieces.withColumn("text", F.array_join(taken, " ")).drop("all_words")
    # Both sides grow with the documents; their size cannot be told before they are listed, so neither may be broadcast.
    return draw_slots(targets, how).hint("merge").join(pieces, ["number", "block"]).drop("block")


def words_taken(documents: DataFrame, how: Mixture = Mixture()) -> DataFrame:
    """``doc_id``, ``size``, ``source_size``, ``target`` and ``taken`` of every row, in words.

    Reads ``doc_id``, ``text`` and ``source``. NULL, empty and blank texts have no
    words, and none are taken; NULL is a source like others. The words of a very
    long text fill many blocks. Repeated rows count as documents of their own, and
    which of them is taken more often is arbitrary. An empty table gives an empty one.
    """
    placed = placed_documents(documents, how)
    path = workspace.new_folder(documents.sparkSession, "placed")
    placed.write.parquet(path)
    placed = documents.sparkSession.read.parquet(path)
    taken = mix(placed, how).groupBy("number", "start").agg(F.sum("words").alias("taken"))
    # A document without words begins where the next one does.
    same = (placed["number"] == taken["number"]) & (placed["start"] == taken["start"]) & (placed["size"] > 0)
    found = placed.join(taken.hint("merge"), same, "left")
    return found.select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))

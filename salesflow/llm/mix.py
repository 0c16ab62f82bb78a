"""Mixing sources to target weights, with DataFrame operations only.

The words of each source form one long sequence that is packed into blocks of fixed length. The
mix is made of slots. Every slot draws its output shard at random, so the number of slots a
source has in a shard is a multinomial draw, and takes the block that a pseudorandom permutation
of the source's block numbers gives it. Slots and blocks are joined by source and block number.
All draws are hashes, so another run gives the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesflow.llm.shared import cut, text_key

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_REPEATS = 2
BLOCK_WORDS = 1024
SLOTS_PER_SHARD = 4096
_SPACE = r"[\x20\x09-\x0D]+"
# Prime and larger than any number of blocks, so multiplying by it permutes block numbers.
_STRIDE = 2_147_483_647
# Documents that one running total goes over, about.
_DOCS_PER_PART = 5_000


def document_sizes(docs: DataFrame, *also: str) -> DataFrame:
    """``(doc_id, source, size)`` and the columns ``also``: the words of each text, 0 for null."""
    words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    return docs.select("doc_id", "source", F.coalesce(words, F.lit(0)).cast("long").alias("size"), *also)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """``(number, source, source_size, target)``, one row per source.

    Sources in order of their names, null last, take ``weights`` in turn. Together they get
    ``share`` of all words; none gets more than twice its own, and what it cannot take goes to
    the others by weight. The windows run over one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    named = totals.withColumn("number", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = F.element_at(F.array(*map(F.lit, weights)), F.pmod("number", F.lit(len(weights))).cast("int") + 1)
    all_rows, by_limit = Window.partitionBy(), Window.orderBy("limit")
    levels = named.withColumn("weight", weight).withColumn("most", F.lit(MOST_REPEATS) * F.col("source_size")).withColumn(
        "limit", F.col("most") / F.col("weight"))
    # Raising one level for all, a source is full from the level ``limit`` on. It ends up full if
    # all sources together take no more than the whole mix at that level.
    taken_there = F.sum("most").over(by_limit) + F.col("limit") * (
        F.sum("weight").over(all_rows) - F.sum("weight").over(by_limit))
    whole = F.lit(share) * F.sum("source_size").over(all_rows)
    full = levels.withColumn("whole", whole).withColumn("full", taken_there <= F.col("whole"))
    level = (F.col("whole") - F.sum(F.when(F.col("full"), F.col("most")).otherwise(0)).over(all_rows)) / F.sum(
        F.when(~F.col("full"), F.col("weight"))).over(all_rows)
    target = F.when(F.col("full"), F.col("most")).otherwise(F.least(level * F.col("weight"), F.col("most")))
    return full.select("number", "source", "source_size", target.cast("double").alias("target"))


def place_documents(sizes: DataFrame, sources: DataFrame, *also: str) -> DataFrame:
    """Add each document's first word in the sequence of its source, as ``start``.

    A source is dealt to parts by a hash of doc_id; running totals within a part and over the
    parts' sums give the position, so that no task sees a whole source. The columns ``also`` tell
    rows with the same doc_id, or none, apart.
    """
    parts = sizes.count() // _DOCS_PER_PART + 1
    dealt = F.when(F.col("doc_id").isNull(), F.xxhash64(*also)).otherwise(F.xxhash64("doc_id")) if also else F.xxhash64("doc_id")
    named = sources.withColumnRenamed("source", "name")
    known = sizes.join(named, F.col("source").eqNullSafe(F.col("name"))).select(
        "doc_id", "source", "size", "number", "source_size", "target", *also,
        F.pmod(dealt, F.lit(parts)).alias("part"))
    before = known.groupBy("number", "part").agg(F.sum("size").alias("part_size")).select(
        "number", "part", (F.sum("part_size").over(Window.partitionBy("number").orderBy("part")) - F.col("part_size"))
        .alias("before"))
    running = Window.partitionBy("number", "part").orderBy("doc_id", "size", *also).rowsBetween(Window.unboundedPreceding, 0)
    return known.withColumn("start", F.sum("size").over(running) - F.col("size")).join(
        before, ["number", "part"]).withColumn("start", F.col("start") + F.col("before")).drop("part", "before")


def _count_up(df: DataFrame, count: Column, name: str) -> DataFrame:
    """One row for each number from 0 to ``count`` - 1, in steps so that no array gets long."""
    step = 65_536
    coarse = df.withColumn("_step", F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(count - 1, F.lit(0)), F.lit(step).cast("long"))))
    top = F.greatest(F.least(F.col("_step") + step, count) - 1, F.col("_step"))
    return coarse.withColumn(name, F.explode(F.sequence("_step", top))).where(F.col(name) < count).drop("_step")


def draw_slots(sources: DataFrame, block_words: int, slots_per_shard: int) -> DataFrame:
    """``(number, block, shard, slot, words)``: the blocks that the mix takes, repeats included.

    A source is taken whole as often as its target allows. The rest comes from full blocks in
    permuted order and the first words of one more block; ``words`` is how many a slot takes.
    """
    size, full = F.col("source_size"), F.col("source_size") / block_words
    plan = sources.where("source_size > 0 and target > 0").select(
        "number", size, F.floor(full).alias("full"), F.ceil(full).alias("blocks"),
        F.floor(F.col("target") / size).alias("rounds"), F.round("target").cast("long").alias("words_due"))
    rest = plan.withColumn("rest", F.greatest(F.col("words_due") - F.col("rounds") * size, F.lit(0)))
    count = F.col("rounds") * F.col("blocks") + F.ceil(F.col("rest") / block_words)
    slots = _count_up(rest.withColumn("slots", count), F.col("slots"), "slot")
    turn, at = F.floor(F.col("slot") / F.col("blocks")), F.pmod("slot", "blocks")
    n = F.greatest("full", F.lit(1))
    shifted = F.pmod(at * F.pmod(F.lit(_STRIDE), n) + F.pmod(F.xxhash64("number", turn), n), n)
    block = F.when(at < F.col("full"), shifted).otherwise(at)
    words = F.when(turn < F.col("rounds"), F.lit(block_words)).otherwise(
        F.least(F.lit(block_words), F.col("rest") - at * block_words))
    shards = F.floor(F.sum("slots").over(Window.partitionBy()) / slots_per_shard) + 1
    with_shards = rest.withColumn("slots", count).select("number", shards.alias("shards"))
    return slots.select("number", "slot", block.alias("block"), words.alias("words")).join(
        with_shards, "number").select(
        "number", "block", F.pmod(F.xxhash64("number", "slot"), "shards").alias("shard"), "slot", "words")


def taken_pieces(placed: DataFrame, sources: DataFrame, block_words: int = BLOCK_WORDS,
                 slots_per_shard: int = SLOTS_PER_SHARD) -> DataFrame:
    """``(number, start, shard, slot, from_word, n_words)``: the runs of words the mix takes from
    each document; ``from_word`` counts from 0 within the document."""
    first = F.floor(F.col("start") / block_words)
    last = F.floor((F.col("start") + F.col("size") - 1) / block_words)
    in_blocks = placed.where("size > 0").select("number", "start", "size", F.explode(F.sequence(first, last)).alias("block"))
    slots = draw_slots(sources, block_words, slots_per_shard)
    low = F.greatest("start", F.col("block") * block_words)
    high = F.least(F.col("start") + F.col("size"), F.col("block") * block_words + F.col("words"))
    return in_blocks.join(slots, ["number", "block"]).select(
        "number", "start", "shard", "slot", (low - F.col("start")).alias("from_word"), (high - low).alias("n_words")
    ).where("n_words > 0")


def mix_sources(docs: DataFrame) -> DataFrame:
    """``(doc_id, size, source_size, target, taken)`` for every row of ``docs``.

    ``taken`` counts the words the mix takes from the document, repeats included: at most twice
    its size. Texts that are null or blank have size 0 and give nothing; null is a source of its
    own. Repeated rows take part as documents of their own. An empty table gives none.
    """
    sizes = cut(document_sizes(docs))
    sources = source_targets(sizes)
    placed = place_documents(sizes, sources)
    taken = taken_pieces(placed, sources).groupBy("number", F.col("start").alias("at")).agg(F.sum("n_words").alias("taken"))
    wanted = placed.withColumn("at", F.when(F.col("size") > 0, F.col("start")))
    return wanted.join(taken, ["number", "at"], "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def mixed_text(docs: DataFrame) -> DataFrame:
    """The mix itself: ``(shard, slot, doc_id, source, from_word, n_words, text)``.

    One row per run of words, with white space turned to single spaces; a shard is read in order
    of slot and then of doc_id. Every row is a document of its own, also where it repeats a doc_id
    or has none.
    """
    keyed = docs.withColumn("text_key", text_key())
    sizes = cut(document_sizes(keyed, "text_key"))
    sources = source_targets(sizes)
    placed = place_documents(sizes, sources, "text_key")
    runs = taken_pieces(placed, sources).groupBy("number", "start").agg(
        F.collect_list(F.struct("shard", "slot", "from_word", "n_words")).alias("runs"))
    taken = runs.join(placed.where("size > 0"), ["number", "start"]).select("number", "doc_id", "source", "text_key", "runs")
    texts = keyed.where("text is not null").groupBy("text_key").agg(F.first("text").alias("text"))
    # A text is split once for all of its runs: the outer array has just one element, its words.
    split = F.array(F.split(F.trim(F.regexp_replace("text", _SPACE, " ")), " "))
    pieces = F.flatten(F.transform(split, lambda words: F.transform("runs", lambda run: F.struct(
        run["shard"].alias("shard"), run["slot"].alias("slot"), run["from_word"].alias("from_word"), run["n_words"].alias("n_words"),
        F.array_join(F.slice(words, run["from_word"].cast("int") + 1, run["n_words"].cast("int")), " ").alias("text")))))
    return taken.join(texts, "text_key").select("number", "doc_id", "source", F.inline(pieces)).select(
        "shard", F.struct("number", "slot").alias("slot"), "doc_id", "source", "from_word", "n_words", "text")

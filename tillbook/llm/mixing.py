"""Mixing sources to target weights, in DataFrame operations only.

Each source's words lie one after another and are cut into blocks of a fixed length. The mix is a row of
shards with a fixed number of slots, each filled by one block. Every shard draws how many of its slots each
source fills, in proportion to the targets. A source's slots take its blocks in a pseudorandom order, a new
one for each pass over the source, and slots meet blocks in a join on the block's index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.shared import WORD, running_total
from tillbook.sinks.intermediate import written

#: Weights of the sources in the order of their names, repeated as often as needed.
WEIGHTS = (5, 2, 1)
#: Most often that any word is taken.
MOST_PASSES = 3
BLOCK_WORDS = 128
SHARD_SLOTS = 1 << 18
#: Parts in which a shard's slots are made.
PIECES = 256
#: Rounds of the shuffle that orders a source's blocks.
ROUNDS = 12


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """One row per source: source_no, source, source_size, target.

    Targets share the size of all sources by weight. None is above MOST_PASSES times its source's size; what is
    over goes to the others by weight. The level at which that settles is found from running sums over the sources.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    number = F.row_number().over(by_name) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (number % len(weights) + 1).cast("int")).cast("double")
    sources = (sized.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("source_no", number.cast("long")).withColumn("_weight", weight)
               .withColumn("_most", F.col("source_size").cast("double") * MOST_PASSES))
    tightest = Window.orderBy(F.col("_most") / F.col("_weight"), "source_no")
    all_rows = Window.partitionBy()
    left = F.sum("source_size").over(all_rows) - F.coalesce(F.sum("_most").over(tightest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = left / F.sum("_weight").over(tightest.rowsBetween(0, Window.unboundedFollowing))
    sources = sources.withColumn("_level", level).withColumn("_level", F.max("_level").over(all_rows))
    return sources.select("source_no", "source", "source_size", F.least("_most", F.col("_level") * F.col("_weight")).alias("target"))


def _unit(*of: Column | str) -> Column:
    """A number from 0 up to 1, the same for the same input."""
    return F.pmod(F.xxhash64(*of), F.lit(1 << 40)) / float(1 << 40)


def _shuffled(block: str, seed: int) -> Column:
    """The place of a block in its source's order for this pass: a permutation of 0 up to ``blocks``.

    In each round a number swaps places with a partner, or not, by a coin that both of them share.
    """
    def swap(x: Column, turn: Column) -> Column:
        key = [F.lit(seed + 1), F.col("source_no"), F.col("pass"), turn]
        partner = F.pmod(F.pmod(F.xxhash64(*key), F.col("blocks")) - x, F.col("blocks"))
        return F.when(F.pmod(F.xxhash64(*key, F.greatest(x, partner)), F.lit(2)) == 1, partner).otherwise(x)

    return F.aggregate(F.array(*map(F.lit, range(ROUNDS))), F.col(block), swap)


def shard_counts(sources: DataFrame, seed: int) -> DataFrame:
    """One row per shard and source with slots there: shard, slot (the first), source_no, blocks, _first (slots before), _count.

    Every slot draws its source by the targets' shares, so a shard's counts are a multinomial draw. A source that has
    all its slots gets no more, and the last shard takes what is left of each target.
    """
    in_order = Window.orderBy("source_no")
    everything = Window.partitionBy()
    shares = (sources.where("source_size > 0").withColumn("blocks", F.ceil(F.col("source_size") / BLOCK_WORDS))
              .withColumn("_slots", F.col("target") / F.col("source_size") * F.col("blocks"))
              .withColumn("_to", F.round(F.sum("_slots").over(in_order)).cast("long"))
              .withColumn("_goal", F.col("_to") - F.coalesce(F.lag("_to").over(in_order), F.lit(0)))
              .withColumn("_all", F.max("_to").over(everything)).where("_all > 0")
              .withColumn("_last", F.floor((F.col("_all") - 1) / SHARD_SLOTS)))
    edges = shares.groupBy("_all", "_last").agg(F.sort_array(F.collect_list(F.struct("_to", "source_no"))).alias("_edges"))
    tasks = int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    drawn = (edges.withColumn("shard", F.explode(F.sequence(F.lit(0), F.col("_last")))).where("shard < _last")
             .withColumn("_piece", F.explode(F.sequence(F.lit(0), F.lit(PIECES - 1)))).repartition(tasks, "shard", "_piece")
             .withColumn("_slot", F.explode(F.sequence(F.lit(1), F.lit(SHARD_SLOTS // PIECES))))
             .withColumn("_at", F.floor(_unit(F.lit(seed), "shard", "_piece", "_slot") * F.col("_all")))
             .select("shard", F.get("_edges", F.size(F.filter("_edges", lambda e: e["_to"] <= F.col("_at"))))["source_no"].alias("source_no"))
             .groupBy("shard", "source_no").agg(F.count("*").alias("_drawn")))
    by_shard = Window.partitionBy("source_no").orderBy("shard")
    within = Window.partitionBy("shard").orderBy("source_no").rowsBetween(Window.unboundedPreceding, -1)
    so_far = F.least("_goal", F.sum(F.coalesce("_drawn", F.lit(0))).over(by_shard))
    return (shares.withColumn("shard", F.explode(F.sequence(F.lit(0), F.col("_last")))).join(drawn, ["shard", "source_no"], "left")
            .withColumn("_until", F.when(F.col("shard") == F.col("_last"), F.col("_goal")).otherwise(so_far))
            .withColumn("_first", F.coalesce(F.lag("_until").over(by_shard), F.lit(0)))
            .withColumn("_count", F.col("_until") - F.col("_first"))
            .withColumn("slot", F.coalesce(F.sum("_count").over(within), F.lit(0))).where("_count > 0")
            .select("shard", "slot", "source_no", "blocks", "_first", "_count"))


def _slots(sources: DataFrame, seed: int) -> DataFrame:
    """One row per slot of the mix: shard, slot, source_no, block, pass."""
    shards = shard_counts(sources, seed)
    # a count is split so that one row never makes a whole shard's slots
    length = SHARD_SLOTS // PIECES
    tasks = int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slots = (shards.withColumn("_piece", F.explode(F.sequence(F.lit(0), F.floor((F.col("_count") - 1) / length))))
             .repartition(tasks, "source_no", "shard", "_piece")
             .withColumn("_i", F.explode(F.sequence(F.col("_piece") * length, F.least(F.col("_count"), (F.col("_piece") + 1) * length) - 1)))
             .select("shard", (F.col("slot") + F.col("_i")).alias("slot"), "source_no", "blocks",
                     F.floor((F.col("_first") + F.col("_i")) / F.col("blocks")).alias("pass"),
                     F.pmod(F.col("_first") + F.col("_i"), F.col("blocks")).alias("block"))
             .where(F.col("pass") < MOST_PASSES))
    return slots.select("shard", "slot", "source_no", _shuffled("block", seed).alias("block"), "pass")


def mix(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """Spans of the mix, and the documents it was drawn from.

    Spans: shard, slot, offset (words before it in the slot), doc_id, row_no, start (word in the document), length,
    pass. Documents: doc_id, row_no (tells rows apart that share a doc_id), size, source_size, target. Null and empty
    texts have size 0 and no span; a null source is a source of its own, last in order. Reruns give the same spans.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = written(documents.select("doc_id", "source", size.alias("size")), "sizes")
    sources = written(source_targets(sized, weights), "mix-sources")
    laid = running_total(sized, ["source"], ["doc_id", "size"], F.col("size"), "_at").join(
        F.broadcast(sources.withColumnRenamed("source", "_source")), F.col("source").eqNullSafe(F.col("_source")))
    laid = written(laid.select("doc_id", F.col("_at").alias("row_no"), "size", "source_no", "source_size", "target"), "mix-documents")
    first, last = F.floor(F.col("row_no") / BLOCK_WORDS), F.floor((F.col("row_no") + F.col("size") - 1) / BLOCK_WORDS)
    parts = laid.where("size > 0").withColumn("block", F.explode(F.sequence(first, last)))
    begin = F.greatest("row_no", F.col("block") * BLOCK_WORDS)
    end = F.least(F.col("row_no") + F.col("size"), (F.col("block") + 1) * BLOCK_WORDS)
    parts = parts.select("source_no", "block", "doc_id", "row_no", (begin - F.col("row_no")).alias("start"), (end - begin).alias("length"),
                         (begin - F.col("block") * BLOCK_WORDS).alias("offset"))
    # both sides grow with the data, which the size that Spark guesses for generated rows does not show
    spans = _slots(sources, seed).join(parts.hint("merge"), ["source_no", "block"])
    return spans.select("shard", "slot", "offset", "doc_id", "row_no", "start", "length", "pass"), laid.drop("source_no")


def mixed_documents(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, seed: int = 0) -> DataFrame:
    """The documents' columns, with ``text`` (and ``n_chars``) as often and as far as the mix takes it.

    A document taken several times holds its text so often. Parts keep their order; a blank line stands between copies
    and where words between two parts are left out.
    Documents that the mix leaves out go. Of rows that share a
    doc_id, each is given the words taken of all of them.
    """
    columns = documents.columns
    spans, _ = mix(documents, weights, seed)
    taken = spans.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("pass", "start", "length"))).alias("_taken"))
    words = F.regexp_extract_all("text", F.lit(WORD + r"[\x20\x09-\x0D]*"), F.lit(0))

    def parts(words: Column) -> Column:
        def part(now: Column, i: Column) -> Column:
            before = F.get("_taken", i - 1)
            goes_on = (before["pass"] == now["pass"]) & (before["start"] + before["length"] == now["start"])
            gap = F.when((i > 0) & ~goes_on, F.lit("\n\n")).otherwise(F.lit(""))
            return F.concat(gap, F.array_join(F.slice(words, now["start"].cast("int") + 1, now["length"].cast("int")), ""))
        return F.array_join(F.transform("_taken", part), "")

    # as the only element of a list, the words are split off once and not again for every part
    out = documents.join(taken, "doc_id").withColumn("text", F.get(F.transform(F.array(words), parts), 0))
    if "n_chars" in columns:
        out = out.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return out.select(columns)

"""Words that the user could add to the dictionary, so that the most purchases get a class.

Each word is chosen for the most rows that no earlier word covers. A word's count only falls as others are chosen, so a word
that comes before all words it shares a product name with is chosen whatever happens elsewhere. Every round
chooses all such words at once; sorted at the end, they stand in the order in which they would be chosen one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.classify import Dictionary, classify_best
from tillbook.sinks.intermediate import written

LEAST_LETTERS = 3
WORD = rf"[\p{{L}}\p{{M}}]{{{LEAST_LETTERS},}}"


def _words(name: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(name), F.lit(WORD), F.lit(0)))


def _pieces(word: Column) -> Column:
    starts = F.sequence(F.lit(1), F.length(word) - (LEAST_LETTERS - 1))
    return F.array_distinct(F.transform(starts, lambda i: F.substring(word, i, F.lit(LEAST_LETTERS))))


def words_within(words: DataFrame) -> DataFrame:
    """(word, within): every word of the table and the words that contain it, itself included.

    A word is looked for only where its rarest piece of three letters occurs.
    """
    pieces = written(words.select("word", F.explode(_pieces(F.col("word"))).alias("piece")), "word-pieces")
    counts = pieces.groupBy("piece").agg(F.count("*").alias("n"))
    rarest = pieces.join(counts, "piece").groupBy("word").agg(F.min_by("piece", F.struct("n", "piece")).alias("piece"))
    return (rarest.join(pieces.withColumnRenamed("word", "within"), "piece")
            .where(F.col("within").contains(F.col("word"))).select("word", "within"))


def choose_words(covers: DataFrame) -> DataFrame:
    """(word, new_lines): the words chosen from a table of (item_name, lines, word), and the lines each covers first."""
    chosen = None
    while not covers.isEmpty():
        sized = covers.groupBy("word").agg(F.sum("lines").alias("new_lines"))
        ranked = covers.join(sized, "word").withColumn("_place", F.struct(-F.col("new_lines"), -F.length("word"), "word"))
        first = ranked.groupBy("item_name").agg(F.min("_place").alias("_first"))
        now = written(ranked.join(first, "item_name").groupBy("word", "new_lines")
                      .agg(F.bool_and(F.col("_place") == F.col("_first")).alias("_leads")).where("_leads").drop("_leads"), "chosen-words")
        chosen = now if chosen is None else chosen.union(now)
        covered = covers.join(now, "word", "left_semi").select("item_name").distinct()
        covers = written(covers.join(covered, "item_name", "left_anti"), "open-names")
    return covers.select("word", F.col("lines").alias("new_lines")) if chosen is None else chosen


def _ranked(chosen: DataFrame) -> DataFrame:
    """Adds the place of each word in the order of choice, and the lines covered up to it.

    Words are numbered within groups of equal count, length and first letters; only the groups are summed in one task.
    """
    group = ["new_lines", "_length", "_start"]
    words = chosen.withColumn("_length", F.length("word")).withColumn("_start", F.substring("word", 1, LEAST_LETTERS))
    before = Window.orderBy(F.desc("new_lines"), F.desc("_length"), "_start").rowsBetween(Window.unboundedPreceding, -1)
    groups = words.groupBy(*group).agg(F.count("*").alias("_n")).select(
        *group, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
        F.coalesce(F.sum(F.col("_n") * F.col("new_lines")).over(before), F.lit(0)).alias("_covered"))
    number = F.row_number().over(Window.partitionBy(*group).orderBy("word"))
    return (words.withColumn("_number", number).join(groups, group)
            .withColumn("rank", (F.col("_before") + F.col("_number")).cast("int"))
            .withColumn("covered", F.col("_covered") + F.col("_number") * F.col("new_lines")))


def propose_keywords(rows: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Keywords for ledger rows whose names no keyword matches, in the order in which they help most.

    rank, keyword, new_lines (rows it covers first), lines (all such rows that it matches), names (distinct ones among
    those) and open_left (rows still without a match). No keyword occurs in a name that is matched already.
    """
    counted = rows.where(F.col("item_name").isNotNull()).groupBy("item_name").agg(F.count("*").alias("lines"))
    names = written(classify_best(counted, dictionary, "item_name")
                    .select("item_name", "lines", F.col("keyword").isNull().alias("open"), _words(F.col("item_name")).alias("words")), "names")
    held = names.select("item_name", "lines", "open", F.explode("words").alias("within"))
    words = held.groupBy(F.col("within").alias("word")).agg(F.max("open").alias("_open"), F.min("open").alias("_only_open"))
    within = written(words_within(words.select("word")), "words-within")
    # a word may be proposed if an open name has it and no matched name contains it, not even inside another word
    allowed = (within.join(words.select(F.col("word").alias("within"), "_only_open"), "within")
               .groupBy("word").agg(F.min("_only_open").alias("_free")).where("_free"))
    covers = written(held.where("open").join(within.join(allowed, "word", "left_semi"), "within")
                     .select("item_name", "lines", "word").distinct(), "covers")
    totals = covers.groupBy("word").agg(F.sum("lines").alias("lines"), F.count("*").alias("names"))
    open_lines = names.where("open").agg(F.sum("lines")).first()[0] or 0
    return (_ranked(choose_words(covers)).join(totals, "word")
            .select("rank", F.col("word").alias("keyword"), "new_lines", "lines", "names",
                    (F.lit(open_lines).cast("bigint") - F.col("covered")).alias("open_left")))

"""The user's keyword dictionary: (category, type, keywords[]) rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook import schemas as S

# A keyword that is null, empty or only white space (Unicode) is unusable.
_BLANK = r"(?U)^\s*$"


def read_dictionary_file(spark: SparkSession, path: str) -> DataFrame:
    """The rules in a user's JSON file: a list of objects with category, type and keywords.

    A file that is not valid JSON is an error: going on without it would book everything as 'Other'.
    """
    return spark.read.schema(S.KEYWORD_RULES).option("multiLine", True).option("mode", "FAILFAST").json(path)


def keyword_rows(rules: DataFrame) -> DataFrame:
    """One row per usable keyword: (category, type, keyword, keyword_lc).

    Null and blank keywords are dropped, a null type reads as 'Other', the
    keyword keeps its exact text and keyword_lc is its Unicode lower case.
    Exact repeats count once.
    """
    return (rules.select("category", F.coalesce("type", F.lit("Other")).alias("type"),
                         F.explode("keywords").alias("keyword"))
            .where(F.col("keyword").isNotNull() & ~F.col("keyword").rlike(_BLANK))
            .withColumn("keyword_lc", F.lower("keyword"))
            .distinct())


def dictionary_findings(rules: DataFrame) -> DataFrame:
    """Problems a user should fix in the dictionary, one row per finding.

    blank_keyword, empty_rule, shared_keyword (one lower-case keyword in two or
    more (category, type) pairs) and shadowed_keyword (a keyword containing a
    different keyword of another pair).
    """
    typed = rules.select("category", F.coalesce("type", F.lit("Other")).alias("type"), "keywords")
    elements = typed.select("category", "type", F.explode_outer("keywords").alias("keyword"),
                            F.coalesce(F.size("keywords"), F.lit(0)).alias("n"))
    blank = (elements.where((F.col("n") > 0) & (F.col("keyword").isNull() | F.col("keyword").rlike(_BLANK)))
             .select(F.lit("blank_keyword").alias("issue"), "category", "type", "keyword",
                     F.lit(None).cast("string").alias("other_keyword")))
    empty = (typed.where(F.coalesce(F.size("keywords"), F.lit(0)) <= 0)
             .select(F.lit("empty_rule").alias("issue"), "category", "type",
                     F.lit(None).cast("string").alias("keyword"),
                     F.lit(None).cast("string").alias("other_keyword")))
    usable = keyword_rows(rules)
    pairs_per_kw = (usable.groupBy("keyword_lc")
                    .agg(F.count_distinct("category", "type").alias("pairs")))
    shared = (usable.join(pairs_per_kw.where(F.col("pairs") >= 2), "keyword_lc")
              .select(F.lit("shared_keyword").alias("issue"), "category", "type", "keyword",
                      F.lit(None).cast("string").alias("other_keyword")))
    # A keyword shadows another when its text contains the other: classify every
    # keyword's own lower-case text against the dictionary and keep matches of a different pair.
    from tillbook.operators.classify import Dictionary, classify_all
    as_lines = usable.select(F.col("category").alias("o_category"), F.col("type").alias("o_type"),
                             F.col("keyword").alias("o_keyword"), F.col("keyword_lc").alias("o_lc"))
    matched = classify_all(as_lines, Dictionary(usable), "o_lc")
    shadowed = (matched.where(F.col("keyword").isNotNull()
                              & (F.lower(F.col("keyword")) != F.col("o_lc"))
                              & ~((F.col("category") == F.col("o_category")) & (F.col("type") == F.col("o_type"))))
                .select(F.lit("shadowed_keyword").alias("issue"), F.col("o_category").alias("category"),
                        F.col("o_type").alias("type"), F.col("o_keyword").alias("keyword"),
                        F.col("keyword").alias("other_keyword")))
    return blank.unionByName(empty).unionByName(shared).unionByName(shadowed).distinct()

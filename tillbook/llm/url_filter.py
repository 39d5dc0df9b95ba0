"""URL filtering by rules and by the words that hosts and paths are made of.

Hosts run words together (``freecasinowin``). The most likely split into known words is found with a unigram
model (Viterbi). A multinomial naive Bayes model then scores the words of host and path.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from math import log

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.sinks.intermediate import written

#: Words in a host that mark pages no training corpus wants. They label the examples that the model learns from.
UNWANTED = frozenset((
    "adult erotic escort escorts fetish hentai milf nude nudes porn porno sex sexy xxx "
    "bet bets betting bingo blackjack casino casinos gambling jackpot lottery poker roulette slots sportsbook wager "
    "cialis drugstore levitra meds pharmacy pill pills steroids tramadol valium viagra xanax "
    "ads adserver adserving adtrack adware banners clickbait popunder popup popups spyware tracker trackers tracking "
    "forex loan loans payday replica replicas keygen torrent torrents warez backlinks spam spammer").split())
#: Ordinary words known to the splitter whether or not they stand alone in any URL: those that hosts are often built
#: from, and those that hold a short unwanted word.
COMMON = frozenset((
    "best blog book cheap club farm free game home live mail news online shop site win world "
    "alphabet beta better between elizabeth tibet essex middlesex sussex unisex sloan socialist specialist specialists "
    "beads downloads heads leads loads reads roads threads uploads pillar pillars pillow pillows").split())
LONGEST_WORD = 24
_PARTS = re.compile(r"[a-z]+")


def with_parts(pages: DataFrame) -> DataFrame:
    """Adds host and path in place of any such columns. A null URL, or one without ``://``, has empty ones."""
    kept = pages.drop("host", "path")
    start = F.instr("url", "://")
    rest = F.coalesce(F.when(start > 0, F.expr("substring(url, instr(url, '://') + 3)")), F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    raw = F.regexp_extract("_rest", r"^[^/?#]*", 0)
    path = F.regexp_extract("_rest", r"^[^/?#]*([^?#]*)", 1)
    return kept.withColumn("_rest", rest).select(*kept.columns, F.translate(raw, upper, upper.lower()).alias("host"), path.alias("path"))


def fitting_rule(rules: dict[str, str]) -> Column:
    """The longest ``host/path`` rule that fits ``host`` or a domain above it and the start of ``path``, or null."""
    found = F.when(F.lit(False), F.lit(""))
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        host, slash, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(slash + path)
        found = found.when(fits, F.lit(rule))
    return found


@dataclass
class UrlModel:
    """Word counts for splitting hosts, and per word how much likelier it is in an unwanted URL (as a logarithm).

    Both grow with the crawl, so they are tables: ``words`` has word and n, ``weights`` has token and weight.
    ``certain`` words are known to the splitter besides, each with a count of ``usual``. ``total`` sums all counts.
    """

    words: DataFrame
    certain: frozenset[str]
    usual: int
    total: int
    weights: DataFrame | None = None
    prior: float = 0.0


def split(name: str, words: dict[str, int], total: int) -> list[str]:
    """The cheapest way to cut a run of letters into words."""
    def cost(word: str) -> float:
        n = words.get(word)
        # an unknown string costs more with each letter, so known words win wherever they fit
        return log(total / n) if n else log(total) + 2.5 * len(word)

    best: list[tuple[float, int]] = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        best.append(min((best[start][0] + cost(name[start:end]), start) for start in range(max(0, end - LONGEST_WORD), end)))
    cuts, end = [], len(name)
    while end:
        start = best[end][1]
        cuts.append(name[start:end])
        end = start
    return cuts[::-1]


def host_names(host: str) -> list[str]:
    """The runs of letters in a host without its top-level domain."""
    return _PARTS.findall(host.rpartition(".")[0])


def host_tokens(hosts: DataFrame, model: UrlModel) -> DataFrame:
    """host and tokens, the words it is made of, for each of the different ``hosts`` that has any.

    Every piece of a host is looked up in the table of words, so each host is split by all words that can be in it.
    """
    certain, total = dict.fromkeys(model.certain, model.usual), model.total

    def pieces(batch: pd.Series) -> pd.Series:
        return batch.map(lambda host: list({name[i:k] for name in host_names(host) for i in range(len(name))
                                            for k in range(i + 1, min(len(name), i + LONGEST_WORD) + 1)}))

    def tokens(batch: pd.Series, known: pd.Series) -> pd.Series:
        return pd.Series([[w for name in host_names(host) for w in split(name, {**dict(words), **certain}, total)]
                          for host, words in zip(batch, known)], dtype=object)

    known = F.map_from_entries(F.collect_list(F.when(F.col("n").isNotNull(), F.struct("word", "n"))))
    return (hosts.select("host", F.explode(F.pandas_udf(pieces, "array<string>")("host")).alias("word"))
            .join(model.words, "word", "left").groupBy("host").agg(known.alias("known"))
            .select("host", F.pandas_udf(tokens, "array<string>")("host", "known").alias("tokens")))


def path_tokens(path: Column) -> Column:
    """The words of a path as they stand, marked with a slash."""
    return F.transform(F.regexp_extract_all(F.lower(path), F.lit("[a-z]+"), F.lit(0)), lambda w: F.concat(F.lit("/"), w))


def learn(pages: DataFrame, unwanted: frozenset[str] = UNWANTED) -> UrlModel:
    """Both models from every URL: word counts from names that stand alone, then naive Bayes on the split words.

    URLs whose host has an ``unwanted`` word are the examples to block, all others those to allow. The Spark driver
    gets only sums.
    """
    parts = with_parts(pages).select("host", "path")
    names = F.regexp_extract_all(F.concat_ws(" ", F.regexp_replace("host", r"\.[^.]*$", ""), F.lower("path")), F.lit("[a-z]+"), F.lit(0))
    certain = unwanted | COMMON
    counts = dict.fromkeys(certain, 1)

    @F.pandas_udf("boolean")
    def compound(words: pd.Series) -> pd.Series:
        return words.map(lambda w: certain.issuperset(split(w, counts, len(counts) + 1))).astype(bool)

    # a name made of nothing but certain words is no word itself, however often it occurs
    words = written(parts.select(F.explode(names).alias("word")).where(F.length("word") <= LONGEST_WORD)
                    .groupBy("word").agg(F.count("*").alias("n")).where(F.col("word").isin(*certain) | ~compound("word")), "url-words")
    usual = words.agg(F.max("n")).first()[0] or 1
    words = words.where(~F.col("word").isin(*certain))
    total = (words.agg(F.sum("n")).first()[0] or 0) + usual * len(certain) + 1
    model = UrlModel(words, certain, usual, total)

    # the empty token stands for the URL itself
    seen = written(parts.select("host", F.explode(F.concat(F.array(F.lit("")), path_tokens(F.col("path")))).alias("token"))
                   .groupBy("host", "token").agg(F.count("*").alias("n")), "url-tokens")
    hosts = host_tokens(seen.where("token = ''"), model).withColumn("bad", F.arrays_overlap("tokens", F.array(*map(F.lit, sorted(unwanted)))))
    own = F.when(F.col("token") == "", F.concat(F.array("token"), F.coalesce("tokens", F.array().cast("array<string>")))).otherwise(F.array("token"))
    counted = written(seen.join(hosts, "host", "left").select(F.explode(own).alias("token"), "n", "bad").groupBy("token").agg(
        F.sum(F.when(F.col("bad"), F.col("n")).otherwise(0)).alias("bad"), F.sum(F.when(F.col("bad"), 0).otherwise(F.col("n"))).alias("good")),
        "url-token-counts")
    is_url = F.col("token") == ""
    sums = counted.groupBy(is_url.alias("urls")).agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"), F.count("*").alias("n")).collect()
    urls, found = ({r["urls"]: (r["bad"], r["good"], r["n"]) for r in sums}.get(k, (0, 0, 0)) for k in (True, False))
    bad, good = (found[i] + found[2] + 1 for i in (0, 1))
    weight = F.log((F.col("bad") + 1) / bad) - F.log((F.col("good") + 1) / good)
    # decimals add up to the same sum in any order
    model.weights = counted.where(~is_url).select("token", weight.cast("decimal(18,12)").alias("weight"))
    model.prior = log((urls[0] + 1) / (urls[1] + 1))
    return model


def judge(pages: DataFrame, rules: dict[str, str], model: UrlModel) -> DataFrame:
    """Adds host, path, rule, score (probability of being unwanted) and verdict (allow or block) in place of any such.

    The longest fitting rule decides; without one the model does, at a probability of one half. A URL without
    host and path has no words, so it is allowed unless most URLs are unwanted.
    """
    found = with_parts(pages.drop("rule", "score", "verdict"))

    def weighed(tokens: DataFrame, key: str) -> DataFrame:
        return (tokens.select(F.col(key).alias(f"_{key}"), F.explode("tokens").alias("token")).join(model.weights, "token")
                .groupBy(f"_{key}").agg(F.sum("weight").alias(f"_{key}_weight")))

    hosts = weighed(host_tokens(found.select("host").distinct(), model), "host")
    digest = F.unhex(F.sha2("path", 256))  # paths can be long, and the key is repeated for each word
    paths = weighed(found.select("path").distinct().select(digest.alias("path"), path_tokens(F.col("path")).alias("tokens")), "path")
    z = F.lit(model.prior) + sum(F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in ("_host_weight", "_path_weight"))
    score = 1 / (1 + F.exp(-F.greatest(F.lit(-30.0), F.least(F.lit(30.0), z))))
    verdicts = F.when(F.lit(False), F.lit(""))
    for rule, verdict in rules.items():
        verdicts = verdicts.when(F.col("rule") == rule, F.lit(verdict))
    return (found.join(hosts, F.col("host") == F.col("_host"), "left").join(paths, digest == F.col("_path"), "left")
            .select(*found.columns, fitting_rule(rules).alias("rule"), score.alias("score"))
            .withColumn("verdict", F.coalesce(verdicts, F.when(F.col("score") >= 0.5, "block").otherwise("allow"))))

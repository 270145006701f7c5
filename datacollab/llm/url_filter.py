"""URL filter: rules first, then character models of accepted and rejected URLs.

URLs that a rule decides are the examples.  Two variable-order Markov models
of characters, one of the allowed examples and one of the blocked ones, score
the rest: the log-likelihood difference per character, compared with a
threshold that is set on examples held out of the models.  Only DataFrame
functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from datacollab.llm.lookup import lookup
from datacollab.session import materialize
from datacollab.sources.tables import read_table

RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
ORDER = 5  # characters in the longest gram: four of context and the next one
ALPHABET = 256  # spread of the model that knows no character yet
START, END = "\x02", "\x03"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for NULL and without ``://``."""
    mark = F.instr(url, "://")
    rest = F.coalesce(F.when(mark > 0, F.substr(url, mark + 3)), F.lit(""))
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    return F.translate(host, UPPER, LOWER), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule whose domain holds the host and whose path begins the path."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):  # the longest is tested first
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _grams(urls: DataFrame) -> DataFrame:
    """One row per character of host and path and for their end: the character after its context."""
    text = F.concat(F.lit(START * (ORDER - 1)), "host", "path", F.lit(END))
    places = F.explode(F.sequence(F.lit(1), F.length("_text") - ORDER + 1))
    return urls.withColumn("_text", text).withColumn("_at", places).withColumn(
        "gram", F.substr("_text", F.col("_at"), F.lit(ORDER))).drop("_text", "_at")


def _levels(grams: DataFrame) -> DataFrame:
    """Each gram with its shorter contexts, down to none: ``context, next``."""
    return grams.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(ORDER - 1)))).withColumn(
        "context", F.substr("gram", F.lit(ORDER) - F.col("level"), F.col("level"))).withColumn(
        "next", F.substr("gram", F.lit(ORDER), F.lit(1)))


def gram_ratios(examples: DataFrame, wanted: DataFrame) -> DataFrame:
    """``log P(next | context)`` of the allowed less that of the blocked URLs.

    ``examples``: gram, allowed, blocked (counts).  ``wanted``: distinct grams.
    Witten-Bell smoothing mixes each context's estimate with that of the next
    shorter one; the shortest is mixed with an even spread.
    """
    seen = _levels(examples).groupBy("context", "next").agg(
        F.sum("allowed").alias("allowed"), F.sum("blocked").alias("blocked"))
    contexts = seen.groupBy("context").agg(
        F.map_from_entries(F.collect_list(F.struct("next", F.struct("allowed", "blocked")))).alias("counts"),
        F.sum("allowed").alias("all_allowed"), F.sum("blocked").alias("all_blocked"),
        F.count_if(F.col("allowed") > 0).alias("kinds_allowed"), F.count_if(F.col("blocked") > 0).alias("kinds_blocked"))
    # Every gram asks for the empty context, so its one row goes to all tasks.
    levels, shortest = _levels(wanted), F.col("context") == ""
    found = levels.where(~shortest).join(contexts.where(~shortest), "context", "left").unionByName(
        levels.where(shortest).join(F.broadcast(contexts.where(shortest)), "context", "left"))
    steps = found.select(
        "gram", F.struct("level", F.try_element_at("counts", "next").alias("n"), "all_allowed", "all_blocked",
                         "kinds_allowed", "kinds_blocked").alias("step"))

    def probability(side: str) -> Column:
        def mix(shorter, step):
            kinds, total = step["kinds_" + side], step["all_" + side]
            mixed = (F.coalesce(step["n"][side], F.lit(0)) + kinds * shorter) / (total + kinds)
            return F.when(total > 0, mixed).otherwise(shorter)

        return F.aggregate("steps", F.lit(1.0 / ALPHABET), mix)

    steps = steps.groupBy("gram").agg(F.sort_array(F.collect_list("step")).alias("steps"))
    return steps.select("gram", (F.log(probability("allowed")) - F.log(probability("blocked"))).alias("ratio"))


def _threshold(scored: DataFrame, examples: DataFrame) -> float:
    """Where held-out allowed and blocked examples are equally many deviations away.

    Without held-out examples of one side it is zero, where both models find a URL
    equally likely; without any example of a side, all URLs get the other verdict.
    """
    got = {r.verdict: (r.mean, r.deviation or 0.0) for r in scored.groupBy("verdict").agg(
        F.avg("score").alias("mean"), F.stddev_pop("score").alias("deviation")).collect()}
    learnt = examples.agg(F.max(F.col("allowed") > 0).alias("allow"), F.max(F.col("blocked") > 0).alias("block")).first()
    if "block" not in got and not learnt.block:
        return float("-inf")
    if "allow" not in got and not learnt.allow:
        return float("inf")
    if len(got) < 2:
        return 0.0
    (up, wide), (down, narrow) = got["allow"], got["block"]
    return (up + down) / 2 if wide + narrow == 0 else (up * narrow + down * wide) / (wide + narrow)


def judge_urls(pages: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """Allows or blocks every URL.

    Returns ``page_id, host, path, rule, verdict, score``, one row per input
    row.  ``rule`` and ``score`` are NULL where they did not decide.  NULL
    URLs and URLs without ``://`` have an empty host and path and are scored
    as such.  If the rules only give examples of one verdict, the others get
    that verdict; without any example all are allowed.  Repeated and NULL page
    ids are judged row by row; other columns are ignored.
    """
    host, path = url_parts(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    verdict = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])
    urls = urls.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules)).withColumn(
        "verdict", F.try_element_at(verdict, "rule"))
    # Rows are told apart by a number of their own; written, so that it stays the same.
    urls = materialize(urls.withColumn("row", F.monotonically_increasing_id()), "urls")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("page_id").cast("string")), F.lit(5)) == 0, F.lit(False))
    grams = materialize(_grams(urls.withColumn("held_out", held_out & F.col("verdict").isNotNull())).groupBy("gram").agg(
        F.count_if((F.col("verdict") == "allow") & ~F.col("held_out")).alias("allowed"),
        F.count_if((F.col("verdict") == "block") & ~F.col("held_out")).alias("blocked"),
        F.count_if(F.col("verdict").isNull() | F.col("held_out")).alias("asked")), "url-grams")
    ratios = materialize(gram_ratios(grams.where("allowed + blocked > 0"), grams.where("asked > 0").select("gram"))
                         .join(grams.select("gram", "asked"), "gram"), "gram-ratios")
    asked = urls.where(F.col("verdict").isNull() | held_out)
    scores = materialize(lookup(_grams(asked).select("row", "verdict", "gram"), ratios, ["gram"], "asked")
                         .groupBy("row", "verdict").agg(F.avg("ratio").alias("score")), "url-scores")
    threshold = _threshold(scores.where("verdict IS NOT NULL"), grams)
    judged = urls.join(scores.where("verdict IS NULL").select("row", "score"), "row", "left")
    by_score = F.when(F.col("score") >= threshold, "allow").otherwise("block")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("verdict", by_score).alias("verdict"), "score")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdicts on every URL of the ``pages`` table."""
    return judge_urls(read_table(spark, root, "pages"))

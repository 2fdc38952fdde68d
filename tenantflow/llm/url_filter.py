"""URL filter: rules for hosts and paths, and a pair of character language models for the rest.

Two smoothed variable-order Markov models, one of accepted and one of rejected URLs, give each
character's probability after the five before it, mixed with that after fewer and with chance as far
as longer contexts are rare (Witten-Bell). They tell all characters apart, and their table grows with
the URLs. The difference of their log-likelihoods, divided by the
length, is a URL's score. URLs decided by a rule train the models, but for a fifth: on that the
threshold is set, so that at most ``false_blocks`` of its accepted URLs fall below.

URLs that are null or have no ``://`` have an empty host and path. They, and all others without a
rule if there is nothing to learn from, are allowed. Repeated rows are judged alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantflow.llm.texts import stored

RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)
#: Characters of the longest grams: a character and those before it.
ORDER = 6
#: Stand before and after a URL, which can't hold them.
START, END = "\x02", "\x03"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A-Z lower-cased, and the path of a URL."""
    rest = F.when(F.instr(url, "://") > 0, url.substr(F.instr(url, "://") + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), UPPER, LOWER)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; both null if none does."""
    rule = verdict = F.lit(None).cast("string")
    for decision, text in sorted(rules, key=lambda r: len(r[1])):
        domain, slash, start = text.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    return rule, verdict


def log_ratios(counts: DataFrame) -> DataFrame:
    """``gram, ratio``: how much likelier its last character is after the others in accepted URLs.

    ``counts`` tells how often each gram occurs in ``allowed`` and ``blocked`` URLs. The model of
    each length is joined with that of the next shorter one. Grams take far more memory than their
    compressed files tell, so they are merged and not sent to all tasks.
    """
    kinds, gram = ("allowed", "blocked"), F.col("gram")
    chance = 1.0 / F.greatest(F.countDistinct(gram.substr(ORDER, 1)), F.lit(1))
    model = counts.agg(chance.alias("p_allowed")).select(F.lit("").alias("shorter"), "p_allowed", F.col("p_allowed").alias("p_blocked"))
    for size in range(1, ORDER + 1):
        own = counts.groupBy(gram.substr(ORDER - size + 1, size).alias("gram")).agg(*[F.sum(k).alias(k) for k in kinds])
        own = own.withColumns({"context": gram.substr(1, size - 1), "shorter": gram.substr(2, size - 1)})
        after = own.groupBy("context").agg(*[F.sum(k).alias(f"n_{k}") for k in kinds], *[F.count_if(F.col(k) > 0).alias(f"kinds_{k}") for k in kinds])
        mixed = [
            F.when(F.col(f"n_{k}") > 0, (F.col(k) + F.col(f"kinds_{k}") * F.col(f"p_{k}")) / (F.col(f"n_{k}") + F.col(f"kinds_{k}")))
            .otherwise(F.col(f"p_{k}")).alias(f"p_{k}")
            for k in kinds
        ]
        model = own.join(after.hint("merge"), "context").join(model.hint("merge"), "shorter").select(gram.alias("shorter"), *mixed)
    return model.select(F.col("shorter").alias("gram"), (F.log("p_allowed") - F.log("p_blocked")).alias("ratio"))


def judge_urls(pages: DataFrame, keep: list[str], url: str = "url", rules: tuple[tuple[str, str], ...] = RULES, false_blocks: float = 0.02) -> DataFrame:
    """The columns ``keep`` of all rows with ``host, path, rule, verdict, score``."""
    host, path = host_and_path(F.col(url))
    parts = pages.select(F.struct(*keep).alias("row"), host.alias("host"), path.alias("path"))
    rule, decided = rule_for(F.col("host"), F.col("path"), rules)
    urls = parts.select(
        "row", "host", "path", rule.alias("rule"), decided.alias("decided"),
        F.concat(F.lit(START * (ORDER - 1)), "host", "path", F.lit(END)).alias("symbols"),
        (F.pmod(F.xxhash64("host", "path"), F.lit(5)) == 0).alias("held_back"),
        F.monotonically_increasing_id().alias("id"),
    )
    urls = stored(urls, "urls")
    grams = urls.where("host <> '' OR path <> ''").select(
        "id", "decided", "held_back", F.explode(F.expr(f"transform(sequence(1, length(symbols) - {ORDER - 1}), i -> substr(symbols, i, {ORDER}))")).alias("gram")
    )
    learned = ~F.col("held_back")
    counts = grams.groupBy("gram").agg(
        F.count_if(learned & (F.col("decided") == "allow")).alias("allowed"),
        F.count_if(learned & (F.col("decided") == "block")).alias("blocked"),
    )
    model = log_ratios(stored(counts, "url-grams"))
    scores = grams.join(model.hint("merge"), "gram").groupBy("id").agg(F.avg("ratio").alias("score"))
    judged = stored(urls.join(scores.hint("merge"), "id", "left").drop("symbols", "id"), "url-scores")
    threshold = judged.where("held_back AND decided = 'allow'").agg(F.percentile_approx("score", false_blocks, 10_000)).first()[0]
    limit = F.least(F.lit(0.0), F.lit(0.0 if threshold is None else threshold))
    verdict = F.coalesce("decided", F.when(F.col("score") < limit, "block").otherwise("allow"))
    return judged.select("row.*", "host", "path", "rule", verdict.alias("verdict"), "score")

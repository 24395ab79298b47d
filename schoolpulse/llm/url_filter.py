"""URL filtering with host and path rules, and with rules mined from labelled pages.

:func:`apply_host_rules` applies a short list of block and allow rules.
:func:`mine_block_rules` finds words and combinations of URL words that mark
unwanted pages: those that enough unwanted pages hold, and whose presence predicts
the label with sufficient confidence and more often than chance. Words are counted
first, then pairs, and so on, as long as another word can make a better rule.
:func:`match_block_rules` finds the URLs that hold all words of some combination
through an inverted index, in which each rule is listed under its rarest word.

Everything runs as DataFrame operations inside the JVM.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schoolpulse.operators.components import cut_lineage


def url_host(url: Column) -> Column:
    """The host: after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    host = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """The path: from the end of the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    start = F.instr(url, "://")
    return F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise(F.lit(""))


def url_words(host: Column, path: Column) -> Column:
    """The distinct words of a URL that can occur in others: host labels and path words, no numbers."""
    words = F.split(F.lower(F.concat_ws("/", host, path)), r"[^\p{L}\p{N}-]+")
    return F.array_sort(F.array_distinct(F.filter(words, lambda w: ~w.rlike(r"^[\d-]*$"))))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null.

    ``rules`` maps ``host/path`` to a verdict. A rule fits its host and all
    subdomains if the URL's path starts with the rule's path.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        rule_host, slash, rest = rule.partition("/")
        fits = F.concat(F.lit("."), host).endswith("." + rule_host) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def mine_block_rules(labelled: DataFrame, min_pages: int = 2, min_confidence: float = 0.6, min_lift: float = 1.5) -> DataFrame:
    """Words and combinations of URL words that mark unwanted pages.

    ``labelled`` has ``words`` (distinct words per URL) and ``unwanted``
    (boolean; null counts as false). Returns ``words``, ``anchor`` (the rarest
    of them) and ``confidence``. No labelled row gives no rule.

    A rule needs ``min_pages`` unwanted pages, however large the table. A word
    that is a rule alone is in no combination. A combination is left out if some
    of its words are on the same pages as all of them, or on unwanted pages only:
    the rule of fewer words finds the same URLs and more, with no less
    confidence. So pages that share many words don't give a rule for every
    subset of them, and no URL is judged otherwise than by all combinations.
    """
    unwanted = F.coalesce("unwanted", F.lit(False))
    sets = cut_lineage(labelled.where(F.col("words").isNotNull()).groupBy("words").agg(
        F.count("*").alias("n"), F.count_if(unwanted).alias("bad")), "url_rules")
    total, bad = sets.agg(F.sum("n"), F.sum("bad")).first()
    if not bad:
        return sets.select("words", F.lit("").alias("anchor"), F.lit(0.0).alias("confidence")).limit(0)
    confidence = F.col("bad") / F.col("n")
    telling = (F.col("bad") >= min_pages) & (confidence >= min_confidence) & (confidence >= min_lift * bad / total)

    # Stored, so that a join can split the partition of a word that most URLs hold.
    words = cut_lineage(
        sets.select(F.explode("words").alias("word"), "n", "bad").groupBy("word").agg(
            F.sum("n").alias("n"), F.sum("bad").alias("bad")).where(F.col("bad") >= min_pages), "url_rules")
    found = words.where(telling).select(F.array("word").alias("held"), "n", "bad")
    others = words.where(~telling).select("word", F.struct(F.col("n").alias("pages"), "word").alias("item"))
    rarest_first = F.array_sort(F.collect_list("item"))["word"]
    sets = sets.withColumn("word", F.explode("words")).join(others, "word").groupBy("words", "n", "bad").agg(
        rarest_first.alias("rest"))

    # Each round adds a word to the combinations that can still become better rules.
    grown = cut_lineage(_one_word_longer(sets.select(F.array().cast("array<string>").alias("held"), "rest", "n", "bad")), "url_rules")
    shorter = others.select(F.array("word").alias("held"), F.col("item.pages").alias("pages"))
    while not shorter.isEmpty():
        longer = _one_word_longer(grown)
        counted = longer.groupBy("held").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).where(F.col("bad") >= min_pages)
        counted = cut_lineage(_rarer_than_parts(counted, shorter), "url_rules")
        found = found.union(counted.where(telling))
        shorter = counted.where("n > bad").select("held", F.col("n").alias("pages"))
        grown = cut_lineage(longer.where(F.size("rest") > 0).join(shorter, "held", "left_semi"), "url_rules")
    return cut_lineage(found.select(F.array_sort("held").alias("words"), F.col("held")[0].alias("anchor"),
                                    confidence.alias("confidence")), "url_rules")


def _one_word_longer(grown: DataFrame) -> DataFrame:
    """Each combination ``held`` with each word of ``rest`` added, and the words after that one as the new ``rest``."""
    return grown.select("held", "rest", "n", "bad", F.posexplode("rest").alias("place", "word")).select(
        F.concat("held", F.array("word")).alias("held"),
        F.slice("rest", F.col("place") + 2, F.size("rest")).alias("rest"), "n", "bad")


def _rarer_than_parts(counted: DataFrame, shorter: DataFrame) -> DataFrame:
    """The combinations that are in ``shorter`` without any one of their words, and there on more pages each time."""
    parts = F.transform("held", lambda _, i: F.concat(
        F.slice("held", F.lit(1), i), F.slice("held", i + 2, F.size("held"))))
    return (counted.select("held", "n", "bad", F.explode(parts).alias("part"))
            .join(shorter.withColumnRenamed("held", "part"), "part").groupBy("held", "n", "bad")
            .agg(F.count("*").alias("parts"), F.min("pages").alias("pages"))
            .where((F.col("parts") == F.size("held")) & (F.col("n") < F.col("pages"))).select("held", "n", "bad"))


def match_block_rules(word_sets: DataFrame, rules: DataFrame) -> DataFrame:
    """The distinct ``words`` arrays that hold every word of some rule, with the best ``confidence``."""
    index = rules.select("anchor", F.col("words").alias("needed"), "confidence")
    return (word_sets.select("words").distinct()
            .withColumn("anchor", F.explode("words")).join(index, "anchor")
            .where(F.size(F.array_except("needed", "words")) == 0)
            .groupBy("words").agg(F.max("confidence").alias("confidence")))


def filter_urls(pages: DataFrame, labels: DataFrame, rules: dict[str, str], **mining: float) -> DataFrame:
    """Judge every page: the longest fitting host rule decides, else the mined rules.

    ``pages`` has ``page_id`` and ``url``; ``labels`` has ``page_id`` and
    ``unwanted``. Returns ``page_id, host, path, rule, verdict, confidence``, a
    row for each row of ``pages``. A URL that is null or has no ``://`` has an
    empty host and path, fits no rule and is allowed. Labels of null or unknown
    pages are ignored.
    """
    judged = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    judged = judged.withColumns({"host": F.coalesce("host", F.lit("")), "path": F.coalesce("path", F.lit(""))})
    judged = judged.withColumn("words", url_words(F.col("host"), F.col("path")))
    mined = mine_block_rules(judged.join(labels.select("page_id", "unwanted"), "page_id"), **mining)
    blocked = cut_lineage(match_block_rules(judged, mined), "url_rules")
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    verdicts = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]) if rules else F.lit(None)
    by_rule = verdicts[F.col("rule")] if rules else F.lit(None).cast("string")
    return judged.join(blocked, "words", "left").withColumn("rule", rule).select(
        "page_id", "host", "path", "rule",
        F.coalesce(by_rule, F.when(F.col("confidence").isNotNull(), "block").otherwise("allow")).alias("verdict"),
        "confidence")

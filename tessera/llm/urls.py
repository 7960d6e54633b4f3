"""Allow and block lists of web addresses, matched by host and path prefix.

Every listed address is stored under a canonical key: its host and its path up
to the last slash. A page's address can only fit a list entry whose key is one
of its own host suffixes with one of its own path prefixes. These candidates are
tested against a blocked Bloom filter of the listed keys (one 64-bit word per
block, four bits per key), which lets few others through; an exact join with
the list removes the false positives. The filter has a fixed largest size, so
it can be handed to every task however long the list is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.joins import salted_join

KEYS_PER_WORD = 4
# Largest filter: 2^17 words of 8 bytes, 1 MB. A longer list lets more candidates through to the exact join.
MOST_WORDS = 1 << 17

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (ASCII lower case) and path of an address; both empty if it is null or has no ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring_index(F.substring(url, F.instr(url, "://") + 3, F.length(url)), "#", 1))
    rest = F.substring_index(rest, "?", 1)
    host = F.substring_index(rest, "/", 1)
    path = F.substring(rest, F.length(host) + 1, F.length(rest))
    return F.coalesce(F.translate(host, UPPER, UPPER.lower()), F.lit("")), F.coalesce(path, F.lit(""))


def _folder(path: Column) -> Column:
    """The path up to and including its last slash."""
    return F.regexp_extract(path, "(?s)^(.*/)?", 0)


def _word_and_bits(host: Column, folder: Column, words: int) -> tuple[Column, Column]:
    """Block of a key in a filter of ``words`` words and the bits that stand for it there."""
    key = F.xxhash64(host, folder)
    one = F.lit(1).cast("bigint")
    bits = F.lit(0).cast("bigint")
    for at in range(4):
        place = F.shiftright(key, 6 * at).bitwiseAND(F.lit(63)).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", one, place))
    return F.pmod(F.shiftrightunsigned(key, 24), F.lit(words)).cast("int"), bits


def bloom_filter(keys: DataFrame, words: int) -> DataFrame:
    """One row with ``filter``, an array of ``words`` bigints, for keys with columns host and folder."""
    word, bits = _word_and_bits(F.col("host"), F.col("folder"), words)
    filled = keys.select(word.alias("word"), bits.alias("bits")).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    every = keys.sparkSession.range(words).select(F.col("id").cast("int").alias("word"))
    whole = every.join(filled, "word", "left").select("word", F.coalesce("bits", F.lit(0)).alias("bits"))
    listed = F.array_sort(F.collect_list(F.struct("word", "bits")))
    return whole.agg(F.transform(listed, lambda x: x["bits"]).alias("filter"))


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """(url, rule, verdict) of the longest rule that fits each distinct url; urls that fit none are absent.

    ``rules`` has host, path and verdict. A rule fits its host and all
    subdomains if the url's path starts with the rule's. Between equally long
    rules the one with the longer host wins, then ``block`` over ``allow``.
    Rules with a null host or path fit nothing.
    """
    listed = rules.where("host IS NOT NULL AND path IS NOT NULL").select(
        F.translate("host", UPPER, UPPER.lower()).alias("host"),
        _folder(F.col("path")).alias("folder"),
        F.col("path").alias("rule_path"),
        "verdict",
    )
    extent = listed.agg(
        F.count("*").alias("n"), F.max(F.length("folder")).alias("folder"), F.max(F.size(F.split("host", "\\."))).alias("labels")
    ).first()
    if not extent["n"]:
        return urls.select("url", F.lit("").alias("rule"), F.lit("").alias("verdict")).limit(0)
    words = 64
    while words < MOST_WORDS and words * KEYS_PER_WORD < extent["n"]:
        words *= 2

    host, path = host_and_path(F.col("url"))
    parsed = urls.select("url").where("url IS NOT NULL").distinct().select("url", host.alias("page_host"), path.alias("path"))
    # Suffixes and prefixes longer than any listed one cannot match.
    labels = F.split("page_host", "\\.")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.least(F.size(labels), F.lit(extent["labels"]))),
        lambda n: F.array_join(F.slice(labels, -n, n), "."),
    )
    parts = F.split(F.substring("path", 1, extent["folder"]), "/")
    prefixes = F.transform(
        F.sequence(F.lit(0), F.size(parts) - 1),
        lambda n: F.when(n == 0, F.lit("")).otherwise(F.concat(F.array_join(F.slice(parts, 1, n), "/"), F.lit("/"))),
    )
    candidates = parsed.select("url", "path", F.explode(suffixes).alias("host"), prefixes.alias("prefixes"))
    candidates = candidates.select("url", "path", "host", F.explode("prefixes").alias("folder"))
    word, bits = _word_and_bits(F.col("host"), F.col("folder"), words)
    stored = F.get(bloom_filter(listed, words).scalar(), word)
    possible = candidates.where(stored.bitwiseAND(bits) == bits)

    hits = possible.join(listed, ["host", "folder"]).where(F.startswith("path", "rule_path"))
    rule = F.concat("host", "rule_path")
    order = F.struct(F.length(rule), F.length("host"), F.col("verdict"), rule.alias("rule"))
    return hits.groupBy("url").agg(F.max(order).alias("best")).select("url", "best.rule", "best.verdict")


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """``pages`` with host, path, rule and verdict of their ``url``.

    ``verdict`` is that of the longest fitting rule, or ``otherwise`` when none
    fits (an address that is not listed); ``rule`` is then null. Input columns
    with these names are replaced. Repeated urls are judged once; pages without a
    url, or with a very common one, are spread over several tasks.
    """
    host, path = host_and_path(F.col("url"))
    kept = pages.drop("host", "path", "rule", "verdict")
    matched = match_rules(kept.select("url"), rules)
    return salted_join(kept, matched, "url", "left").select(
        *kept.columns,
        host.alias("host"),
        path.alias("path"),
        "rule",
        F.coalesce("verdict", F.lit(otherwise)).alias("verdict"),
    )

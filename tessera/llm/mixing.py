"""Mixing of document sources to temperature-adjusted weights.

A source's weight is its share of all tokens raised to an exponent between 0
(all sources equal) and 1 (as they are), normalised. The exponent is bisected
until the mix meets a limit on how often a source may be repeated, or a target
entropy. The weights are then realised exactly: each source is read in passes,
every pass in a new permutation of the source's blocks of documents, until its
share of the token budget is used up, and the passes of all sources are spread
evenly over the output, so every stretch of it holds the target mix.

Token sums are built per source and per block, with about as many blocks in a
source as a block has documents. No task orders a whole source, however large.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import RunFolder

# Exponents tried in one pass over the sources; each pass narrows the bracket by this factor.
TRIALS = 16
PASSES = 6


@dataclass(frozen=True)
class Mix:
    """The exponent found, and what it leads to: budget in tokens, repetition of the most repeated source, entropy in nats."""

    exponent: float
    budget: float
    repeats: float
    entropy: float


def estimated_tokens(text: Column) -> Column:
    """About as many tokens as a text has, at least 1, in any script and however its words are parted.

    Every digit counts as one token and every other byte that is not blank as
    0.43. Null texts count as empty.
    """
    solid = F.regexp_replace(F.coalesce(text, F.lit("")), r"[\s\p{Z}]+", "")
    others = F.octet_length(F.regexp_replace(solid, r"\p{Nd}+", ""))
    digits = F.length(solid) - F.length(F.regexp_replace(solid, r"\p{Nd}+", ""))
    return F.greatest(F.round(others * 0.43 + digits), F.lit(1)).cast("bigint")


def _tried(sources: DataFrame, exponents: list[float], budget: float | None) -> list[Mix]:
    """What each exponent leads to, from one pass over (tokens, share) rows."""
    columns = []
    for at, exponent in enumerate(exponents):
        power = F.pow("share", F.lit(exponent))
        columns += [
            F.sum(power).alias(f"total{at}"),
            F.sum(power * F.log("share")).alias(f"logs{at}"),
            F.max(power / F.col("tokens")).alias(f"most{at}"),
            F.min(power / F.col("tokens")).alias(f"least{at}"),
        ]
    row = sources.agg(*columns).first()
    found = []
    for at, exponent in enumerate(exponents):
        total = row[f"total{at}"]
        tokens = budget or total / row[f"least{at}"]
        entropy = math.log(total) - exponent * row[f"logs{at}"] / total
        found.append(Mix(exponent, tokens, tokens * row[f"most{at}"] / total, entropy))
    return found


def find_mix(
    sources: DataFrame, most_repeats: float | None = None, entropy: float | None = None, budget: float | None = None
) -> Mix:
    """Bisect the exponent over ``sources`` (tokens, share), each with at least one token.

    With ``most_repeats`` the result is the most even mix in which no source is
    read more often than that; with ``entropy`` (nats) the mix closest to the
    natural one that reaches it. If no exponent does, the nearest end of [0, 1]
    is taken. Without ``budget`` the budget is the smallest one at which every
    document is read at least once. Each pass over the sources tries several
    exponents at once.
    """
    if (most_repeats is None) == (entropy is None):
        raise ValueError("give either most_repeats or entropy")
    low, high = 0.0, 1.0  # low: too even for the limit on repeats, or even enough for the entropy
    even, natural = _tried(sources, [low, high], budget)
    wanted = (lambda m: m.repeats <= most_repeats) if entropy is None else (lambda m: m.entropy < entropy)
    # Repeats and entropy both fall as the exponent grows, so ``wanted`` holds from some exponent on.
    if wanted(even):
        return even
    if not wanted(natural):
        return natural
    below, above = even, natural
    for _ in range(PASSES):
        step = (above.exponent - below.exponent) / (TRIALS + 1)
        for mix in _tried(sources, [below.exponent + step * (i + 1) for i in range(TRIALS)], budget):
            if wanted(mix):
                above = mix
                break
            below = mix
    return above if entropy is None else below


def mix_sources(
    docs: DataFrame,
    most_repeats: float | None = 2.0,
    entropy: float | None = None,
    budget: float | None = None,
    tokens: Column | None = None,
    block_tokens: int = 1_000_000,
    seed: int = 0,
) -> DataFrame:
    """``docs`` repeated or cut to the target weights, with ``tokens``, ``pass``, ``block`` and ``place``.

    ``pass`` counts the readings of a document from 0. ``block`` is the stretch
    of about ``block_tokens`` output tokens a row belongs to and ``place``, from
    0 to 1, its position in the whole output; write the rows in that order to
    train on the mix. Each source gets its share of the budget to within one
    document. Every document counts as at least one token. Documents without a
    source form a source of their own. Input columns with the new names are
    replaced, all others come through unchanged. An empty table gives no rows.
    """
    run = RunFolder(docs.sparkSession, "mixing")
    kept = [c for c in docs.columns if c not in ("tokens", "pass", "block", "place")]
    size = F.greatest(F.coalesce(tokens if tokens is not None else estimated_tokens(F.col("text")), F.lit(1)), F.lit(1))
    # Written once, so that texts are read and counted once. The document itself is one column apart from all others.
    rows = run.write(
        docs.select(
            F.struct(*kept).alias("document"),
            "source",
            size.cast("bigint").alias("tokens"),
            F.xxhash64(F.lit(seed), "doc_id", "text").alias("key"),
        ),
        "documents",
    )

    totals = rows.groupBy("source").agg(F.sum("tokens").alias("total"), F.count("*").alias("documents"))
    totals = run.write(totals, "totals")
    everything = totals.agg(F.sum("total")).first()[0]
    if not everything:
        return rows.select("document.*", "tokens", F.lit(0).alias("pass"), F.lit(0).cast("bigint").alias("block"), F.lit(0.0).alias("place"))
    shares = totals.select(F.col("total").alias("tokens"), (F.col("total") / everything).alias("share"))
    mix = find_mix(shares, most_repeats, entropy, budget)
    power = F.pow(F.col("total") / everything, F.lit(mix.exponent))
    scale = totals.agg(F.sum(power)).first()[0]
    # Readings of each source: its part of the budget in units of its own tokens.
    sources = run.write(
        totals.select(
            F.col("source").alias("of"),
            "total",
            F.ceil(F.sqrt("documents")).cast("int").alias("parts"),
            (power / scale * mix.budget / F.col("total")).alias("readings"),
        ),
        "sources",
    )

    # Spark broadcasts the source table when its written size allows it, and otherwise splits large sources.
    dealt = rows.join(sources, F.col("source").eqNullSafe(F.col("of")))
    dealt = dealt.withColumn("part", F.pmod("key", F.col("parts")).cast("int")).withColumn("order", F.xxhash64("key"))

    parts = dealt.groupBy("of", "part", "total", "readings").agg(F.sum("tokens").alias("part_tokens"))
    last = F.greatest(F.ceil(F.col("readings") - 1e-9), F.lit(1)).cast("int") - 1
    parts = parts.withColumn("pass", F.explode(F.sequence(F.lit(0), last)))
    shuffled = Window.partitionBy("of", "pass").orderBy(F.xxhash64(F.lit(seed), "part", "pass"), "part")
    before = F.coalesce(F.sum("part_tokens").over(shuffled.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.withColumn("part_start", before)
    visits = parts.groupBy("of", "part").agg(F.collect_list(F.struct("pass", "part_start")).alias("visits"))
    visits = run.write(visits.select(F.col("of").alias("visited"), F.col("part").alias("visited_part"), "visits"), "visits")

    inside = Window.partitionBy("of", "part").orderBy("order", "key").rowsBetween(Window.unboundedPreceding, -1)
    placed = dealt.withColumn("inside", F.coalesce(F.sum("tokens").over(inside), F.lit(0)))
    placed = placed.join(visits, F.col("of").eqNullSafe(F.col("visited")) & (F.col("part") == F.col("visited_part")))
    placed = placed.withColumn("visit", F.explode("visits"))
    start = F.col("visit.pass") + (F.col("visit.part_start") + F.col("inside")) / F.col("total")
    half = F.col("tokens") / F.col("total") / 2
    placed = placed.withColumn("start", start).where(F.col("start") + half < F.col("readings") + 1e-9)
    place = F.least(F.col("start") / F.col("readings"), F.lit(1.0))
    blocks = max(1, round(mix.budget / block_tokens))
    return placed.select(
        "document.*",
        "tokens",
        F.col("visit.pass").alias("pass"),
        F.least(F.floor(place * blocks), F.lit(blocks - 1)).cast("bigint").alias("block"),
        place.alias("place"),
    )

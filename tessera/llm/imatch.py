"""I-Match document fingerprints over randomised lexicons.

A document is described by its distinct terms, without the words that very many
texts have. Rare terms stay, misspelt words and unique ids among them: in a large
corpus many terms share a counted slot, so its count does not show that one of
them is rare, and a changed word touches two subsets at most.

The lexicon is dealt at random into subsets, and each subset gives one hash of
the sorted terms that the document has in it. An edit changes only the hashes of
the subsets whose terms it touches, so the likeness of two documents is the Dice
coefficient of their subset hashes.

Subsets are thin for long texts and thick for short ones: with n terms in the
band, the lexicon is dealt into 2^level subsets of about one of the document's
terms in two, of which the first ``SUBSETS`` are hashed. Two neighbouring levels
are kept, so that documents of nearly equal length can always be compared.

Document frequencies cover the whole corpus. They are counted for a fixed number
of hashed term slots, so the lexicon fits a bit map of 32 KB however large the
corpus is. Everything here is built-in column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import RunFolder

SLOTS = 1 << 18
SUBSETS = 48
WORD_BITS = 64
# Share of a text's terms in the band from which on they describe it, and below which all its terms do.
LEAST_BAND = 0.25
FULL_BAND = 0.5
# Lowest bits of a hash: its level, and whether it is one over all terms.
LEVEL_BITS = 6
ALL_TERMS = 32


def term_hashes(text: Column) -> Column:
    """Hashes of the distinct lower-case words of a text; empty for a null text."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.transform(F.array_distinct(F.filter(words, lambda w: w != "")), lambda w: F.xxhash64(w))


def _slot(term: Column) -> Column:
    return F.shiftrightunsigned(term, 46).cast("int")  # the top 18 bits number the slots


def lexicon(docs: DataFrame, text_col: str = "text", least_idf: float = 2.5) -> list[int]:
    """Bit map of the term slots whose inverse document frequency is at least ``least_idf``, as signed 64-bit words.

    The inverse document frequency is ln(texts / texts with the term). Texts with
    the same terms in the same order count once, however many copies there are.
    """
    texts = docs.select(F.array_distinct(F.transform(term_hashes(F.col(text_col)), _slot)).alias("slots")).distinct()
    # One slot more than the lexicon has counts the texts.
    slots = texts.select(F.explode(F.concat("slots", F.array(F.lit(SLOTS)))).alias("slot"))
    seen = RunFolder(docs.sparkSession, "lexicon").write(slots.groupBy("slot").agg(F.count("*").alias("n")), "seen")
    everything = seen.where(F.col("slot") == SLOTS).agg(F.sum("n")).first()[0] or 0
    idf = F.log(F.lit(float(everything)) / F.col("n"))
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("slot").bitwiseAND(F.lit(WORD_BITS - 1)))
    kept = seen.where((F.col("slot") < SLOTS) & (idf >= least_idf))
    words = kept.groupBy(F.shiftright("slot", 6).alias("word")).agg(F.bit_or(bit).alias("bits"))
    listed = [0] * (SLOTS // WORD_BITS)
    for word, bits in words.collect():  # one row per word of the bit map at most
        listed[word] = bits
    return listed


def _subset(term: Column, level: Column) -> Column:
    """Number of the lexicon subset that a term belongs to at a level."""
    return term.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("bigint"), level) - 1)


def _marked(value: Column, mark: Column) -> Column:
    """40 bits of a hash with the mark below them."""
    return value.bitwiseAND(F.lit((1 << 40) - 1)) * (1 << LEVEL_BITS) + mark


def _subset_hashes(terms: Column, level: Column, kind: int) -> Column:
    """Hash of the sorted terms of each subset that occurs among ``terms``, packed with level and kind into a bigint."""

    def packed(number: Column) -> Column:
        own = F.sort_array(F.filter(terms, lambda t: _subset(t, level) == number))
        return _marked(F.xxhash64(own, level, number), level + kind)

    return F.transform(F.array_distinct(F.transform(terms, lambda t: _subset(t, level))), packed)


def _with_description(df: DataFrame, terms: str, name: str, kind: int) -> DataFrame:
    """``df`` with the subset hashes of a column of terms at its two levels."""
    # Steps are columns of their own, so that each is computed once.
    level = F.greatest(F.floor(F.log2(F.size(terms) * 2.0)), F.lit(0)).cast("int")
    df = df.withColumn("_level", F.when(F.size(terms) > 0, level).otherwise(0))
    hashed = lambda up: F.filter(terms, lambda t: _subset(t, F.col("_level") + up) < SUBSETS)
    df = df.withColumns({"_some": hashed(0), "_fewer": hashed(1)})
    made = [_subset_hashes(F.col(c), F.col("_level") + up, kind) for up, c in enumerate(("_some", "_fewer"))]
    return df.withColumn(name, F.concat(*made)).drop("_level", "_some", "_fewer")


def with_fingerprint(df: DataFrame, text_col: str, listed_slots: list[int], name: str = "fingerprint") -> DataFrame:
    """``df`` with the fingerprint of a text column, an array of bigints whose last six bits are their level and kind.

    Equal texts have equal fingerprints. The terms in the band describe a text if
    they are at least a quarter of its terms, and all its terms do if fewer than
    half are in the band. Between the two a text has both descriptions, so an
    edit that changes this share by less than a quarter leaves one in common.
    A text without terms is described by a hash of the whole text. Null texts
    count as empty.
    """
    # One constant of the plan, folded before it runs.
    table = F.split(F.lit(",".join(map(str, listed_slots))), ",").cast("array<bigint>")

    def listed(term: Column) -> Column:
        slot = _slot(term)
        word = F.get(table, F.shiftright(slot, 6))
        shifted = F.call_function("shiftrightunsigned", word, slot.bitwiseAND(F.lit(WORD_BITS - 1)))
        return shifted.bitwiseAND(F.lit(1).cast("bigint")) == 1

    df = df.withColumn("_all", term_hashes(F.col(text_col)))
    df = df.withColumn("_band", F.filter("_all", listed))
    none = F.array().cast("array<bigint>")
    band, every = F.size("_band"), F.size("_all")
    df = df.withColumns(
        {
            "_band": F.when(band >= every * LEAST_BAND, F.col("_band")).otherwise(none),
            "_all": F.when(band < every * FULL_BAND, F.col("_all")).otherwise(none),
        }
    )
    df = _with_description(df, "_band", "_by_band", 0)
    df = _with_description(df, "_all", "_by_all", ALL_TERMS)
    df = df.withColumn("_both", F.concat("_by_band", "_by_all"))
    alone = F.array(_marked(F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))), F.lit(0)))
    made = F.when(F.size("_both") > 0, F.sort_array("_both")).otherwise(alone)
    return df.withColumn(name, made).drop("_all", "_band", "_by_band", "_by_all", "_both")


def likeness(a: Column, b: Column) -> Column:
    """Dice coefficient (0 to 1) of two fingerprints over the levels and kinds that both have; 0 if they share none."""
    level = lambda x: x.bitwiseAND(F.lit((1 << LEVEL_BITS) - 1))
    levels = F.array_intersect(F.transform(a, level), F.transform(b, level))

    def compared(shared: Column) -> Column:
        mine = F.filter(a, lambda x: F.array_contains(shared, level(x)))
        other = F.filter(b, lambda x: F.array_contains(shared, level(x)))
        # Equal hashes have equal levels, so all common ones are among those compared.
        return 2.0 * F.size(F.array_intersect(a, b)) / (F.size(mine) + F.size(other))

    # As the only element of an array, the levels are found once and not for every hash.
    same = F.get(F.transform(F.filter(F.array(levels), lambda x: F.size(x) > 0), compared), F.lit(0))
    return F.when(a == b, F.lit(1.0)).otherwise(F.coalesce(same, F.lit(0.0)))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as one string of hexadecimal numbers."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lower(F.hex(x))), "-")

"""Filtered word count, per-occurrence word rows and a search index.

Tokenising, lower-casing and comma removal are JVM expressions; counting is a
``groupBy`` whose partial aggregation runs before the shuffle, so a very
frequent word is collapsed to one row per task before it moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.tokens import STOP_WORDS, is_kept, tokens, word


def word_occurrences(lines: DataFrame, text_col: str = "value", keep=(), stop_words=STOP_WORDS) -> DataFrame:
    """One row per kept token: ``keep`` columns, ``position`` among all tokens, and ``word``."""
    exploded = lines.select(*keep, F.posexplode(tokens(F.col(text_col))).alias("position", "token"))
    words = exploded.select(*keep, F.col("position").cast("int").alias("position"), word(F.col("token")).alias("word"))
    return words.where(is_kept(F.col("word"), stop_words))


def filtered_word_count(lines: DataFrame, text_col: str = "value", stop_words=STOP_WORDS) -> DataFrame:
    """(word, count) over all lines, stop words dropped."""
    words = lines.select(F.explode(tokens(F.col(text_col))).alias("token")).select(word(F.col("token")).alias("word"))
    return words.where(is_kept(F.col("word"), stop_words)).groupBy("word").agg(F.count("*").alias("count"))


def inverted_index(lines: DataFrame, text_col: str = "value", line_col: str = "line_no", stop_words=STOP_WORDS) -> DataFrame:
    """(word, lines, line_nos): the ascending numbers of the lines that contain each kept word.

    A line enters once per word. The list of a word is one value of the result,
    so a word found in nearly all lines needs a task that can hold their numbers.
    """
    kept = F.filter(F.transform(tokens(F.col(text_col)), word), lambda w: is_kept(w, stop_words))
    entries = lines.select(F.explode(F.array_distinct(kept)).alias("word"), F.col(line_col).alias("line"))
    found = entries.groupBy("word").agg(F.sort_array(F.collect_set("line")).alias("line_nos"))
    return found.select("word", F.size("line_nos").cast("bigint").alias("lines"), "line_nos")

"""Word tokens of text lines, as Spark column expressions and as plain Python.

A token is a maximal run of characters other than space, tab, line feed,
carriage return and form feed; other white space (vertical tab, no-break
space) belongs to the token. A word is a token lower-cased with the
locale-independent Unicode full mapping, with every comma removed. The word
count drops the stop words below; a token that was only commas becomes the
empty word and is counted.

The column expressions run inside the JVM; the Python functions give the same
words for code that runs in Python workers (user map functions).
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate tokens.
TOKEN_PATTERN = r"[^ \t\n\r\f]+"

# Words dropped by the filtered word count.
STOP_WORDS = ("the", "to")

_TOKEN_RE = re.compile(TOKEN_PATTERN)


def tokens(text: Column) -> Column:
    """Array of the tokens of ``text``, in order."""
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)


def word(token: Column) -> Column:
    """Lower-cased token with commas removed."""
    return F.replace(F.lower(token), F.lit(","), F.lit(""))


def is_kept(w: Column, stop_words=STOP_WORDS) -> Column:
    return ~w.isin(*stop_words)


def python_tokens(text: str | None) -> list[str]:
    return _TOKEN_RE.findall(text) if text else []


def python_word(token: str) -> str:
    return token.lower().replace(",", "")


def python_kept_words(text: str | None, stop_words=STOP_WORDS) -> list[tuple[int, str]]:
    """(position, word) for every kept token; positions count dropped tokens too."""
    out = []
    for pos, tok in enumerate(python_tokens(text)):
        w = python_word(tok)
        if w not in stop_words:
            out.append((pos, w))
    return out

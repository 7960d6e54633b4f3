"""Token ids of whole texts, quick for tokenizers that split texts into words first."""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from unicodedata import is_normalized

import numpy as np

# Words whose ids a task remembers, the first ones it meets. Results do not depend on it.
REMEMBERED_WORDS = 400_000
# Characters of text encoded at a time.
CHARS_AT_ONCE = 8_000_000

# Characters that end words and never begin a contraction.
PUNCTUATION = ".,;:!?#$%&*)"

# A text whose words are encoded alike alone and together if the tokenizer never merges across blanks.
PROBE = "Ab cd, ÄB\nab.  the The?! it's (a)."

# Words that show whether the model alone gives the ids of a word.
LETTERS = "the ab äöß éñçœ жизнь ελ 日本語"


def portions(texts: list[str | None]) -> Iterator[tuple[int, list[str]]]:
    """``texts`` in runs of bounded length, each with the place of its first text; nulls become empty."""
    begin, size = 0, 0
    for at, text in enumerate(texts):
        size += len(text or "")
        if size >= CHARS_AT_ONCE:
            yield begin, [t or "" for t in texts[begin : at + 1]]
            begin, size = at + 1, 0
    if begin < len(texts):
        yield begin, [t or "" for t in texts[begin:]]


class TextEncoder:
    """Token ids of texts as unsigned little-endian 32-bit numbers.

    If the tokenizer splits at blanks, each word is encoded once and its ids are
    remembered; upper and lower case share them if the tokenizer ignores case.
    Other tokenizers get whole texts.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core; threads would only take memory
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.specials = [token.content.lower() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {"": b""}
        whole = self._ids(PROBE)
        self.by_word = whole == b"".join(map(self._ids, PROBE.split())) and not any(c.isspace() for s in self.specials for c in s)
        self.ignores_case = whole == self._ids(PROBE.lower())
        self.characters = _ModelCharacters()
        self.direct = all(self._letters(w) == self._ids(w) for w in LETTERS.split())

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _folded(self, text: str) -> str:
        """``text`` in lower case where that cannot change its ids."""
        low = text.lower()
        if any(special in low for special in self.specials):
            return text
        # A final sigma depends on its neighbours, and a combined letter may exist in lower case alone.
        if text.isascii() or ("Σ" not in text and is_normalized("NFC", text) and is_normalized("NFC", low)):
            return low
        return text

    def _letters(self, word: str) -> bytes:
        """Ids of a lower-case word of letters, straight from the model."""
        return array("I", [token.id for token in self.tokenizer.model.tokenize(word.translate(self.characters))]).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text."""
        if not self.by_word:
            return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        if self.ignores_case:
            texts = map(self._folded, texts)
        split = [text.replace("\n", " ").split(" ") for text in texts]
        known = self.known
        new = set().union(*split).difference(known)
        # Punctuation after a letter starts a word of its own.
        ended = {}
        for word in new:
            if word[-1] in PUNCTUATION:
                stem = word.rstrip(PUNCTUATION)
                if stem[-1:].lower().isalpha():
                    ended[word] = (stem, word[len(stem) :])
        new.difference_update(ended)
        for parts in ended.values():
            new.update(parts)
        new.difference_update(known)
        plain = [w for w in new if w.isalpha() and w == w.lower() and is_normalized("NFC", w)] if self.direct else []
        found = {w: self._letters(w) for w in plain}
        others = list(new.difference(plain))
        encoded = self.tokenizer.encode_batch_fast(others, add_special_tokens=False)
        found.update((w, np.array(e.ids, "<u4").tobytes()) for w, e in zip(others, encoded))
        ids = lambda w: known[w] if w in known else found[w]
        found.update([(word, ids(stem) + ids(tail)) for word, (stem, tail) in ended.items()])
        if len(known) < REMEMBERED_WORDS:  # frequent words come early and stay
            known.update(found)
            found = known
        else:
            found = _Either(found, known)
        return [b"".join(map(found.__getitem__, words)) for words in split]


class _ModelCharacters(dict):
    """The characters that stand for a character's bytes in the vocabulary of a byte-level model."""

    def __missing__(self, code: int) -> str:
        from tokenizers.pre_tokenizers import ByteLevel

        shown = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(code))
        self[code] = "".join(part for part, _ in shown)
        return self[code]


class _Either(dict):
    """The words of one part of the texts, and beyond them the remembered ones."""

    def __init__(self, own: dict[str, bytes], known: dict[str, bytes]):
        super().__init__(own)
        self.known = known

    def __missing__(self, word: str) -> bytes:
        found = self[word] = self.known[word]
        return found

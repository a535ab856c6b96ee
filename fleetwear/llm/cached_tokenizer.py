"""Encoding of many texts by a vocabulary file, one distinct word at a time.

Both kinds of BPE vocabularies used here never join characters across the border between a word
and the white space after it. So a text's ids are those of its words in a row, and each task asks
the tokenizer only for words that are not known yet.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

# Words that are remembered; further ones are encoded for each block of texts.
MAX_WORDS = 1 << 20
# Longer words are encoded each time.
MAX_KEPT_CHARS = 200
# Texts whose new words are encoded in one call.
TEXTS_PER_CALL = 256
# Runs of letters that are encoded together.
RUNS_PER_TEXT = 1024
# A run of letters at the start of a word, up to a sign, digit or blank. Vocabularies that drop blanks
# never join it with what follows, so that the same letters are one word before any sign.
_RUN = r"[A-Za-zÀ-ÖØ-öø-ÿ]++(?![^\x00-@\[-`{-\x7f])"
_LETTERS = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]+")
# White space other than the blanks at which texts are cut; tokenizers disagree on some of it.
_UNUSUAL_BLANK = re.compile(r"[^\S \t\n\r]")


def vocabulary_file(name: str) -> str:
    """The path of a vocabulary file in the folder ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class CachedTokenizer:
    """Encodes texts without adding special tokens.

    ``keeps_blanks`` tells whether blanks are part of tokens, as in byte-level vocabularies, or
    dropped. With ``plain_specials`` the strings of special tokens inside texts are ordinary text.
    ``max_words`` bounds the memory for known words.
    """

    def __init__(self, path: str, keeps_blanks: bool, plain_specials: bool = False, max_words: int = MAX_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = plain_specials
        self.keeps_blanks = keeps_blanks
        self.max_words = max_words
        blank = r"[ \t\n\r]"
        self.cut = re.compile(rf"{blank}*[^ \t\n\r]+|{blank}+" if keeps_blanks else rf"{_RUN}|[^ \t\n\r]+").findall
        self.known: dict[str, bytes] = {}
        # Which tokens end a word; None for vocabularies that do not mark them.
        self.closing = None
        if suffix := self.tokenizer.model.end_of_word_suffix:
            self.closing = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)
            self.closing[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(suffix)]] = True

    def _parts(self, word: str) -> tuple[str, ...]:
        """Shorter words whose ids make up those of the word."""
        body = word[:-1]
        if self.keeps_blanks and word[-1] in ".,;:!?" and body.isascii() and body.lstrip(" ").isalpha():
            return body, word[-1]
        return (word,)

    def _encode_runs(self, runs: list[str]) -> Iterator[bytes]:
        """The ids of each run of letters, encoded as one text and parted where a token closes a word."""
        texts = [" ".join(runs[at : at + RUNS_PER_TEXT]) for at in range(0, len(runs), RUNS_PER_TEXT)]
        for text in texts:
            ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype=np.uint32)
            raw, start = ids.tobytes(), 0
            for end in (4 * np.flatnonzero(self.closing[ids]) + 4).tolist():
                yield raw[start:end]
                start = end

    def _learn(self, words: set[str]) -> list[str]:
        """Encode new words; returns those that are not kept for later texts."""
        # Looked up one by one: a difference of sets would go through all known words each time.
        new = [word for word in words if word not in self.known]
        parts = {word: self._parts(word) for word in new} if self.keeps_blanks else {}
        pieces = chain.from_iterable(parts.values()) if self.keeps_blanks else new
        unknown = {piece for piece in pieces if piece not in self.known}
        runs = [] if self.closing is None else list(filter(_LETTERS.fullmatch, unknown))
        others = list(unknown.difference(runs))
        self.known.update(zip(runs, self._encode_runs(runs), strict=True))
        for word, found in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            self.known[word] = array("I", found.ids).tobytes()
        for word, cut in parts.items():
            self.known[word] = b"".join(map(self.known.__getitem__, cut))
        if len(self.known) > self.max_words:
            return list(unknown.union(new))
        return [w for w in unknown.union(new) if len(w) > MAX_KEPT_CHARS]

    def _words(self, text: str) -> list[str]:
        return [text] if self.keeps_blanks and _UNUSUAL_BLANK.search(text) else self.cut(text)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as unsigned 32-bit numbers."""
        found = []
        for at in range(0, len(texts), TEXTS_PER_CALL):
            cut = [self._words(t) for t in texts[at : at + TEXTS_PER_CALL]]
            passing = self._learn(set().union(*cut))
            found += [b"".join(map(self.known.__getitem__, words)) for words in cut]
            for word in passing:
                del self.known[word]
        return found


@cache
def shared_tokenizer(path: str, keeps_blanks: bool, plain_specials: bool = False, max_words: int = MAX_WORDS) -> CachedTokenizer:
    """A tokenizer that the tasks of one Python worker use in turn, so that they share known words."""
    return CachedTokenizer(path, keeps_blanks, plain_specials, max_words)

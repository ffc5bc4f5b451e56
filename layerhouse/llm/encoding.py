"""Token ids of whole texts, with repeated words encoded once.

Most of a corpus is made of words seen before.  A text is cut at places where
the tokenizer never joins what stands left and right, each distinct cut is
encoded once per task process, and the ids of a text are put together from
the stored parts.
"""

from __future__ import annotations

import gc
import os
import re
from array import array
from collections.abc import Callable, Iterable
from functools import lru_cache

# Distinct parts kept by one task process, and the longest part kept (characters).
KEPT_PARTS, KEPT_CHARS = 500_000, 64

_SPACE_NOT_BEFORE_WORD = re.compile(r" (?!\S)")
_SPACE_BEFORE_WORD = re.compile(r" (?=\S)")

# Pieces that byte-level split patterns always part from their neighbours: runs of Latin-1 letters, runs of
# ASCII signs but the apostrophe, which may begin a contraction, and a lone line break before something visible.
_LETTERS, _SIGNS = "A-Za-zÀ-ÖØ-öø-ÿ", r"!-&(-/:-@\[-`{-~"
_PIECES = re.compile(rf"[{_LETTERS}]+|[{_SIGNS}]+|\n(?=[{_LETTERS}{_SIGNS}])")
_ONE_PIECE = re.compile(rf" ?(?:[{_LETTERS}]+|[{_SIGNS}]+)")

# Byte-level vocabularies write visible bytes as themselves and the others, in order, as characters from 256 on.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_CHARS = {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - _VISIBLE))}


def cut_before_words(text: str) -> list[str]:
    """Cut at every space that a visible character follows; the space belongs to what follows it.

    Byte-level split patterns start a new piece exactly there, whatever
    stands before, so both sides encode as they would alone.
    """
    if _SPACE_NOT_BEFORE_WORD.search(text):
        return _SPACE_BEFORE_WORD.split(text)
    return text.split(" ")


class Parts(dict):
    """Encoded parts of texts by the part, each encoded when first asked for.

    A part made of several pieces, such as a word with a comma, is put
    together from its pieces, so that a word is encoded once whatever stands
    around it.  Ids are 32-bit little-endian.  When full, the parts of the
    last round stay in ``older`` and come back when asked for, so frequent
    ones remain.
    """

    def __init__(self, encode: Callable[[str], Iterable[int]], before: str = "", kept: int = KEPT_PARTS,
                 inner: Parts | None = None, lower: bool = False):
        super().__init__()
        self.encode, self.before, self.kept, self.lower, self.older = encode, before, kept, lower, {}
        self.inner = self if inner is None else inner

    def __missing__(self, part: str) -> bytes:
        ids = self.older.get(part)
        if ids is None:
            pieces = _PIECES.findall(part)
            if len(pieces) > 1 and sum(map(len, pieces)) == len(part):
                ids = self[pieces[0]] + b"".join([self.inner[p] for p in pieces[1:]])
            elif self.lower and pieces == [part] and part != part.lower():
                ids = self[part.lower()]
            else:
                ids = array("I", self.encode(self.before + part)).tobytes()
        if len(part) <= KEPT_CHARS:
            if len(self) >= self.kept:
                self.older = dict(self)
                self.clear()
            self[part] = ids
        return ids


def text_encoder(encode: Callable[[str], Iterable[int]], keep_space: bool, kept: int = KEPT_PARTS,
                 lower: bool = False) -> Callable[[str], bytes]:
    """A function giving the ids of a whole text, put together from stored parts.

    With ``keep_space``, for byte-level tokenizers, a part after the first
    takes along the space before it.  Without it, the tokenizer must drop
    white space and never join across it.  ``lower`` tells that the tokenizer
    makes no difference between large and small letters.
    """
    first = Parts(encode, kept=kept, lower=lower)
    later = Parts(encode, " ", kept, first, lower) if keep_space else first

    def ids(text: str) -> bytes:
        cuts = cut_before_words(text) if keep_space else text.split(" ")
        return first[cuts[0]] + b"".join(map(later.__getitem__, cuts[1:]))

    return ids


@lru_cache(maxsize=1)
def file_encoder(path: str, keep_space: bool, kept: int = KEPT_PARTS) -> Callable[[str], bytes]:
    """The process's encoder for a byte-level ``tokenizers`` file; special strings in a text are ordinary text.

    Its stored parts stay for the tasks that follow in the process.  Steps that
    store much themselves call ``release_parts`` first.

    Such tokenizers part letters from punctuation, so single pieces go straight
    to the merges, without normalizing and splitting each of them again.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    merge = tokenizer.model.tokenize
    lower = tokenizer.normalizer is not None and tokenizer.normalizer.normalize_str("A") == "a"

    def encode(part: str) -> list[int]:
        if _ONE_PIECE.fullmatch(part) is None:
            return tokenizer.encode(part, add_special_tokens=False).ids
        if lower:
            part = part.lower()
        return [token.id for token in merge(part.encode().decode("latin-1").translate(_BYTE_CHARS))]

    return text_encoder(encode, keep_space, kept, lower)


def release_parts() -> None:
    """Free the parts that an earlier step has stored in this process."""
    if file_encoder.cache_info().currsize:
        file_encoder.cache_clear()
        gc.collect()  # stored parts refer to themselves

"""Byte-level byte-pair encoding by the last token of every prefix, and decoding.

Under a fixed merge order each byte string has one encoding, and so each of
its prefixes ends in one last token.  A token may follow another only if the
two, encoded together, stay as they are; a chain of tokens in which every
neighbouring pair may stand together is the encoding of its bytes.  So the
last token of a prefix is the one token ending there that may follow the last
token of the prefix before it.  Stored last tokens give the encoding of every
prefix at once, allow bytes to be appended without a fresh start, and let an
edit re-encode only until the old last tokens hold again.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerhouse.llm.batches import map_texts
from layerhouse.llm.encoding import text_encoder

# Pieces merged separately: contractions, words, numbers and signs with the space before them, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Pairs of tokens, and prefixes of words, whose answers are kept in one process.
KEPT_PAIRS, KEPT_PREFIXES = 300_000, 250_000

# Encoded parts of texts kept in one process.
KEPT_PARTS = 250_000

# Longest piece (bytes) whose prefixes are kept.
KEPT_BYTES = 48


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their merge ranks from a file of base64 tokens and numbers."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in f if line.strip())}


class PrefixEncoder:
    """Encodes byte strings under ``ranks``, where a token's id is its merge rank."""

    def __init__(self, ranks: dict[bytes, int]):
        self.tokens = {i: t for t, i in ranks.items()}
        # A token that its own bytes don't encode to is never made.
        self.ranks = {t: i for t, i in ranks.items() if len(t) == 1 or self._merge(t, ranks) == [i]}
        self.longest = max(map(len, self.ranks))
        # Every end of every token: its id, or none if it is no token itself.
        self.ends: dict[bytes, int | None] = dict.fromkeys(t[i:] for t in self.ranks for i in range(len(t)))
        self.ends.update(self.ranks)
        self.together: dict[tuple[int, int], bool] = {}
        self.prefixes: dict[bytes, int] = {}
        self._all = ranks

    @staticmethod
    def _merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
        """Merge neighbours, lowest rank first: the definition, used on single tokens and pairs."""
        parts = [piece[i:i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            rank, at = min((ranks.get(a + b, len(ranks) + 1), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank > len(ranks):
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [ranks[p] for p in parts]

    def may_follow(self, before: int, token: int) -> bool:
        known = self.together.get((before, token))
        if known is None:
            if len(self.together) >= KEPT_PAIRS:
                self.together.clear()
            known = self._merge(self.tokens[before] + self.tokens[token], self._all) == [before, token]
            self.together[before, token] = known
        return known

    def last_token(self, piece: bytes, end: int, last: list[int]) -> int:
        """The last token of ``piece[:end]``, given those of all shorter prefixes."""
        ends, together = self.ends, self.together
        for start in range(end - 1, -1, -1):
            part = piece[start:end]
            if part not in ends:
                break
            token = ends[part]
            if token is not None:
                if not start:
                    return token
                before = last[start - 1]
                if together.get((before, token)) or (before, token) not in together and self.may_follow(before, token):
                    return token
        raise ValueError(f"no token ends at byte {end}")

    def append(self, piece: bytes, last: list[int], more: bytes) -> tuple[bytes, list[int]]:
        """``piece + more`` and the last tokens of its prefixes; those already known stay."""
        piece, last = piece + more, list(last)
        for end in range(len(last) + 1, len(piece) + 1):
            last.append(self.last_token(piece, end, last))
        return piece, last

    def replace(self, piece: bytes, last: list[int], start: int, stop: int, new: bytes) -> tuple[bytes, list[int]]:
        """The piece with ``piece[start:stop]`` replaced by ``new``, re-encoded near the edit only.

        Once as many last tokens as the longest token has bytes equal the old
        ones, all later ones do too.
        """
        edited, shift = piece[:start] + new + piece[stop:], len(new) - (stop - start)
        made, same = last[:start], 0
        for end in range(start + 1, len(edited) + 1):
            if same >= self.longest:
                return edited, made + last[end - 1 - shift:]
            made.append(self.last_token(edited, end, made))
            old = end - shift
            same = same + 1 if end > start + len(new) and last[old - 1] == made[-1] else 0
        return edited, made

    def last_tokens(self, piece: bytes) -> list[int]:
        """The last token of every prefix; words share those of the prefixes they share."""
        if len(piece) > KEPT_BYTES:
            return self.append(b"", [], piece)[1]
        known = self.prefixes
        if len(known) >= KEPT_PREFIXES:
            known.clear()
        last = []
        for end in range(1, len(piece) + 1):
            token = known.get(piece[:end])
            if token is None:
                token = known[piece[:end]] = self.last_token(piece, end, last)
            last.append(token)
        return last

    def ids(self, piece: bytes, last: list[int] | None = None) -> list[int]:
        """The encoding of ``piece``, read backwards from the last tokens of its prefixes."""
        if last is None:
            whole = self.ranks.get(piece)
            if whole is not None:
                return [whole]
            last = self.last_tokens(piece)
        out, end = [], len(piece)
        while end:
            out.append(last[end - 1])
            end -= len(self.tokens[out[-1]])
        return out[::-1]


@cache
def _process_encoder(path: str, pattern: str):
    encoder = PrefixEncoder(read_ranks(path))
    # White space is Unicode's; Python counts four control characters more.
    split = regex.compile(pattern.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}")).findall

    def encode(part: str) -> list[int]:
        return [i for piece in split(part) for i in encoder.ids(piece.encode())]

    return text_encoder(encode, keep_space=True, kept=KEPT_PARTS)


@cache
def _process_tokens(path: str) -> dict[int, bytes]:
    return {i: t for t, i in read_ranks(path).items()}


def encode_texts(df: DataFrame, ranks: str, key: str = "doc_id", text: str = "text",
                 pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``key, ids``: the token ids of every whole text.

    ``ranks`` names a rank file readable at that path on every machine.  A
    null or empty text gives no ids.  Each row gives one row, repeated ones
    too; other columns are ignored.
    """
    def run(rows: pa.RecordBatch, encode) -> dict:
        made = [encode(t) if t else b"" for t in rows.column("text").to_pylist()]
        ends = np.cumsum([0, *(len(x) // 4 for x in made)], dtype=np.int32)
        values = pa.array(np.frombuffer(b"".join(made), dtype="<i4"))
        return {key: rows.column("key"), "ids": pa.ListArray.from_arrays(pa.array(ends), values)}

    rows = df.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return map_texts(rows, "text", run, f"{key} {df.schema[key].dataType.simpleString()}, ids array<int>",
                     lambda: _process_encoder(ranks, pattern))


def decode_ids(df: DataFrame, ranks: str, ids: str = "ids", bytes_name: str = "decoded") -> DataFrame:
    """``df`` with the bytes its ids stand for; null ids give null, an unknown id raises ``KeyError``."""
    names, out_type = df.columns, f"{bytes_name} binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = _process_tokens(ranks).__getitem__
        for b in batches:
            made = [None if x is None else b"".join(map(token, x.values.to_numpy().tolist())) for x in b.column(ids)]
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(made, type=pa.binary())],
                                             names=[*names, bytes_name])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema), out_type])
    return df.mapInArrow(run, schema)

"""Encode and decode texts with a SentencePiece BPE model, in batches of words.

A text is its words joined by the mark that stands for a space; no piece reaches past one,
so words are encoded one by one, each distinct word once. Words of equal length advance
together, one character at a time. Hashes of all their substrings probe the sorted keys of
the pieces. At each position exactly one piece can end the text so far: the one whose pair
with the piece before it BPE would leave as two. The highest valid candidate is stored
as a backpointer, and following the backpointers gives the same ids as the SentencePiece
library.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logmetrics.llm.common import free_name

SPACE = "▁"
CACHED_WORDS = 250_000
TEXTS_AT_ONCE = 500
#: Words of one length that advance together, and slots of remembered piece pairs.
WORDS_AT_ONCE = 4096
PAIR_SLOTS = 1 << 18
BASE = np.uint64(0x9E3779B97F4A7C15)


class PieceModel:
    """Pieces, scores and lookup tables of a SentencePiece BPE model file."""

    def __init__(self, model_file: str) -> None:
        from sentencepiece import SentencePieceProcessor

        p = SentencePieceProcessor(model_file=model_file)
        self.pieces = [p.id_to_piece(i) for i in range(p.vocab_size())]
        self.bytes = {int(x[3:5], 16): i for i, x in enumerate(self.pieces) if p.is_byte(i)}
        self.raw = [x.encode() for x in self.pieces]
        for byte, i in self.bytes.items():
            self.raw[i] = bytes([byte])
        plain = [i for i in range(len(self.pieces)) if not (p.is_control(i) or p.is_unknown(i) or p.is_byte(i))]
        #: Runs of spaces merge after everything else, so they are put together last.
        self.spaces = {len(self.pieces[i]): i for i in plain if not self.pieces[i].strip(SPACE)}
        words = [i for i in plain if self.pieces[i].strip(SPACE) or self.pieces[i] == SPACE]
        self.ids = {self.pieces[i]: i for i in words}
        self.widths = np.array([len(x) for x in self.pieces])
        self.longest = max(len(x) for x in self.ids)
        self.rank = np.full(len(self.pieces), -1, np.int64)
        order = sorted((i for i in words if len(self.pieces[i]) > 1), key=p.get_score, reverse=True)
        self.rank[order] = np.arange(len(order))
        self._split_pieces(order)
        keys = np.array([self._key(self.pieces[i]) for i in words], np.uint64)
        by_key = np.argsort(keys)
        self.keys, self.key_ids = keys[by_key], np.array(words)[by_key]
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[(keys >> np.uint64(44)).astype(np.int64)] = True
        self.pair_keys = np.full(PAIR_SLOTS, -1, np.int64)
        self.pair_valid = np.zeros(PAIR_SLOTS, bool)
        self.word = self._word_pattern()
        self.known: dict[str, bytes] = {}

    def _word_pattern(self) -> re.Pattern:
        """Cuts a text where no piece reaches across: at spaces, at characters without a
        piece and, if no piece mixes them, between letters and other characters."""
        single = [x for x in self.ids if len(x) == 1 and x != SPACE]
        letters, others = ("".join(re.escape(x) for x in single if x.isalpha() == a) for a in (True, False))
        mixed = any(len({c.isalpha() for c in x.lstrip(SPACE)}) > 1 for x in self.ids)
        runs = f"[{letters}{others}]+" if mixed else f"(?:[{letters}]+|[{others}]+)"
        return re.compile(f"{SPACE}?{runs}|.", re.DOTALL)

    @staticmethod
    def _key(piece: str) -> np.uint64:
        h = 0
        for c in piece:
            h = (h * int(BASE) + ord(c) + 1) & (2**64 - 1)
        return np.uint64(h)

    def _split_pieces(self, order: list[int]) -> None:
        """The two pieces whose merge makes each piece, and all merges by their halves."""
        self.left, self.right = np.arange(len(self.pieces)), np.arange(len(self.pieces))
        merges = {}
        for i in order:
            piece = self.pieces[i]
            for at in range(1, len(piece)):
                a, b = self.ids.get(piece[:at]), self.ids.get(piece[at:])
                if a is not None and b is not None:
                    merges[a * len(self.pieces) + b] = self.rank[i]
        self.merge_keys = np.array(sorted(merges), np.int64)
        self.merge_ranks = np.array([merges[k] for k in self.merge_keys.tolist()], np.int64)
        for i in order:
            a, b = self._last_merge(self.pieces[i])
            self.left[i], self.right[i] = a, b

    def _last_merge(self, piece: str) -> tuple[int, int]:
        parts = list(piece)
        while len(parts) > 2:
            ranks = [self.rank[self.ids[a + b]] if a + b in self.ids else len(self.pieces) for a, b in zip(parts, parts[1:], strict=False)]
            at = int(np.argmin(ranks))
            if ranks[at] == len(self.pieces):
                raise ValueError(f"piece {piece!r} is not made by merges of other pieces")
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return self.ids[parts[0]], self.ids[parts[1]]

    def _unmerged(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether BPE leaves each pair of pieces as two: undoing the merges inside them
        from the last one back, no merge across their border comes first."""
        never = len(self.pieces)
        valid, at = np.ones(len(a), bool), np.arange(len(a))
        limit = np.full(len(a), never, np.int64)  # a merge across the border must be earlier than this one
        while len(at):
            key = a * never + b
            place = np.minimum(np.searchsorted(self.merge_keys, key), len(self.merge_keys) - 1)
            crossed = (self.merge_keys[place] == key) & (self.merge_ranks[place] < limit)
            valid[at[crossed]] = False
            ra, rb = self.rank[a], self.rank[b]
            on = ~crossed & ((ra >= 0) | (rb >= 0))
            at, a, b, ra, rb = at[on], a[on], b[on], ra[on], rb[on]
            first = ra > rb  # of equal merges the left one comes first, so the right one is undone first
            limit = np.where(first, ra, rb + 1)
            a, b = np.where(first, self.right[a], a), np.where(first, b, self.left[b])
        return valid

    def stays_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """``_unmerged`` with the answers for recent pairs remembered."""
        key = a * len(self.pieces) + b
        slot = (key * 0x9E3779B1 >> 12) & (PAIR_SLOTS - 1)
        new = self.pair_keys[slot] != key
        out = self.pair_valid[slot]
        if new.any():
            keys, back = np.unique(key[new], return_inverse=True)
            fresh = self._unmerged(keys // len(self.pieces), keys % len(self.pieces))
            out[new] = fresh[back]
            slots = (keys * 0x9E3779B1 >> 12) & (PAIR_SLOTS - 1)
            slots, one = np.unique(slots, return_index=True)
            self.pair_keys[slots], self.pair_valid[slots] = keys[one], fresh[one]
        return out

    def _candidates(self, chars: np.ndarray) -> list[np.ndarray]:
        """For each length, the piece at every start in every word (-1: none)."""
        out, h = [], np.zeros(chars.shape, np.uint64)
        for length in range(1, min(self.longest, chars.shape[1]) + 1):
            h = h[:, : chars.shape[1] - length + 1] * BASE + chars[:, length - 1 :] + np.uint64(1)
            ids = np.full(h.shape, -1, np.int64)
            w, at = np.nonzero(self.maybe[(h >> np.uint64(44)).astype(np.int64)])
            place = np.minimum(np.searchsorted(self.keys, h[w, at]), len(self.keys) - 1)
            ids[w, at] = np.where(self.keys[place] == h[w, at], self.key_ids[place], -1)
            out.append(ids)
        return out

    def encode_words(self, words: Sequence[str]) -> list[bytes]:
        """Piece ids (int32 bytes) of words of one length, all of whose characters are pieces."""
        n, size = len(words), len(words[0])
        chars = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(n, size).astype(np.uint64)
        pieces = self._candidates(chars)
        last = np.full((n, size + 1), -1, np.int64)  # the piece that ends at each position
        for end in range(1, size + 1):
            lengths = np.arange(1, min(end, len(pieces)) + 1)
            ids = np.stack([pieces[k - 1][:, end - k] for k in lengths], axis=1)
            before = last[:, end - lengths]
            w, k = np.nonzero((ids >= 0) & (before >= 0))
            valid = np.zeros(ids.shape, bool)
            valid[w, k] = self.stays_apart(before[w, k], ids[w, k])
            if end <= len(pieces):
                valid[:, -1] = ids[:, -1] >= 0
            best = valid.shape[1] - 1 - np.argmax(valid[:, ::-1], axis=1)
            last[:, end] = ids[np.arange(n), best]
        ids, at, live = np.full((n, size), -1, np.int32), np.full(n, size), np.arange(n)
        for column in range(size - 1, -1, -1):
            piece = last[live, at[live]]
            ids[live, column] = piece
            at[live] -= self.widths[piece]
            live = live[at[live] > 0]
            if not len(live):
                break
        used = ids >= 0
        joined, ends = ids[used].tobytes(), (4 * np.cumsum(used.sum(axis=1))).tolist()
        return [joined[a:b] for a, b in zip([0, *ends], ends, strict=False)]

    def learn(self, words: list[str]) -> None:
        """Encode new words and remember them."""
        by_length: dict[int, list[str]] = {}
        for w in words:
            if len(w) == 1 and w not in self.ids:
                self.known[w] = np.array([self.bytes[b] for b in w.encode()], np.int32).tobytes()
            else:
                by_length.setdefault(len(w), []).append(w)
        for same in by_length.values():
            for at in range(0, len(same), WORDS_AT_ONCE):
                part = same[at : at + WORDS_AT_ONCE]
                self.known.update(zip(part, self.encode_words(part), strict=True))

    def space_run(self, n: int) -> list[int]:
        """Pieces of ``n`` spaces, leftmost merge first."""
        parts: list[int] = []
        now = 1
        while n:
            if parts and parts[-1] + now in self.spaces:
                now += parts.pop()
            elif now < n and now + 1 in self.spaces:
                now, n = now + 1, n - 1
            else:
                parts.append(now)
                now, n = 1, n - 1
        return [self.spaces[k] for k in parts]

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        """The ids of each text, as int32. Words new to the model are encoded together."""
        split = [self.word.findall((" " + t).replace(" ", SPACE)) if t else [] for t in texts]
        new = set().union(*split).difference(self.known)
        if len(self.known) + len(new) > CACHED_WORDS:
            self.known.clear()
            new = set().union(*split)
        self.learn(list(new))
        return [self._joined(words) for words in split]

    def _joined(self, words: list[str]) -> np.ndarray:
        """The ids of a text's words in order, with neighbouring single spaces merged."""
        ids = np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32)
        alone = ids == self.spaces[1]
        if not (alone[1:] & alone[:-1]).any():
            return ids
        edges = np.flatnonzero(np.diff(np.r_[False, alone, False].astype(np.int8))).reshape(-1, 2)
        out, at = [], 0
        for a, b in edges[edges[:, 1] - edges[:, 0] > 1].tolist():
            out += [ids[at:a], np.array(self.space_run(b - a), np.int32)]
            at = b
        return np.concatenate([*out, ids[at:]])

    def decode(self, ids: Sequence[int]) -> str:
        """The text of a list of ids; a mark that stands for a space becomes one."""
        return b"".join(map(self.raw.__getitem__, ids)).decode(errors="replace").replace(SPACE, " ")[1:]


def encode_documents(docs: DataFrame, model_file: str, text: str = "text", verified: str | None = None) -> DataFrame:
    """``docs`` with a column ``token_ids`` in place of ``text``; null and empty texts get
    an empty list. All other columns stay, but for an older ``token_ids``, which is replaced.
    ``verified`` names a further column that tells whether the ids decode to exactly the same
    text. An empty table gives an empty result."""

    @F.pandas_udf("struct<ids: array<int>, same: boolean>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = PieceModel(model_file)
        for texts in batches:
            for at in range(0, len(texts), TEXTS_AT_ONCE):
                part = [t or "" for t in texts.iloc[at : at + TEXTS_AT_ONCE]]
                ids = model.encode(part)
                same = [model.decode(x.tolist()) == t for x, t in zip(ids, part, strict=True)] if verified else [None] * len(part)
                yield pd.DataFrame({"ids": pd.Series(ids, dtype=object), "same": pd.Series(same, dtype=object)})

    code = free_name(docs, "_coded")
    coded = docs.withColumn(code, encode(F.col(f"`{text}`")))
    kept = [F.col(f"{code}.ids").alias("token_ids") if c == text else F.col(f"`{c}`") for c in docs.columns if c == text or c != "token_ids"]
    return coded.select(*kept, *([F.col(f"{code}.same").alias(verified)] if verified else []))


def decode_documents(docs: DataFrame, model_file: str, ids: str = "token_ids", text: str = "text") -> DataFrame:
    """``docs`` with a column named by ``text`` decoded from the ids (null: null) added."""

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = PieceModel(model_file)
        for lists in batches:
            yield pd.Series([None if x is None else model.decode(x.tolist()) for x in lists], dtype=object)

    return docs.withColumn(text, decode(ids))

"""Byte-pair encoding and decoding with an index of pair occurrences.

The vocabulary is one in the JSON format of the ``tokenizers`` library, of the
kind with word ends: texts are composed (NFC) and lower-cased, white space only
separates, and words are cut into pieces of letters, single digits or other
signs. Merges never cross a piece, so the new pieces of many documents are
encoded together: an index maps each adjacent pair of symbols to all its
positions, merges are applied in ascending rank to all their positions at once,
and each merge files the pairs that it creates.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripstar.llm.batches import share_package, slices

# str.split() also cuts at the separators U+001C to U+001F, which this kind of
# vocabulary encodes; all other white space only separates words.
SEPARATORS = re.compile("[\x1c-\x1f]")
SPACE = re.compile("[" + "".join(c for c in map(chr, range(0x3001)) if c.isspace() and not SEPARATORS.match(c)) + "]+")
# The pieces of a word, which holds no white space.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{L}\p{N}]+")
TEXT_BYTES = 1 << 20
# Words remembered by a task; beyond that it starts anew.
KNOWN_WORDS = 150_000


def split_words(text: str) -> list[str]:
    """Cut a text at white space."""
    return text.split() if not SEPARATORS.search(text) else [w for w in SPACE.split(text) if w]


class WordCutter:
    """Cuts texts into normalised words and words into pieces, and finds special tokens written out in texts."""

    def __init__(self, special: Iterable[str], vocabulary: str) -> None:
        self.special, self.vocabulary = list(special), vocabulary
        longest_first = sorted(self.special, key=len, reverse=True)
        self.pattern = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")

    def cut(self, text: str) -> list[str]:
        """Words of a text; a special token is a word after a blank."""
        if not any(t in text for t in self.special):
            return self.cut_plain(text)
        parts, at = [], 0
        for match in self.pattern.finditer(text):
            parts += [*self.cut_plain(text[at:match.start()]), " " + match[0]]
            at = match.end()
        return parts + self.cut_plain(text[at:])

    @staticmethod
    def cut_plain(text: str) -> list[str]:
        # Lower-casing works letter by letter: a sigma at a word's end is no special case.
        return split_words(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())


    @cached_property
    def library(self) -> Tokenizer:
        return Tokenizer.from_str(self.vocabulary)

    def pieces(self, word: str) -> list[str]:
        """The pieces of a word. Characters newer than Python's tables are left to the vocabulary's library."""
        if word.isalpha():
            return [word]
        if word.isascii() or all(unicodedata.category(c) != "Cn" for c in word):
            return PIECE.findall(word)
        found = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(word))
        byte = {symbol: i for i, symbol in enumerate(byte_symbols())}
        return [bytes(byte[c] for c in piece).decode() for piece, _ in found]


def byte_symbols() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies.

    Printable characters of Latin-1 stand for themselves; the other bytes take
    the characters from U+0100 on, in order.
    """
    spare = iter(range(256, 512))
    return [chr(b) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173 else chr(next(spare)) for b in range(256)]


class PairEncoder:
    """Encodes and decodes with one vocabulary."""

    def __init__(self, vocabulary: str) -> None:
        """``vocabulary`` is the content of the vocabulary's JSON file."""
        data = json.loads(vocabulary)
        ids, end = data["model"]["vocab"], data["model"]["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        by_id = {i: t for t, i in ids.items()}
        self.tokens = np.array([by_id.get(i, "") for i in range(max(by_id) + 1)], object)
        self.cutter = WordCutter(self.special, vocabulary)
        symbols = byte_symbols()
        self.inner = np.array([ids[s] for s in symbols], np.int64)
        self.final = np.array([ids[s + end] for s in symbols], np.int64)
        merges = [m.split(" ") if isinstance(m, str) else m for m in data["model"]["merges"]]
        self.left = np.array([ids[a] for a, _ in merges], np.int64)
        self.right = np.array([ids[b] for _, b in merges], np.int64)
        self.merged = np.array([ids[a + b] for a, b in merges], np.int64)
        keys = self.left << 32 | self.right
        self.by_key = np.argsort(keys, kind="stable")
        self.keys = keys[self.by_key]
        # What each known word encodes and decodes to.
        self.words: dict[str, tuple[bytes, str]] = {}

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair's merge, or -1."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where((self.keys[at] == keys) & (left >= 0) & (right >= 0), self.by_key[at], -1)

    def encode_pieces(self, pieces: list[bytes]) -> list[tuple[bytes, str]]:
        """Ids (little-endian, 32 bits each) and tokens (joined by blanks) of each piece."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        # Pieces stand one after the other with a gap of -1 after each (and one before all).
        ends = np.cumsum(lengths + 1)
        data = np.frombuffer(b"\0" + b"\0".join(pieces) + b"\0", np.uint8)
        symbol = self.inner[data]
        symbol[0] = -1
        symbol[ends - 1] = self.final[data[ends - 1]]
        symbol[ends] = -1
        after = np.arange(1, len(symbol) + 1)
        before = np.arange(-1, len(symbol) - 1)
        index: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def file(places: np.ndarray) -> None:
            ranks = self._ranks(symbol[places], symbol[after[places]])
            places, ranks = places[ranks >= 0], ranks[ranks >= 0]
            if not len(ranks):
                return
            order = np.argsort(ranks, kind="stable")
            places, ranks = places[order], ranks[order]
            cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(ranks)], strict=True):
                rank = int(ranks[a])
                if rank not in index:
                    index[rank] = []
                    heapq.heappush(active, rank)
                index[rank].append(places[a:b])

        file(np.arange(len(symbol) - 1))
        while active:
            rank = heapq.heappop(active)
            found = index.pop(rank)
            places = found[0] if len(found) == 1 else np.unique(np.concatenate(found))
            left, right = self.left[rank], self.right[rank]
            places = places[(symbol[places] == left) & (symbol[after[places]] == right)]
            if left == right and len(places) > 1:
                # In a run of one symbol, merges take two at a time from its start.
                starts = np.r_[True, after[places[:-1]] != places[1:]]
                at = np.arange(len(places))
                places = places[(at - np.maximum.accumulate(np.where(starts, at, 0))) % 2 == 0]
            if not len(places):
                continue
            gone = after[places]
            symbol[places], symbol[gone] = self.merged[rank], -2
            after[places] = after[gone]
            before[after[places]] = places
            file(np.unique(np.concatenate([before[places], places])))
        symbol = symbol[symbol != -2]
        gaps = np.flatnonzero(symbol == -1).tolist()
        data, tokens = symbol.astype("<u4").tobytes(), self.tokens[symbol].tolist()
        return [(data[4 * a + 4:4 * b], " ".join(tokens[a + 1:b])) for a, b in zip(gaps, gaps[1:], strict=False)]

    def learn(self, words: Iterable[str]) -> None:
        """Encode and decode new words."""
        new = list(set(words))
        cut = [self.cutter.pieces(w) for w in new]
        pieces = list({p for found in cut for p in found})
        known = dict(zip(pieces, self.encode_pieces([p.encode() for p in pieces]), strict=True)) if pieces else {}
        for word, found in zip(new, cut, strict=True):
            parts = [known[p] for p in found]
            self.words[word] = parts[0] if len(parts) == 1 else (
                b"".join([p[0] for p in parts]), " ".join([p[1] for p in parts]))

    def encode(self, texts: list[str]) -> list[tuple[bytes, str]]:
        """Ids (little-endian, 32 bits each) and decoded text of each text."""
        if len(self.words) > KNOWN_WORDS or not self.words:
            self.words = {" " + t: (i.to_bytes(4, "little"), t) for t, i in self.special.items()}
        known = self.words
        cut = [self.cutter.cut(t) for t in texts]
        found = [[known.get(w) for w in words] for words in cut]
        self.learn(w for words, entries in zip(cut, found, strict=True) if None in entries
                   for w, e in zip(words, entries, strict=True) if e is None)
        out = []
        for words, entries in zip(cut, found, strict=True):
            if None in entries:
                entries = [e or known[w] for w, e in zip(words, entries, strict=True)]
            out.append((b"".join([e[0] for e in entries]), " ".join([e[1] for e in entries])))
        return out


def encode_documents(docs: DataFrame, vocabulary: str, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Encode every whole text and decode the ids again.

    ``vocabulary`` is the content of the vocabulary's JSON file. Returns one row
    per document: ``doc_id``, ``ids`` (token ids as little-endian unsigned
    32-bit integers) and ``decoded`` (their tokens, joined by blanks).

    A NULL or empty text, or one of white space only, has no ids and decodes to
    an empty text. Special tokens written out in a text get their own ids.
    Repeated rows are returned as often as they come; an empty table gives an
    empty result.
    """
    share_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PairEncoder(shared.value)
        for batch in slices(batches, 1, TEXT_BYTES):
            found = encoder.encode([t or "" for t in batch.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([f[0] for f in found], pa.binary()),
                 pa.array([f[1] for f in found], pa.string())], ["doc_id", "ids", "decoded"])

    return (docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(run, "doc_id bigint, ids binary, decoded string"))

"""BPE encoding as a bounded-lookahead transducer, and incremental decoding.

Text is encoded from left to right. White space always ends a token, so runs of
other characters are encoded one by one. A run is buffered only as far as the
merge list can look ahead: a token boundary is final once the symbols after it
reach past everything a later merge could still pull across it, so a run of any
length needs the same memory. The lookahead is computed from the merge list.

The vocabulary is a ``tokenizers`` JSON file of the word-level byte BPE kind:
lower-cased NFC text, words split by a pattern, bytes as symbols, and an
end-of-word suffix. Results equal that library's ``encode`` without added
special tokens; strings of special tokens inside a text become those tokens.
"""

import codecs
import heapq
import json
import os
import struct
import unicodedata
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sapor.llm.worker import shared

VOCABULARY_FILE = "word_bpe_49k.json"
#: Rows that are coded and returned at a time.
ROWS = 500


def read_vocabulary(path: str | None = None) -> str:
    """The vocabulary file's text; ``path`` is the file, or the folder it lies in (default: ``$TOKENIZER_DIR``)."""
    path = path or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(path, VOCABULARY_FILE) if os.path.isdir(path) else path, encoding="utf-8") as f:
        return f.read()


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


def sufficient_lookahead(merges: Iterable[tuple[int, int, int]], sizes: dict[int, int]) -> int:
    """Symbols that must follow a position before it is certain whether a token ends there.

    ``merges`` gives (left, right, result) by priority; ``sizes`` the symbols in
    each token. A merge that crosses the position needs its right half, and can
    only be prevented from the right by an earlier merge that takes away the end
    of that half. ``reach[t]`` is how far merges with ``t`` on their left look to
    the right, built up in order of priority.
    """
    reach: dict[int, int] = {}
    last: dict[int, int] = {}
    for left, right, result in merges:
        end, beyond = right, 0
        while end is not None:
            beyond = max(beyond, reach.get(end, 0))
            end = last.get(end)
        reach[left] = max(reach.get(left, 0), sizes[right] + beyond)
        last.setdefault(result, right)
    return max(reach.values(), default=0)


class Encoder:
    """Encodes text to token ids, as little-endian unsigned 32-bit integers.

    Runs that were met before are looked up; new ones are encoded together, so
    that one array operation makes a merge in each of many words. What is known
    is kept in two generations of ``memo_entries`` runs at most.
    """

    #: Words of up to so many bytes are merged side by side; longer ones go through the transducer alone.
    SHORT = (8, 16, 32, 64)

    def __init__(self, vocabulary: str, memo_entries: int = 120_000):
        spec = json.loads(vocabulary)
        model, added = spec["model"], spec["added_tokens"]
        kinds = [n["type"] for n in (spec["normalizer"] or {}).get("normalizers", [])]
        if kinds != ["NFC", "Replace", "Lowercase"] or any(a["normalized"] or a["lstrip"] or a["rstrip"] or a["single_word"] for a in added):
            raise ValueError("this vocabulary normalizes text in a way that is not supported")
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}")
        ids, suffix = model["vocab"], model["end_of_word_suffix"]
        letters = byte_letters()
        self.inner = np.array([ids[c] for c in letters])
        self.final = np.array([ids[c + suffix] for c in letters])
        self.sizes = dict.fromkeys([*self.inner.tolist(), *self.final.tolist()], 1)
        rules = []
        for a, b in model["merges"]:
            rules.append((ids[a], ids[b], ids[a + b]))
            self.sizes[ids[a + b]] = self.sizes[ids[a]] + self.sizes[ids[b]]
        self.ranks = {(a, b): rank for rank, (a, b, _) in enumerate(rules)}
        self.results = np.array([result for _, _, result in rules])
        pairs = np.array([a << 32 | b for a, b, _ in rules])
        self.pair_ranks = np.argsort(pairs)
        self.pairs = pairs[self.pair_ranks]
        self.lookahead = sufficient_lookahead(rules, self.sizes)
        self.window = max(2048, 4 * self.lookahead)
        self.words = regex.compile(pattern + "| ")
        self.special = {a["content"]: struct.pack("<I", a["id"]) for a in added}
        self.specials = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if added else None
        self.odd_space = regex.compile("[\x1c-\x1f]")
        self.space = regex.compile(r"\p{White_Space}")
        self.runs = regex.compile(r"\P{White_Space}+")
        self.memo_entries = memo_entries
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def merge(self, symbols: Iterable[int]) -> list[int]:
        """All merges of one stretch of symbols: the best rank first, from left to right."""
        symbols, ranks = [*symbols], self.ranks
        n = len(symbols)
        after, before = [*range(1, n + 1)], [*range(-1, n - 1)]
        heap: list[tuple[int, int, tuple[int, int]]] = []

        def offer(i: int, j: int) -> None:
            if 0 <= i and j < n and (rank := ranks.get(pair := (symbols[i], symbols[j]))) is not None:
                heapq.heappush(heap, (rank, i, pair))

        for i in range(n - 1):
            offer(i, i + 1)
        while heap:
            rank, i, pair = heapq.heappop(heap)
            if (j := after[i]) >= n or (symbols[i], symbols[j]) != pair:
                continue
            symbols[i], symbols[j] = int(self.results[rank]), -1
            after[i] = after[j]
            if after[j] < n:
                before[after[j]] = i
            offer(before[i], i)
            offer(i, after[i])
        return [s for s in symbols if s >= 0]

    def stable_tokens(self, symbols: Iterable[int]) -> Iterator[list[int]]:
        """Tokens of one word, emitted as soon as no later symbol can change them."""
        held: list[int] = []
        for s in symbols:
            held.append(s)
            if len(held) < self.window:
                continue
            tokens, at, keep = self.merge(held), 0, 0
            for keep, t in enumerate(tokens):
                if at + self.sizes[t] + self.lookahead > len(held):
                    break
                at += self.sizes[t]
            yield tokens[:keep]
            held = held[at:]
        yield self.merge(held)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of symbols; the number of merges where there is none."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.pair_ranks[at], len(self.pairs))

    def _merge_all(self, symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Merges many short words, one in each row, in place; symbols that are gone become -1.

        Each step makes the next merge of every word that has one left.
        """
        none, width = len(self.pairs), symbols.shape[1]
        ranks = np.full(symbols.shape, none)
        inside = np.arange(1, width) < sizes[:, None]
        ranks[:, :-1][inside] = self._rank(symbols[:, :-1][inside], symbols[:, 1:][inside])
        after = np.broadcast_to(np.arange(1, width + 1), symbols.shape).copy()
        before = np.broadcast_to(np.arange(-1, width - 1), symbols.shape).copy()
        rows = np.arange(len(symbols))
        while len(rows):
            i = ranks[rows].argmin(axis=1)
            best = ranks[rows, i]
            more = best < none
            rows, i, best = rows[more], i[more], best[more]
            gone = after[rows, i]
            right = after[rows, gone]
            symbols[rows, i], symbols[rows, gone] = self.results[best], -1
            after[rows, i] = right
            ranks[rows, gone] = ranks[rows, i] = none
            linked = right < sizes[rows]
            r, k, j = rows[linked], i[linked], right[linked]
            before[r, j] = k
            ranks[r, k] = self._rank(symbols[r, k], symbols[r, j])
            linked = before[rows, i] >= 0
            r, k = rows[linked], i[linked]
            h = before[r, k]
            ranks[r, h] = self._rank(symbols[r, h], symbols[r, k])
        return symbols

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and where each word's ids begin (one entry more than words)."""
        data = [w.encode("utf-8", "replace") for w in words]
        sizes = np.fromiter(map(len, data), np.int64, len(data))
        counts, found, least = np.zeros(len(data) + 1, np.int64), [], 0
        for width in self.SHORT:
            rows = np.flatnonzero((sizes > least) & (sizes <= width))
            least = width
            if len(rows):
                flat = np.frombuffer(b"".join([data[r].ljust(width, b"\0") for r in rows]), np.uint8).reshape(-1, width)
                symbols = np.where(np.arange(width) < sizes[rows, None], self.inner[flat], -1)
                symbols[np.arange(len(rows)), sizes[rows] - 1] = self.final[flat[np.arange(len(rows)), sizes[rows] - 1]]
                symbols = self._merge_all(symbols, sizes[rows])
                counts[rows + 1] = (symbols >= 0).sum(axis=1)
                found.append((rows, symbols[symbols >= 0]))
        for r in np.flatnonzero(sizes > least):
            symbols = chain(self.inner[[*data[r][:-1]]].tolist(), [int(self.final[data[r][-1]])])
            ids = np.fromiter(chain.from_iterable(self.stable_tokens(symbols)), np.int64)
            counts[r + 1] = len(ids)
            found.append((np.array([r]), ids))
        starts = counts.cumsum()
        out = np.zeros(starts[-1], "<u4")
        for rows, ids in found:
            n = counts[rows + 1]
            out[np.repeat(starts[rows] - (n.cumsum() - n), n) + np.arange(len(ids))] = ids
        return out, starts

    def encode_runs(self, runs: list[str]) -> list[bytes]:
        """Ids of runs of characters without white space."""
        text = unicodedata.normalize("NFC", " ".join(runs))
        # One character at a time where lower case depends on the neighbours (final sigma).
        text = text.lower() if "\u03a3" not in text else "".join(map(str.lower, text))
        words = self.words.findall(text)
        ends = [i - k for k, i in enumerate([i for i, w in enumerate(words) if w == " "])]
        ids, starts = self.encode_words([w for w in words if w != " "])
        data, at = ids.tobytes(), (4 * starts[[0, *ends, -1]]).tolist()
        return [data[a:b] for a, b in pairwise(at)]

    def _with_special(self, run: str) -> bytes:
        parts = [p for p in self.specials.split(run) if p]
        return b"".join(self.special[p] if p in self.special else self.encode_runs([p])[0] for p in parts)

    def learn(self, runs: set[str]) -> None:
        """Makes sure that all runs are known."""
        unknown, new = runs.difference(self.known), []
        if len(self.known) + len(unknown) > self.memo_entries:
            self.older, self.known, unknown = self.known, {}, runs
        for run in unknown:
            if run in self.older:
                self.known[run] = self.older[run]
            elif self.specials and "<" in run and self.specials.search(run):
                self.known[run] = self._with_special(run)
            else:
                new.append(run)
        if new:
            self.known.update(zip(new, self.encode_runs(new), strict=True))

    def pieces(self, text: str, size: int) -> Iterator[list[str]]:
        """The runs of a text, about ``size`` characters at a time, cut at white space."""
        at = 0
        while at < len(text):
            space = self.space.search(text, at + size)
            end = space.start() if space else len(text)
            part, at = text[at:end], end
            yield self.runs.findall(part) if self.odd_space.search(part) else part.split()

    def encode(self, texts: Iterable[str | None], size: int = 1 << 21) -> Iterator[bytes]:
        """The ids of each text (null: none), with about ``size`` characters split into runs at a time."""
        held: list[list[str]] = []  # runs, and None at the end of each text
        done: list[bytes] = []
        room = size

        def flush() -> Iterator[bytes]:
            self.learn(set().union(*(runs for runs in held if runs is not None)))
            for runs in held:
                if runs is None:
                    yield b"".join(done)
                    done.clear()
                else:
                    done.append(b"".join(map(self.known.__getitem__, runs)))
            held.clear()

        for text in texts:
            for runs in self.pieces(text or "", size):
                held.append(runs)
                if (room := room - 6 * len(runs) - 1) <= 0:
                    yield from flush()
                    room = size
            held.append(None)
        yield from flush()


class Decoder:
    """Turns token ids back to text, a few at a time.

    ``decode`` gives what the tokenizers library gives for a vocabulary without a
    decoder: the tokens as the vocabulary spells them, with a blank between them.
    ``restore`` gives readable text: bytes are collected until they form whole
    characters, and the end of a word becomes a blank.
    """

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        suffix = spec["model"]["end_of_word_suffix"]
        if spec["decoder"] is not None:
            raise ValueError("this vocabulary names a decoder of its own, which is not supported")
        known = spec["model"]["vocab"] | {a["content"]: a["id"] for a in spec["added_tokens"]}
        self.spelled = [""] * (max(known.values()) + 1)
        self.bytes = [b""] * len(self.spelled)
        of_letter = {c: b for b, c in enumerate(byte_letters())}
        special = {a["content"] for a in spec["added_tokens"]}
        for token, i in known.items():
            self.spelled[i] = " " + token
            word = token.removesuffix(suffix)
            plain = token.encode() if token in special else bytes(of_letter[c] for c in word)
            self.bytes[i] = plain + b" " * (token in special or word != token)

    def decode(self, ids: bytes) -> str:
        return "".join(map(self.spelled.__getitem__, np.frombuffer(ids, "<u4").tolist()))[1:]

    def restore(self, pieces: Iterable[bytes]) -> Iterator[str]:
        state = codecs.getincrementaldecoder("utf-8")("replace")
        for ids in pieces:
            yield state.decode(b"".join(map(self.bytes.__getitem__, np.frombuffer(ids, "<u4").tolist())))
        yield state.decode(b"", True)


def encoder(vocabulary: str):
    """A column function from text to token ids (binary, little-endian unsigned 32-bit; null text: no ids)."""

    @F.pandas_udf("binary")
    def encode(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        e = shared(("encoder", vocabulary), lambda: Encoder(vocabulary))
        for batch in texts:
            for at in range(0, len(batch), ROWS):
                yield pd.Series([*e.encode(batch[at : at + ROWS])], dtype=object)

    return encode


def decoder(vocabulary: str):
    """A column function from token ids to text, as the tokenizers library spells it (null: no text)."""

    @F.pandas_udf("string")
    def decode(ids: Iterator[pd.Series]) -> Iterator[pd.Series]:
        d = shared(("decoder", vocabulary), lambda: Decoder(vocabulary))
        for batch in ids:
            for at in range(0, len(batch), ROWS):
                yield pd.Series([d.decode(i or b"") for i in batch[at : at + ROWS]], dtype=object)

    return decode


def encode_documents(docs: DataFrame, vocabulary: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Adds the token ids of every whole text; other columns stay, one named like ``ids`` is replaced.

    Null and empty texts get no ids. Rows may repeat and keys may be null: each row is encoded on its own.
    """
    return docs.withColumn(ids, encoder(vocabulary)(F.col(text)))


def round_trip(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Per document: its token count and digests of its ids and of the text decoded from them.

    ``n_tokens`` counts the tokens, ``ids_sha256`` covers the ids as little-endian
    unsigned 32-bit integers, ``decoded_sha256`` the decoded text in UTF-8.
    """
    coded = encode_documents(docs.select("doc_id", "text"), vocabulary).select("doc_id", "ids")
    return coded.withColumn("decoded", decoder(vocabulary)("ids")).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

"""Aligning the tokens of two tokenizers on the same texts.

Both tokenizers tell which part of the text each token covers. Where one token
ends and the next begins, those spans are exact cuts. Tokens that share a
character, because bytes of it fell to several of them, are told apart by the
bytes that they decode to. Places where both tokenizers cut split a text into
groups, and two tokens are linked where their bytes overlap.

Neither tokenizer joins what lies before and after a blank that follows a solid
character, so texts are aligned in such pieces, each distinct one once. How often
the corpus links two tokens is counted from the links that were written, and
each document's links are then looked up in these counts, a part of them at a time.
"""

import hashlib
import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sapor.llm import files
from sapor.llm.bpe import byte_letters
from sapor.llm.worker import shared

BYTE_LEVEL_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Distinct pairs of linked tokens whose counts a task holds at a time.
PAIRS = 4_000_000
#: Links that are counted at a time, and about so many are returned together.
LINKS = 2_000_000
#: Pieces whose alignment is remembered.
KNOWN = 300_000
#: Longer pieces aren't remembered.
SHORT = 64


def read_tokenizers(folder: str | None = None) -> tuple[str, bytes]:
    """The two tokenizers' files, from ``folder`` (default: ``$TOKENIZER_DIR``)."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_LEVEL_FILE), encoding="utf-8") as a, open(os.path.join(folder, PIECE_FILE), "rb") as b:
        return a.read(), b.read()


def token_ends(spans: list[tuple[int, int]], data: list[bytes]) -> list[int]:
    """Where each token ends, in bytes.

    ``spans`` tells which bytes each token covers, in whole characters, and ``data``
    what it decodes to.
    """
    ends, last = [], 0
    for k, (_, end) in enumerate(spans):
        shares = k + 1 < len(spans) and spans[k + 1][0] < end or end <= last
        last = last + len(data[k]) if shares else end
        ends.append(last)
    return ends


class Aligner:
    """Aligns texts. A text whose bytes either tokenizer doesn't give back has no tokens."""

    def __init__(self, byte_level: str, pieces: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(byte_level)
        self.a.encode_special_tokens = True
        self.a.no_truncation()
        self.a.no_padding()
        self.b = SentencePieceProcessor(model_proto=pieces)
        of_letter = {c: b for b, c in enumerate(byte_letters())}
        spec = json.loads(byte_level)
        special = {t["content"] for t in spec["added_tokens"]}
        vocabulary = self.a.get_vocab()
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.a_bytes[i] = token.encode() if token in special else bytes(of_letter[c] for c in token)
        self.b_size = self.b.get_piece_size()
        spelled = [self.b.id_to_piece(i) for i in range(self.b_size)]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(spelled)]
        if any(" " in p.replace("▁", " ").lstrip(" ") for p in spelled):
            raise ValueError("pieces with blanks inside are not supported")
        self.a_said, self.b_said = ([*map(str, range(n))] for n in (len(self.a_bytes), self.b_size))
        self.pair_type = np.min_scalar_type(len(self.a_bytes) * self.b_size)
        self.cut = re.compile(r"(?<=\S)(?= .)", re.DOTALL)  # a last blank alone would be no text
        self.known: dict[str, tuple | None] = {}
        self.older: dict[str, tuple | None] = {}

    def _align(self, piece: str, a, b) -> tuple[int, int, int, str, bytes] | None:
        """Two tokens are linked where they overlap; a group ends where a token of both does."""
        data, a_ids, a_spans, found = piece.encode(), a.ids, a.offsets, [*b.pieces]
        b_ids = [p.id for p in found]
        if len(data) == len(piece):  # every character is a byte, so no tokens share one
            a_ends, b_ends = [end for _, end in a_spans], [p.end + 1 for p in found]  # the added blank comes first
        else:
            at = [0, *accumulate(len(c.encode()) for c in piece)]
            a_ends = token_ends([(at[x], at[y]) for x, y in a_spans], [self.a_bytes[i] for i in a_ids])
            b_ends = token_ends([(p.begin + 1, p.end + 1) for p in found], [self.b_bytes[i] for i in b_ids])
        size = len(data)
        if a_ends[-1] != size or b_ends[-1] != size or b"".join([self.b_bytes[i] for i in b_ids]) != data or b"".join([self.a_bytes[i] for i in a_ids]) != data:
            return None
        a_said, b_said = [self.a_said[i] for i in a_ids], [self.b_said[i] for i in b_ids]
        if len(a_ids) == 1 or len(b_ids) == 1:  # one token covers the whole piece, so it is linked to all of the other's
            links = [i * self.b_size + j for i in a_ids for j in b_ids]
            return len(a_ids), len(b_ids), 1, f"{','.join(a_said)}|{','.join(b_said)}", array(self.pair_type.char, links).tobytes()
        links, groups, i, j, x, y, last = [], [], 0, 0, 0, 0, 0
        while last < size:
            links.append(a_ids[i] * self.b_size + b_ids[j])
            a_end, b_end = a_ends[i], b_ends[j]
            if a_end < b_end:
                i += 1
            elif b_end < a_end:
                j += 1
            else:
                i, j = i + 1, j + 1
                groups.append(f"{a_said[x]}|{b_said[y]}" if i - x == j - y == 1 else f"{','.join(a_said[x:i])}|{','.join(b_said[y:j])}")
                x, y, last = i, j, a_end
        return len(a_ids), len(b_ids), len(groups), ";".join(groups), array(self.pair_type.char, links).tobytes()

    def learn(self, pieces: set[str]) -> dict[str, tuple | None]:
        """Makes sure that all short pieces are known; returns the alignments of the longer ones.

        Pieces that were met lately stay known when the others are forgotten.
        """
        if len(self.known) > KNOWN // 2:
            self.older, self.known = self.known, {}
        new = []
        for p in pieces.difference(self.known):
            if p in self.older:
                self.known[p] = self.older[p]
            else:
                new.append(p)
        encoded = zip(new, self.a.encode_batch(new, add_special_tokens=False), self.b.encode([p[1:] for p in new], return_type="proto", num_threads=1), strict=True)
        found = {p: self._align(p, a, b) for p, a, b in encoded}
        longer = {p: found.pop(p) for p in new if len(p) > SHORT}
        self.known.update(found)
        return longer

    def align(self, texts: list[str | None]) -> Iterator[tuple[int, int, int, str, bytes]]:
        """For each text: tokens of both, groups, the groups' digest ('' without tokens), and the pairs of all links."""
        pieces = [self.cut.split(" " + t) if t else [] for t in texts]
        longer, known = self.learn(set().union(*pieces)), self.known
        for own in pieces:
            found = [known[p] if p in known else longer[p] for p in own]
            if found and None not in found:
                n_a, n_b, groups, said, pairs = zip(*found)
                yield sum(n_a), sum(n_b), sum(groups), hashlib.sha256(";".join(said).encode()).hexdigest(), b"".join(pairs)
            else:
                yield 0, 0, 0, "", b""


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Batches of rows whose last value, a binary one, takes bounded room."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[-1])
        if size > 4 * LINKS or len(held) == 5000:
            yield pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(zip(*held), schema, strict=True)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(zip(*held), schema, strict=True)], schema=schema)


def align_documents(docs: DataFrame, tokenizers: tuple[str, bytes]) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, groups_sha256, links) for every row of (doc_id, text).

    ``links`` holds each link as one number, a's id times the size of b's vocabulary
    plus b's id, in the smallest unsigned type that all pairs fit in.
    """
    schema = pa.schema({"doc_id": pa.int64(), "n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(), "groups_sha256": pa.string(), "links": pa.binary()})

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = shared(("aligner", tokenizers), lambda: Aligner(*tokenizers))

        def rows() -> Iterator[tuple]:
            for batch in batches:
                ids, texts, size = [], [], 0
                for doc_id, text in zip(batch.column("doc_id").to_pylist(), (t.as_py() for t in batch.column("text")), strict=True):
                    ids.append(doc_id)
                    texts.append(text)
                    size += len(text or "")
                    if size > 1 << 20:
                        yield from ((i, *found) for i, found in zip(ids, aligner.align(texts), strict=True))
                        ids, texts, size = [], [], 0
                yield from ((i, *found) for i, found in zip(ids, aligner.align(texts), strict=True))

        return _batches(rows(), schema)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(align, "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, links binary")


def count_links(aligned: DataFrame, pair_type: np.dtype, b_size: int) -> DataFrame:
    """(pair, n, best) for each distinct pair of linked tokens: how often it is linked, and whether its b token has no more frequent one."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def counted() -> pa.RecordBatch:
            pairs, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_pydict({"pair": pairs.astype(np.int64), "n": n.astype(np.int64)})

        for batch in batches:
            for links in batch.column("links"):
                held.append(np.frombuffer(links.as_py(), pair_type))
                size += len(held[-1])
                if size > LINKS:
                    yield counted()
                    held, size = [], 0
        if size:
            yield counted()

    counts = aligned.select("links").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    counts = counts.withColumn("b", F.col("pair") % b_size).checkpoint()
    most = counts.groupBy("b").agg(F.max("n").alias("most"))  # one row for each token of b
    return counts.join(most, "b").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def alignment_report(docs: DataFrame, tokenizers: tuple[str, bytes], folder: str) -> DataFrame:
    """What the alignment of every row of (doc_id, text) comes to; files are written in ``folder``.

    Columns: doc_id; ``n_a`` and ``n_b``, tokens of both; ``n_groups`` and ``n_links``;
    ``n_best``, links whose pair is the most frequent of its b token; ``count_sum``, the
    corpus-wide counts of all links' pairs; ``groups_sha256``. Texts that are null, empty
    or not given back by both tokenizers have zeros and an empty digest.
    """
    spark = docs.sparkSession
    aligner = Aligner(*tokenizers)
    pair_type, b_size = aligner.pair_type, aligner.b_size
    align_documents(docs, tokenizers).withColumn("row", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(f"{folder}/links")
    aligned = spark.read.parquet(f"{folder}/links")
    count_links(aligned, pair_type, b_size).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    parts = max(1, -(-counts.count() // PAIRS))
    for part in range(parts):
        counts.where(F.pmod(F.xxhash64("pair"), F.lit(parts)) == part).write.parquet(f"{folder}/parts/{part}")
    kept = ["row", "doc_id", "n_a", "n_b", "n_groups", "groups_sha256"]

    def look_up(part: int) -> DataFrame:
        """The share of each document's figures that comes from one part of the counts."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            system, path = files.locate(f"{folder}/parts/{part}")
            table = ds.dataset(path, filesystem=system, format="parquet").to_table(columns=["pair", "n", "best"]).sort_by("pair")
            pairs = table["pair"].to_numpy().astype(pair_type)
            n, best = table["n"].to_numpy(), table["best"].to_numpy()
            for batch in batches:
                sums, bests, sizes = [], [], []
                for links in batch.column("links"):
                    own = np.frombuffer(links.as_py(), pair_type)
                    at = np.minimum(np.searchsorted(pairs, own), len(pairs) - 1)
                    here = at[pairs[at] == own] if len(own) else at
                    sums.append(int(n[here].sum()))
                    bests.append(int(np.count_nonzero(best[here])))
                    sizes.append(len(own))
                columns = [batch.column(c) for c in kept] + [pa.array(v, pa.int64()) for v in (sizes, bests, sums)]
                yield pa.RecordBatch.from_arrays(columns, [*kept, "n_links", "n_best", "count_sum"])

        return aligned.select(*kept, "links").mapInArrow(run, "row long, doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, n_links long, n_best long, count_sum long")

    found = reduce(DataFrame.unionByName, map(look_up, range(parts)))
    if parts > 1:
        found = found.groupBy(*kept, "n_links").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")

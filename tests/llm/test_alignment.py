"""Aligning two tokenizers, compared with whole texts encoded at once and every pair of tokens tried."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter
from itertools import accumulate

import pytest

from sapor.llm import alignment
from sapor.llm.bpe import byte_letters


@pytest.fixture(scope="module")
def encode():
    """A function from a text to the (id, bytes) of its tokens in both tokenizers."""
    import sentencepiece
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, alignment.BYTE_LEVEL_FILE))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, alignment.PIECE_FILE))
    of_letter = {c: bytes([i]) for i, c in enumerate(byte_letters())}

    def piece_bytes(i: int) -> bytes:
        piece = b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()

    def run(text: str):
        ids = a.encode(" " + text, add_special_tokens=False)
        return [(i, b"".join(map(of_letter.get, t))) for i, t in zip(ids.ids, ids.tokens)], [(i, piece_bytes(i)) for i in b.encode(text)]

    return run


def brute_force(texts: list[str | None], encode) -> list[tuple]:
    """Each text's figures, with all pairs of its tokens compared."""
    linked, digests = [], []
    for text in texts:
        a, b = encode(text) if text else ([], [])
        whole = (" " + (text or "")).encode()
        if not text or b"".join(x for _, x in a) != whole or b"".join(x for _, x in b) != whole:
            a, b = [], []
        ends = [[*accumulate((len(x) for _, x in side), initial=0)] for side in (a, b)]
        linked.append([(a[i][0], b[j][0]) for i in range(len(a)) for j in range(len(b)) if ends[0][i] < ends[1][j + 1] and ends[1][j] < ends[0][i + 1]])
        cuts = sorted({*ends[0]} & {*ends[1]})
        part = lambda side, at, low, high: ",".join(str(t[0]) for t, e in zip(side, at[1:]) if low < e <= high)
        said = ";".join(f"{part(a, ends[0], x, y)}|{part(b, ends[1], x, y)}" for x, y in zip(cuts, cuts[1:]))
        digests.append((len(a), len(b), len(cuts) - 1, hashlib.sha256(said.encode()).hexdigest() if a else ""))
    counts = Counter(pair for pairs in linked for pair in pairs)
    most: dict[int, int] = {}
    for (_, b), n in counts.items():
        most[b] = max(n, most.get(b, 0))
    return [(*d[:3], len(p), sum(counts[x] == most[x[1]] for x in p), sum(counts[x] for x in p), d[3]) for d, p in zip(digests, linked, strict=True)]


def odd_texts() -> list[str | None]:
    rnd = random.Random(8)
    letters = ["a", "b", "the", " ", "  ", "\n", " \n ", "\t", "é", "漢", "\U0001f600", " ", " ", "'s", "12", ".", "ß", "́", "𒀀", "\x1f", "\r"]
    made = ["".join(rnd.choice(letters) for _ in range(rnd.randrange(1, 60))) for _ in range(300)]
    return [*made, None, "", " ", "▁ x", "<|endoftext|> <s></s>", "<unk>", "<0x41>", "x" * 3000, "  two", "end  ", "𒀀𒀁 𒀂"]


def test_alignment_equals_brute_force(spark, encode, tmp_path, monkeypatch):
    texts = odd_texts()
    texts += texts[:20]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, links int")
    wanted = brute_force(texts, encode)
    for k, pairs in enumerate((alignment.PAIRS, 300)):  # with few pairs at a time, counts are looked up in several parts
        monkeypatch.setattr(alignment, "PAIRS", pairs)
        got = {r.doc_id: tuple(r)[1:] for r in alignment.alignment_report(docs, alignment.read_tokenizers(), f"{tmp_path}/{k}").collect()}
        assert [got[i] for i in range(len(texts))] == wanted


def test_empty_tables_and_repeated_rows(spark, tmp_path):
    docs = spark.createDataFrame([(None, "Same text"), (None, "Same text"), (3, None)], "doc_id long, text string")
    tokenizers = alignment.read_tokenizers()
    got = [(r.doc_id, r.n_links > 0) for r in alignment.alignment_report(docs, tokenizers, f"{tmp_path}/a").collect()]
    assert sorted(got, key=str) == [(3, False), (None, True), (None, True)]
    assert alignment.alignment_report(docs.limit(0), tokenizers, f"{tmp_path}/b").count() == 0


def test_pieces_met_lately_stay_known(monkeypatch):
    """Words in frequent use are aligned once, however many rare ones come between them."""
    monkeypatch.setattr(alignment, "KNOWN", 20)
    aligner = alignment.Aligner(*alignment.read_tokenizers())
    aligned = []
    align = aligner._align
    monkeypatch.setattr(aligner, "_align", lambda piece, a, b: aligned.append(piece) or align(piece, a, b))
    texts = [f"often {k} used {'x' * 80}{k}" for k in range(60)]
    one_by_one = [found for t in texts for found in aligner.align([t])]
    assert aligned.count(" often") == aligned.count(" used") == 1
    assert one_by_one == [*alignment.Aligner(*alignment.read_tokenizers()).align(texts)]

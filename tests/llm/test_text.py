"""Operators on single texts: tokens, languages, quality measures and rules."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sapor.llm import bpe, language, quality, range_coder, token_files


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE))


def odd_texts() -> list[str]:
    rnd = random.Random(5)
    made = ["".join(rnd.choice(letters) for _ in range(9000)) for letters in ("ab", "etaoinshrdlu", "the in an.", "=-!*")]
    return [*made, "", " \n ", "a" * 7000, "ΑΣ ΣΑΣ. é x\x1cy <|endoftext|>ab<|startoftext|> it's I'LL 12 ½ 漢字 \U0001f600", "é" * 5000]


def test_tokens_equal_the_library_for_any_piece_size(library):
    vocabulary = bpe.read_vocabulary()
    encoder, decoder = bpe.Encoder(vocabulary, memo_entries=50), bpe.Decoder(vocabulary)
    for size in (100, 1 << 20):
        for text, ids in zip(odd_texts(), encoder.encode(odd_texts(), size), strict=True):
            wanted = library.encode(text, add_special_tokens=False).ids
            assert np.frombuffer(ids, "<u4").tolist() == wanted
            assert decoder.decode(ids) == library.decode(wanted, skip_special_tokens=False)


def test_restored_text_joins_split_characters():
    vocabulary = bpe.read_vocabulary()
    ids = next(bpe.Encoder(vocabulary).encode(["Grüße 漢字"]))
    pieces = [ids[at : at + 4] for at in range(0, len(ids), 4)]
    assert "".join(bpe.Decoder(vocabulary).restore(pieces)).split() == ["grüße", "漢字"]


def test_round_trip_keeps_every_row(spark):
    docs = spark.createDataFrame([(1, "Hi there", "x"), (1, "Hi there", "x"), (None, None, "y"), (2, "", None)], "doc_id long, text string, ids string")
    got = {(r.doc_id, r.n_tokens) for r in bpe.round_trip(docs, bpe.read_vocabulary()).collect()}
    assert got == {(1, 2), (None, 0), (2, 0)}
    assert bpe.round_trip(docs.limit(0), bpe.read_vocabulary()).count() == 0


@pytest.mark.parametrize("ids", [[], [7], [3] * 5000, list(range(3000)), [2**21 - 1, 0]])
def test_range_coder_round_trip(ids):
    block = range_coder.encode_block(np.array(ids, "<u4"))
    assert range_coder.decode_block(block).tolist() == ids


def test_range_coder_compresses_and_finds_damage():
    rnd = np.random.default_rng(0)
    ids = (rnd.zipf(1.4, 60_000) % 40_000).astype("<u4")
    block = bytearray(range_coder.encode_block(ids))
    assert (range_coder.decode_block(bytes(block)) == ids).all() and len(block) < 2 * len(ids)
    block[len(block) // 2] ^= 1
    with pytest.raises(ValueError):
        range_coder.decode_block(bytes(block))


def test_token_files_return_documents_in_order(spark, library, tmp_path):
    texts = {5: "The end", 1: None, 3: "in the beginning", -2: ""}
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    written = token_files.write_tokens(docs, bpe.read_vocabulary(), str(tmp_path)).checkpoint()
    rows, start = sorted(token_files.read_tokens(written).collect()), 0
    assert [r.doc_id for r in rows] == sorted(texts)
    for r in rows:
        wanted = [*library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 1]
        assert (r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) == (start, len(wanted), wanted)
        start += len(wanted)
    assert token_files.file_round_trip(docs.limit(0), bpe.read_vocabulary(), str(tmp_path)).count() == 0


def test_languages_on_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = language.identify_languages(docs).where("held_out and lang is not null")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.97


def test_texts_without_letters_are_undetermined(spark):
    docs = spark.createDataFrame([(1, "the cat and the dog", "en"), (4, "der Hund und die Katze", "de"), (5, "12 !?", None), (None, None, None)], "doc_id long, text string, lang string")
    profiles = language.learn_profiles(docs)
    got = {r.doc_id: r.f.lang_pred for r in docs.select("doc_id", language.classifier(profiles)("text").alias("f")).collect()}
    assert got == {1: "en", 4: "de", 5: "und", None: "und"}
    assert {r.doc_id for r in language.keep_identified(docs).collect()} == {1, 4}
    assert language.identify_languages(docs.limit(0)).count() == 0


def test_long_texts_count_like_short_ones(monkeypatch):
    text = "Der Hund, die Katze. " * 20
    whole = language.ngram_counts(text)
    monkeypatch.setattr(language, "PIECE", 7)
    assert all((a == b).all() for a, b in zip(whole, language.ngram_counts(text), strict=True))


def measures(text: str | None) -> tuple[int, ...]:
    words = [w for w in (text or "").replace("\t", " ").replace("\n", " ").split(" ") if w]
    windows = [*zip(words, words[1:], words[2:])]
    seen = Counter(windows)
    repeated = {k for i, w in enumerate(windows) if seen[w] > 1 for k in (i, i + 1, i + 2)}
    lines = [x for x in (text or "").split("\n") if x.strip(" \t")]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated)


def test_measures_match_brute_force(spark):
    rnd = random.Random(3)
    texts = ["".join(rnd.choice(["a ", "b ", "c\n", "é", "# ", "\t"]) for _ in range(rnd.randrange(90))) for _ in range(150)] + [None, "", "a b"]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").withColumn("n_words", F.lit("clash"))
    for r in quality.add_measures(docs).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == measures(texts[r.doc_id])


def test_binomial_tail_is_exact(spark):
    cases = [(0, 10, 0.1), (3, 200, 0.03), (40, 900, 0.05), (5, 5, 0.2)]
    for k, n, p in cases:
        got = spark.range(1).select(quality.binomial_tail(F.lit(k), F.lit(n), p)).first()[0]
        assert got == pytest.approx(sum(math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1)), rel=1e-9)


def test_rules_need_enough_labels(spark):
    """Made-up documents: clean prose, and the same with a symbol after each word."""
    prose = " ".join(f"word{i}" for i in range(60))
    rows = [(i, prose if i % 4 else prose.replace(" ", "%% "), "aa" if i < 1200 else "bb") for i in range(1220)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = docs.select("doc_id", (F.col("doc_id") % 4 > 0).cast("int").alias("quality"))
    kept = {r.doc_id for r in quality.quality_report(docs, labels).where("kept").collect()}
    assert kept == {i for i in range(1220) if i % 4 or i >= 1200}
    assert {r.doc_id for r in quality.keep_good(docs, labels).collect()} == kept
    assert quality.quality_report(docs.limit(0), labels).count() == 0


def test_long_texts_are_cut_only_where_the_library_splits(library):
    text = "aa!!\x1c!!bb cc"
    encoder = bpe.Encoder(bpe.read_vocabulary())
    for size in range(1, len(text)):
        ids = next(encoder.encode([text], size))
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_marks_without_letters_have_no_language():
    profiles = {"de": language.ngram_counts("das ist gut")[0].tolist(), "en": language.ngram_counts("this is good")[0].tolist()}
    classifier = language.Classifier(profiles)
    assert classifier.classify("\u2764\ufe0f 12 !") == (language.UNDETERMINED, 0.0)
    assert classifier.classify("Das ist")[0] == "de"

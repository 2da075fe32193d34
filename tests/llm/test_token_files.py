"""Token files give back exactly the ids that the tokenizer makes of each whole text."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from paysift.llm import token_files
from paysift.llm.token_files import LANES, decode, encode, frequencies, read_token_files, text_ids, write_token_files


def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("size", [0, 1, LANES, LANES + 1, 20_000])
def test_coder_round_trip(size):
    draw = np.random.default_rng(size)
    for ids in (draw.zipf(1.3, size) % 49_000, np.full(size, 7)):
        freq = frequencies(np.bincount(ids, minlength=49_001))
        assert (decode(*encode(ids, freq), freq, size) == ids).all()


def test_words_give_the_ids_of_the_whole_text():
    path = vocabulary()
    whole = Tokenizer.from_file(path)
    draw = random.Random(4)
    pieces = ["The", "É", "é́", "don't", "x's", "!'s", ",", "...", "12.5", "ABC!!", "a.b", " ", "Σ", "İ", "日本", "re.", "ing,", "🙂", "'ll", "$%"]
    pieces += ["<|endoftext|>", "<|ENDOFTEXT|>", "<|StartOfText|>", "<|"]
    for _ in range(500):
        text = "".join(draw.choice(pieces) + draw.choice(["", " ", "\n", "\t "]) for _ in range(12))
        assert text_ids(text.encode(), path).tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)


def test_files_round_trip(spark, tmp_path, monkeypatch):
    path = vocabulary()
    whole = Tokenizer.from_file(path)
    monkeypatch.setattr(token_files, "FRAME_IDS", 50)
    rows = [(i * 3 % 101, "Some words, of text " * (i % 7)) for i in range(101)] + [(500, None), (501, ""), (500, "twice")]
    rows += [(None, "no id")]
    df = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, shard int").repartition(5)
    write_token_files(df, str(tmp_path / "out"), shard_bytes=1000)
    found = sorted(read_token_files(spark, str(tmp_path / "out")).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == sorted((i for i, _ in rows), key=lambda i: (i is not None, i))
    at, texts = 0, {}
    for r in found:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert (r.start, r.n_tokens) == (at, len(ids))
        texts.setdefault(r.doc_id, []).append(ids)
        at += len(ids)
    wanted = {}
    for doc, text in rows:
        wanted.setdefault(doc, []).append([*whole.encode(text or "", add_special_tokens=False).ids, 1])
    assert {k: sorted(v) for k, v in texts.items()} == {k: sorted(v) for k, v in wanted.items()}


def test_empty_table(spark, tmp_path):
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path / "none"), vocabulary())
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0

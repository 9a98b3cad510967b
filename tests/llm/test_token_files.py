"""Token ids: whole texts against the tokenizer itself, and files against what was written."""

import os
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from keelson.llm.encoder import Encoder
from keelson.llm.token_files import packed, read_token_files, unpacked, write_token_files
from keelson.session import run_folder

TOKENIZERS = os.environ["TOKENIZER_DIR"]
BYTES = os.path.join(TOKENIZERS, "byte_bpe_50k.json")


def odd_texts(count):
    """Texts made of what tokenizers treat apart: accents, signs, white space, contractions, special tokens' names."""
    rng = random.Random(3)
    parts = ["a", "é", "Ö", "ß", " ", " ", "\n", "'", "s", "re", "1", "²", ".", "Ж", "漢", "\t", "́", "-", "_", "don't", "I'll", "<|endoftext|>", "ƒ", "😀", "  ", "\r\n", "\x85", " "]
    return [None, "", "word " * 3000, *("".join(rng.choice(parts) for _ in range(rng.randint(0, 14))) for _ in range(count))]


def test_encoder_equals_the_tokenizer():
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        path = os.path.join(TOKENIZERS, name)
        with open(path, encoding="utf-8") as file:
            encoder = Encoder(file.read())
        plain = Tokenizer.from_file(path)
        plain.encode_special_tokens = True
        texts = odd_texts(5000)
        for _ in range(2):  # the second time from memory
            for text, ids in zip(texts, encoder.texts(pa.array(texts))):
                assert ids.tolist() == plain.encode(text or "", add_special_tokens=False).ids, repr(text)
    assert list(encoder.texts(pa.array([], pa.string()))) == []


def test_numbers_of_all_widths():
    rng = np.random.default_rng(4)
    for count in (0, 1, 4, 5, 1000):
        numbers = (2.0 ** rng.uniform(0, 32, count)).astype(np.uint32) - np.uint32(1)
        assert (unpacked(*packed(numbers), count) == numbers).all()
    assert len(packed(np.zeros(1000, np.uint32))[1]) == 1000


def test_files_hold_all_documents_in_order(spark):
    texts = odd_texts(300)
    rows = [(5 * i % 307 - 9, t, "own") for i, t in enumerate(texts)] + [(None, "lost", "own"), (None, None, "own"), (7, "again", "own")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(5)
    folder = run_folder(spark, "test-tokens")
    write_token_files(docs, folder, BYTES, 0)
    found = read_token_files(spark, folder).orderBy("start").collect()
    plain = Tokenizer.from_file(BYTES)
    plain.encode_special_tokens = True
    want = sorted(((-1e9 if key is None else key), plain.encode(text or "", add_special_tokens=False).ids + [0]) for key, text, _ in rows)
    assert sorted(((-1e9 if r.doc_id is None else r.doc_id), np.frombuffer(r.ids, "<u4").tolist()) for r in found) == want
    assert [-1e9 if r.doc_id is None else r.doc_id for r in found] == [key for key, _ in want]  # in order
    assert [r.start for r in found] == (np.cumsum([0] + [r.n_tokens for r in found])[:-1]).tolist()
    write_token_files(docs.filter(F.lit(False)), folder + "-empty", BYTES, 0)
    assert read_token_files(spark, folder + "-empty").count() == 0

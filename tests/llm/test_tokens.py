import os
import random
import string

import pytest
import sentencepiece
import tiktoken
from pyspark.sql import functions as F

from acadstar.llm import byte_bpe, token_counts

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Made up: spacing, digits, contractions, other scripts, special strings and unusual characters.
TEXTS = [None, "", " ", "  two  spaces ", "It's 2024, isn't it?\n\n\tYes.", "Đại học Bách khoa", "漢字 と かな 😀😀",
         "<s> </s> <|endoftext|> ▁mark ▁▁", "a　b c\x1fd", "näive \r\n x", "word " * 3000, "x" * 5000]


@pytest.fixture(scope="module")
def texts(spark):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS + TEXTS[:5])],
                                 "doc_id long, text string, token_ids string")


def test_byte_bpe_matches_the_library_and_round_trips(texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as f:
        codec = byte_bpe.Codec(f.read())
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=codec.ranks, special_tokens={})
    rows = byte_bpe.encode_and_decode(texts, byte_bpe.read_ranks(path)).collect()
    assert len(rows) == len(TEXTS) + 5
    for row in rows:
        text = (TEXTS + TEXTS[:5])[row.doc_id] or ""
        assert row.token_ids == library.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()


def test_very_long_words_match_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    codec = byte_bpe.Codec(byte_bpe.read_ranks(path))
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=codec.ranks, special_tokens={})
    rng = random.Random(4)
    words = ["".join(rng.choices(letters, k=n)) for letters in (string.ascii_letters, "ab", "the", "aé漢", "=-_*", "漢", "é")
             for n in (193, 700, 5000)] + ["".join(rng.choices(string.ascii_letters, k=100_000))]
    assert codec.encode(words).to_pylist() == library.encode_ordinary_batch(words)


def test_token_counts_match_the_library(texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    for row in token_counts.count_tokens(texts, token_counts.read_model(path)).collect():
        text = (TEXTS + TEXTS[:5])[row.doc_id] or ""
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), len(library.encode(text))), text[:40]


def test_empty_table(texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    assert token_counts.count_tokens(texts.where(F.lit(False)), token_counts.read_model(path)).count() == 0

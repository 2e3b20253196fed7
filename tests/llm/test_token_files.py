import os
import random
import zlib
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from repopulse.llm import token_files
from tests.llm.rows import docs, odd_docs


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY)


def check(spark, table, folder, vocabulary, **settings):
    """Round trip against encoding whole texts one by one."""
    tokenizer = Tokenizer.from_file(vocabulary)
    token_files.write_tokens(table, folder, vocabulary, **settings)
    found = {r.key: r for r in token_files.read_documents(spark, folder).collect()}
    start = 0
    for r in sorted(table.collect(), key=lambda r: r.doc_id):
        ids = [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2]
        crc = zlib.crc32(np.array(ids, "<u4").tobytes())
        assert tuple(found[r.doc_id])[1:] == (start, len(ids), crc)
        start += len(ids)
    assert len(found) == table.count()


def test_documents_come_back_in_order(spark, data_dir, workdir, vocabulary):
    check(spark, spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet"), f"{workdir}/t", vocabulary)


def test_unusual_texts(spark, workdir, vocabulary):
    texts = ["it's, don't.. é, é, 12, a.b, \x1c x\x1d \x00 a\x00b", None, "", "  x y\u0085z", "<|endoftext|>, ΟΔΟΣ ΣΑΣ, ﬁ 𝔘"]
    check(spark, docs(spark, texts), f"{workdir}/t", vocabulary, length=8)


def test_words_are_encoded_as_in_whole_texts(vocabulary):
    """Made-up words of characters that change, join or split next to others."""
    tokenizer, encoder = Tokenizer.from_file(vocabulary), token_files.Encoder(vocabulary)
    rng = random.Random(1)
    characters = [*"aBstT'.,$<|>7", *"éÉßΣςİǅŉﬁªй中가", "\u0301", "\u0331", "\u1100", "\u1161", "\u0374", "\u212b", "\u0e33"]
    words = ["".join(rng.choices(characters, k=rng.randrange(1, 7))) for _ in range(20_000)]
    for start in range(0, len(words), 100):
        text = " ".join([*words[start:start + 100], "<|ENDOFTEXT|> x<|endoftext|>. don't."])
        (found,) = encoder.encode([text.encode()])
        assert np.frombuffer(found, encoder.kind).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_words_of_letters_skip_the_slow_steps(vocabulary):
    encoder, texts = token_files.Encoder(vocabulary), []

    def encode(some, **settings):
        texts.extend(some)
        return tokenizer.encode_batch_fast(some, **settings)

    tokenizer = encoder.tokenizer
    encoder.tokenizer = SimpleNamespace(encode_batch_fast=encode)
    encoder.encode(["Été, words of letters. And words; a1".encode()])
    assert sorted(texts) == [",", ".", ";", "a1"]


def test_files_hold_rows_of_equal_length_without_copying(spark, workdir, vocabulary):
    token_files.write_tokens(docs(spark, ["a b c d e f g"] * 3), f"{workdir}/t", vocabulary, length=16)
    total = 0
    for name in os.listdir(f"{workdir}/t/sequences"):
        with pa.memory_map(f"{workdir}/t/sequences/{name}") as source:
            before = pa.total_allocated_bytes()
            table = pa.ipc.open_file(source).read_all()
            assert pa.total_allocated_bytes() == before
            assert table.schema == token_files.schema(16, np.dtype("<u2"))
            total += sum(map(sum, table["mask"].to_pylist()))
    assert total == 24


def test_odd_rows(spark, workdir, vocabulary):
    table = odd_docs(spark)
    token_files.write_tokens(table, f"{workdir}/t", vocabulary)
    rows = token_files.read_documents(spark, f"{workdir}/t").collect()
    assert len(rows) == table.count() and [r.start for r in rows if r.key is None] == [0]
    token_files.write_tokens(table.limit(0), f"{workdir}/none", vocabulary)
    assert token_files.read_documents(spark, f"{workdir}/none").count() == 0

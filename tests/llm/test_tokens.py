"""Token files: the same ids as the tokenizers library gives, after an exact round trip."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tests.conftest import data_dir

from katalo.llm import tokens


def expected(rows):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokens.default_tokenizer())
    out, start = [], 0
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        out.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes())))
        start += len(ids)
    return out


def result(df):
    return sorted(tuple(r) for r in tokens.encoded_corpus(df, tokens.default_tokenizer()).collect())


def test_odd_texts(spark):
    texts = [None, "", " ", "Don't  STOP it's\x1c<|endoftext|>x <|startoftext|>", "é ́e ẛ̣", "数据 42 🙂\x00\r\n", "Ab " * 400_000,
             "ΣΑΣ ΑΣ' 's 't", "a​b c　d"]
    rows = list(enumerate(texts))
    df = spark.createDataFrame([(i, t, 1) for i, t in reversed(rows)], "doc_id long, text string, start int").repartition(4)
    assert result(df) == expected(rows)
    assert result(df.limit(0)) == []
    assert result(spark.createDataFrame([(7, "a b"), (7, "a b")], "doc_id long, text string")) == expected([(7, "a b")] * 2)


def test_documents(spark):
    df = spark.read.parquet(os.path.join(data_dir("sf0.01"), "documents.parquet")).select("doc_id", "text")
    assert result(df) == expected(sorted((r.doc_id, r.text) for r in df.collect()))


def test_blocks_open_at_any_checkpoint_and_notice_damage():
    rng = np.random.default_rng(2)
    ids = np.minimum(rng.geometric(0.01, 700_000), 3000)
    names, n = np.unique(ids, return_counts=True)
    share = n * ((1 << tokens.SLOT_BITS) - len(n)) // n.sum() + 1
    share[0] += (1 << tokens.SLOT_BITS) - share.sum()
    coder = tokens.Coder(names, share.astype(np.uint64))
    block = coder.encode(ids)
    entropy = -(n * np.log2(n / n.sum())).sum() / 8
    assert len(block["code"]) < 1.01 * entropy
    assert (coder.decode(len(ids), **block) == ids).all()
    stretch = tokens.LANES * tokens.CHECKPOINT_STEPS
    assert (coder.decode(len(ids), **block, checkpoint=1, stretches=1) == ids[stretch : 2 * stretch]).all()
    damaged = bytearray(block["code"])
    damaged[-999] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        coder.decode(len(ids), **block | {"code": bytes(damaged)})

"""Token ids in packed files against plain encoding. All texts are made up for the tests."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from optscreen.llm import packed_ids

TEXTS = [
    "plain words, plain words", "", None, " ", "  two  spaces \n\n and breaks ", "tab\there it's we'll 12 345.6", "no break  wide　space",
    "café naïve über Жук 中文 字 \U0001f600 \U0001f600", "<|endoftext|> in <|endoftext|>text <|endoftext|>", "word " * 5000, "x" * 20000, "a b c d e", "\x1c \x85 end ",
]


@pytest.fixture(scope="module")
def tokenizer():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return f"{folder}/byte_bpe_50k.json"


@pytest.mark.parametrize("bits", [1, 3, 7, 8, 13, 16, 17, 31])
def test_fields_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 64)
    data = np.r_[packed_ids.pack(ids, bits), np.zeros(8, np.uint8)]
    assert len(data) == 8 * bits + 8
    assert np.array_equal(packed_ids.unpack(data, np.arange(64) * bits, bits), ids)


def test_files_hold_what_the_tokenizer_gives(spark, tokenizer, scratch):
    from tokenizers import Tokenizer

    rows = [(7 * i - 20, t, "clash") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(3)
    packed_ids.write_ids(docs, f"{scratch}/ids", tokenizer, 2)
    found = packed_ids.read_ids(spark, f"{scratch}/ids")
    tool = Tokenizer.from_file(tokenizer)
    want = {i: [*tool.encode(t or "", add_special_tokens=False).ids, 2] for i, t, _ in rows}
    got = {r.doc_id: r for r in found.collect()}
    assert {i: r.ids for i, r in got.items()} == want
    start = 0
    check = {r.doc_id: r for r in packed_ids.digests(found).collect()}
    for i in sorted(want):
        assert got[i].start == start
        assert tuple(check[i]) == (i, start, len(want[i]), zlib.crc32(np.array(want[i], "<u4").tobytes()))
        start += len(want[i])

    for name in pq.read_table(f"{scratch}/ids/{packed_ids.INDEX}")["file"].to_pylist():
        file = packed_ids.PackedFile(f"{scratch}/ids/{name}")
        for at, doc in enumerate(file.doc_ids.to_pylist()):
            assert file.ids(at).tolist() == want[doc]
            assert file.ids(at, 3, 11).tolist() == want[doc][3:11]
            assert file.ids(at, -2).tolist() == want[doc][-2:]
        file.close()


def test_any_tokenizer_and_missing_ids(spark, tokenizer, scratch):
    other = tokenizer.replace("byte_bpe_50k", "word_bpe_49k")
    docs = spark.createDataFrame([(None, "first"), (5, "Twice told"), (5, "Twice told")], "doc_id long, text string")
    packed_ids.write_ids(docs, f"{scratch}/ids", other, 49407)
    from tokenizers import Tokenizer

    tool = Tokenizer.from_file(other)
    got = sorted((r.start, r.doc_id, r.ids) for r in packed_ids.read_ids(spark, f"{scratch}/ids").collect())
    ids = [[*tool.encode(t, add_special_tokens=False).ids, 49407] for t in ("first", "Twice told")]
    assert got == [(0, None, ids[0]), (len(ids[0]), 5, ids[1]), (len(ids[0]) + len(ids[1]), 5, ids[1])]


def test_empty_table(spark, tokenizer):
    assert packed_ids.stored_ids(spark.createDataFrame([], "doc_id long, text string"), tokenizer).collect() == []

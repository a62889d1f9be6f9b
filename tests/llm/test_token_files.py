"""Packed ids and token files against the tokenizer itself. All texts are made up."""

import glob
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from opsframe.llm import token_files
from opsframe.llm.token_files import TokenFile, pack_ids, read_token_files, unpack_ids, write_token_files


@pytest.mark.parametrize("bits", [1, 7, 8, 13, 16, 17, 32])
def test_ids_survive_packing(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 1003).astype(np.uint32)
    packed = pack_ids(ids, bits)
    assert len(packed) == -(-1003 // 8) * bits
    for start, count in ((0, 1003), (5, 1), (8, 16), (1000, 3), (17, 500), (3, 0)):
        assert (unpack_ids(packed, bits, start, count) == ids[start : start + count]).all()


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_files_give_back_every_document(spark, tmp_path, monkeypatch, model):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_files, "BLOCK_IDS", 50)  # read by the writer when it is pickled with its task
    tokenizer = Tokenizer.from_file(model)
    words = np.random.default_rng(2).integers(0, 999, 4000)
    texts = [" ".join(f"w{x}" for x in words[i * 7 : i * 7 + i % 90]) for i in range(300)]
    rows = [(3 * i - 50, text, 1, "x") for i, text in enumerate(texts)] + [(5000, None, 1, "x"), (5001, "", 1, "x"), (5001, "", 1, "x"), (5002, "long " * 9000, 1, "x"), (None, "no id", 1, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int, ids string").repartition(5)
    path = str(tmp_path / "tokens")
    write_token_files(docs, path, model, blocks=3)
    found = read_token_files(spark, path).orderBy("start").collect()
    at = 0
    for (doc_id, text, *_), row in zip(sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)), found, strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, at, len(ids))
        assert np.frombuffer(row.ids, np.uint32).tolist() == ids
        at += len(ids)
    for name in glob.glob(f"{path}/part-*"):
        if os.path.getsize(name):
            file = TokenFile(np.memmap(name, np.uint8, "r"))
            whole = file.ids(0, file.size)
            assert file.bits == 16 and file.size == file.documents["n_tokens"].to_numpy().sum()
            for row in range(0, file.documents.num_rows, 11):
                start, count = file.documents["start"][row].as_py(), file.documents["n_tokens"][row].as_py()
                assert (file.document(row) == whole[start : start + count]).all()


def test_text_ids_and_empty_tables(spark, tmp_path, model):
    docs = spark.createDataFrame([("b", "two"), ("a", "one")], "doc_id string, text string")
    write_token_files(docs, str(tmp_path / "named"), model)
    assert [(r.doc_id, r.start) for r in read_token_files(spark, str(tmp_path / "named"), "string").orderBy("start").collect()] == [("a", 0), ("b", 2)]
    write_token_files(docs.filter(F.lit(False)), str(tmp_path / "none"), model)
    assert read_token_files(spark, str(tmp_path / "none"), "string").collect() == []


def test_sequences_can_be_put_together(spark, model):
    from tokenizers import Tokenizer

    from opsframe.llm.packing import pack, token_pieces

    texts = {f"d{i}": " ".join(f"w{x}" for x in range(i, i * 3)) for i in range(60)}
    docs = spark.createDataFrame([(i, text) for i, text in texts.items()], "doc_id string, text string").repartition(4)
    rows = pack(token_pieces(docs, model, 64), 64).withColumn("rank", F.lit(1)).orderBy("sequence_id", "offset").collect()
    tokenizer, pieces, filled = Tokenizer.from_file(model), {}, {}
    for row in rows:
        assert row.offset == filled.get(row.sequence_id, 0)
        filled[row.sequence_id] = row.offset + row.length
        pieces.setdefault(row.doc_id, {})[row.piece] = np.frombuffer(row.ids, np.uint32).tolist()
    assert max(filled.values()) <= 64
    for doc_id, text in texts.items():
        assert sum((pieces[doc_id][n] for n in sorted(pieces[doc_id])), []) == tokenizer.encode(text, add_special_tokens=False).ids + [1]

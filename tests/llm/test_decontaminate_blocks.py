"""Test items in many blocks find the same as in one, and as a search for every window. All texts are made up."""

import numpy as np

from opsframe.llm import decontaminate as module
from opsframe.llm.decontaminate import contaminated_spans, decontaminate


def test_blocks_and_brute_force_agree(spark, monkeypatch):
    random = np.random.default_rng(6)
    words = lambda n: [f"w{x}" for x in random.integers(0, 30, n)]
    items = [(f"q{i}", words(n)) for i, n in enumerate([4, 6, 9, 2, 1, 0, 5, 12] * 3)] + [("copy", ["w1", "w2"]), ("copy2", ["w1", "w2"])]
    docs = [(i, words(n)) for i, n in enumerate([0, 1, 3, 40, 200, 90, 7, 60])]
    documents = spark.createDataFrame([(i, " ".join(w).upper(), "mine") for i, w in docs], "doc_id long, text string, hit_items string")
    benchmark = spark.createDataFrame([(i, ", ".join(w)) for i, w in items], "item_id string, text string")

    def found():
        rows = contaminated_spans(documents, benchmark, width=4).collect()
        cut = decontaminate(documents, benchmark, width=4, most_hit=0.9)
        assert cut.columns == documents.columns
        return {r.doc_id: ([tuple(s) for s in r.hit_spans], r.hit_items, r.n_words) for r in rows}, sorted((r.doc_id, r.text) for r in cut.collect())

    whole = found()
    for doc_id, own in docs:
        hit, owners = [False] * len(own), set()
        for item, text in items:
            length = min(4, len(text))
            windows = {tuple(text[i : i + length]) for i in range(len(text) - length + 1)} if text else set()
            for start in range(len(own) - length + 1):
                if tuple(own[start : start + length]) in windows:
                    hit[start : start + length] = [True] * length
                    owners.add(item)
        spans, listed, n_words = whole[0][doc_id]
        assert [any(a <= i < b for a, b in spans) for i in range(len(own))] == hit
        assert (listed, n_words) == (sorted(owners), len(own))
    monkeypatch.setattr(module, "BLOCK_BYTES", 150)
    assert found() == whole

"""Rearranged texts against a version made of plain string work. All texts are made up, some to contain sentinels."""

import hashlib
import re

from opsframe.llm.fill_in_middle import fill_in_middle, restore_texts

TEXTS = [
    "one\ntwo\nthree\nfour", "ends with a line feed\n", "\n\n\n", "no line feed", "", None, "has <P> inside\nand more", "almost <P\n> but <S not\n M>",
    "ünïcödé ½\n日本語\n😀 end\n", "<\nP>\n<", "a\r\nb\r\n", "long " * 5000 + "\n" + "line\n" * 5000,
]


def expected(key: str, text: str, percent: int, spm_percent: int):
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    chance = hashlib.sha256(f"7:{key}".encode()).hexdigest()
    h = [int(chance[i : i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (lines[:a], lines[a:b], lines[b:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
        return len(lines), "plain", None, None, text
    if h[3] % 100 < spm_percent:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_arranged_and_restored(spark):
    rows = [(i, text, "mine", "too") for i, text in enumerate(TEXTS * 4)]
    docs = spark.createDataFrame([*rows, rows[0], (None, "without id\nbut text", None, None)], "doc_id long, text string, n string, output string")
    for percent, spm_percent in ((100, 50), (40, 20)):
        made = fill_in_middle(docs, percent=percent, spm_percent=spm_percent)
        back = restore_texts(made).collect()
        assert len(back) == len(rows) + 2
        texts = {i: text or "" for i, text, *_ in rows} | {None: "without id\nbut text"}
        for row, undone in zip(made.collect(), back, strict=True):
            text = texts[row.doc_id]
            assert (row.n, row.form, row.prefix_chars, row.middle_chars, row.output) == expected("" if row.doc_id is None else str(row.doc_id), text, percent, spm_percent)
            assert row.output_sha256 == hashlib.sha256(row.output.encode()).hexdigest()
            assert undone.text == text and undone.restored_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert {row.form for row in back} == {"plain", "psm", "spm"}
    assert restore_texts(fill_in_middle(docs.limit(0))).collect() == []

"""Texts rearranged for filling in the middle, against plain string slicing."""

import hashlib

import numpy as np

from tickpanel.llm.fill_in_middle import WideCharacters, fill_in_middle, restored

TEXTS = [None, "", "a", "é", "plain words only", "l'été　漢字 😀 end", "😀" * 50, "has a <M> mark", "<P", "x<S", "long é text " * 5000]


def test_positions_of_wide_characters():
    text = "aé漢😀b" * 3
    wide = WideCharacters(np.frombuffer(text.encode(), np.uint8))
    bytes_before = np.array([len(text[:k].encode()) for k in range(len(text) + 1)])
    np.testing.assert_array_equal(wide.byte_of(np.arange(len(text) + 1)), bytes_before)
    np.testing.assert_array_equal(wide.char_of(bytes_before), np.arange(len(text) + 1))


def test_forms_and_round_trip(spark):
    rows = [(i, text, 0) for i in [*range(40), None] for text in TEXTS]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n int")
    found = fill_in_middle(docs, seed=7).withColumn("back", restored("output", "form")).collect()
    assert len(found) == len(rows)
    assert sorted((str(r.doc_id), r.back) for r in found) == sorted((str(i), text or "") for i, text, _ in rows)
    for r in found:
        text, n = r.back, len(r.back)
        digest = hashlib.sha256(f"7:{'' if r.doc_id is None else r.doc_id}".encode()).hexdigest()
        draw = [int(digest[k : k + 8], 16) for k in (0, 8, 16, 24)]
        a, b = sorted(d % (n + 1) for d in draw[:2])
        assert r.n == n
        if not text or "<M>" in text or draw[2] % 100 >= 90:
            assert (r.form, r.output, r.prefix_chars, r.middle_chars) == ("plain", text, None, None)
        else:
            parts = (f"<P>{text[:a]}", f"<S>{text[b:]}")
            assert r.form == ("spm" if draw[3] % 100 < 20 else "psm")
            assert r.output == "".join(parts[::-1] if r.form == "spm" else parts) + f"<M>{text[a:b]}"
            assert (r.prefix_chars, r.middle_chars) == (a, b - a)
    assert {r.form for r in found} == {"plain", "psm", "spm"}


def test_empty_table(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).collect() == []

"""Corpus operators against plain Python versions, on small rows with odd cases."""

import hashlib
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tickpanel.llm import bpe, html_text, line_dedup, mixing, near_duplicates, quality_rules, sharding, token_counts, toxicity, vector_duplicates

SPACES = " \t\n\x0b\x0c\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return re.findall("[^ \t-\r]+", text or "")


def sentence(*numbers):
    return " ".join(f"word{n}" for n in numbers)


SHARED = "  This Line is shared by many documents "
TEXTS = [
    None,
    "",
    " \t\n",
    "É1 only three",
    f"{SHARED}\nfirst {sentence(*range(40))}",
    f"{SHARED.lower()}\nfirst {sentence(*range(40))}",
    f"{SHARED}\r\nother {sentence(*range(50, 90))}\n\n",
    f"{SHARED}\n{SHARED}\nfirst {sentence(*range(39))} changed",
    "same words again and " * 60,
    sentence(*range(5000)),  # a very long text
    "<|endoftext|> it's  #1 &  l'été　漢字 😀'll",
    sentence(*range(200, 260)),
    sentence(*range(200, 260)),
]


@pytest.fixture(scope="module")
def docs(spark):
    # n_words, row and kept are here to clash with names that the operators use themselves.
    rows = [(i, text, None if i % 5 == 0 else f"s{i % 3}", -1, "x", False) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_words int, row string, kept boolean")


def rows(df):
    return {r.doc_id: r for r in df.collect()}


def test_quality_rules(docs):
    judged = rows(quality_rules.apply_quality_rules(docs).select("row.doc_id", *quality_rules.STATISTICS, "base_failed", "kept"))
    assert len(judged) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        found, lines, covered = words(text), [x for x in (text or "").split("\n") if words(x)], set()
        windows = [tuple(found[k : k + 5]) for k in range(len(found) - 4)]
        count = Counter(windows)
        for k, window in enumerate(windows):
            covered |= set(range(k, k + 5)) if count[window] > 1 else set()
        symbols = sum((text or "").count(c) for c in "#*$%&|<>")
        expected = [len(found), sum(map(len, found)), symbols, len(lines) - len(set(lines)), len(covered)]
        assert [judged[i][c] for c in quality_rules.STATISTICS] == expected
        assert judged[i].base_failed == (len(found) < 10 or 100 * len(covered) > 20 * len(found))
        assert judged[i].kept == (not judged[i].base_failed)


def test_bad_host_takes_its_documents_along(spark):
    rows_ = [(i, "short", "bad") for i in range(400)] + [(i, sentence(*range(30)), "good") for i in range(400, 800)]
    rows_ += [(800, sentence(*range(30)), "bad")]
    kept = rows(quality_rules.apply_quality_rules(spark.createDataFrame(rows_, "doc_id long, text string, source string")).select("row.doc_id", "kept"))
    assert not kept[800].kept and all(kept[i].kept for i in range(400, 800))


def test_line_dedup(docs):
    held, key = defaultdict(set), lambda line: line.strip(SPACES).translate(LOWER)
    for i, text in enumerate(TEXTS):
        for line in (text or "").split("\n"):
            held[key(line)].add(i)
    result = rows(line_dedup.dedup_lines(docs).select("row.doc_id", "new_text", "n_lines", "n_dropped"))
    for i, text in enumerate(TEXTS):
        lines = (text or "").split("\n")
        left = [x for x in lines if len(key(x)) < 20 or len(held[key(x)]) < 3 or max(held[key(x)]) == i]
        assert (result[i].new_text, result[i].n_lines, result[i].n_dropped) == ("\n".join(left), len(lines), len(lines) - len(left))


def test_near_duplicates(docs):
    def shingles(text):
        found = words((text or "").translate(LOWER))
        return {tuple(found[k : k + 5]) for k in range(max(1, len(found) - 4))} if found else set()

    sets, component = [shingles(t) for t in TEXTS], list(range(len(TEXTS)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                old, new = max(component[i], component[j]), min(component[i], component[j])
                component = [new if c == old else c for c in component]
    result = rows(near_duplicates.near_duplicates(docs))
    assert [(result[i].n_shingles, result[i].component_id) for i in range(len(TEXTS))] == [(len(s), c) for s, c in zip(sets, component)]
    assert result[12].component_id == 11 and not result[12].kept


def test_split_cluster_stays_whole(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "PART_WEIGHT", 3000)
    texts = [(i, sentence(*range(i, i + 60))) for i in range(60)]  # a chain: only neighbours are alike
    result = near_duplicates.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.component_id for r in result} == {0}


def test_mixture_keeps_to_targets(spark):
    texts = [(i, sentence(*range(i % 7 + 1)), None if i % 10 == 0 else "big" if i % 3 else "small") for i in range(3000)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, source string")
    weights = mixing.cyclic_weights(docs)
    assert {r.source: r.weight for r in weights.collect()} == {"big": 5, "small": 2, None: 1}
    planned = mixing.plan_mixture(docs, weights).select("row.source", "size", "source_size", "target", "copies").toPandas()
    assert planned["copies"].isin([0, 1, 2]).all()
    for _, part in planned.groupby("source", dropna=False):
        assert abs((part["size"] * part["copies"]).sum() - part["target"].iloc[0]) <= 14
    assert mixing.mix_sources(docs, weights).count() == planned["copies"].sum()


def test_mixture_is_in_order_of_finish_time(spark):
    texts = [(i, sentence(*range(i % 7 + 1)), "big" if i % 3 else "small") for i in range(3000)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, source string")
    weights = mixing.cyclic_weights(docs)
    planned = mixing.plan_mixture(docs, weights).select("row.doc_id", "finish", "copies", (mixing.F.col("source_size") / mixing.F.col("target")).alias("round"))
    times = sorted((r.finish + k * r.round, r.doc_id) for r in planned.collect() for k in range(r.copies))
    assert [r.doc_id for r in mixing.mix_sources(docs, weights).collect()] == [doc_id for _, doc_id in times]


def test_shards_fit(docs):
    result = sharding.assign_shards(docs, 3000).select("row.doc_id", "n_bytes", "shard", "shard_bytes", "shard_docs").toPandas()
    assert len(result) == len(TEXTS)
    for _, shard in result.groupby("shard"):
        assert shard["n_bytes"].sum() == shard["shard_bytes"].iloc[0] and len(shard) == shard["shard_docs"].iloc[0]
        assert len(shard) == 1 or shard["n_bytes"].sum() <= 3000


def test_shards_of_repeated_rows_fit(spark):
    texts = [(1, "x" * 500)] * 40 + [(None, "y" * 700)] * 30 + [(i, "z" * 100) for i in range(2, 30)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    result = sharding.assign_shards(docs, 3000).select("row.doc_id", "n_bytes", "shard", "shard_bytes").toPandas()
    assert len(result) == len(texts) and (result["shard_bytes"] <= 3000).all()
    assert (result.groupby("shard")["n_bytes"].sum() == result.groupby("shard")["shard_bytes"].first()).all()
    again = sharding.assign_shards(docs.repartition(3), 3000).select("row.doc_id", "n_bytes", "shard", "shard_bytes").toPandas()
    order = ["shard", "n_bytes", "doc_id"]
    assert again.sort_values(order, ignore_index=True).equals(result.sort_values(order, ignore_index=True))


def test_codec_equals_library(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    result = rows(bpe.bpe_digests(docs, path))
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert result[i].n_tokens == len(ids)
        assert result[i].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert result[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_part_tokens_add_up(spark):
    parts = [["Title", "\n", "body te", "xt"], [None, "", "a"], [], None]
    docs = spark.createDataFrame(list(enumerate(parts)), "doc_id long, parts array<string>")
    result = token_counts.count_part_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).toPandas()
    assert result.groupby("doc_id").size().to_dict() == {0: 4, 1: 3}
    assert result["n_tokens"].tolist() == [1, 1, 2, 0, 0, 0, 1] and result["n_crossing"].sum() == 1


def test_main_text():
    page = """<title>No</title><nav><a href=x>Menu</a></nav><article><h1>Head &amp; more</h1><p>The first of the long texts is here and it has
    many words in it.<p>Short.</p><div class="comments">I was here and it was good for all of us to be in it.</div></article><footer>(c)</footer>"""
    text = "The first of the long texts is here and it has many words in it."
    assert html_text.main_text(page) == f"Head & more\n\n{text}\n\nShort."
    assert html_text.main_text(None) == html_text.main_text("") == ""


def test_short_blocks_follow_nearest_decided_block():
    long = "<p>" + "this is the text of a story that we want to keep and read for a while in the evening " * 3 + "</p>"
    menu = "<nav><p>home</p></nav>"
    short = "<p>note {}</p>"
    page = long + "".join(short.format(n) for n in range(20_000)) + menu
    kept = html_text.main_text(page).split("\n\n")
    assert kept[1:] == [f"note {n}" for n in range(20_000)]  # the menu's mark rules it out as a neighbour


@pytest.mark.parametrize(
    "around",
    [
        "<form id=page>{}</form>",
        "<div class='content has-sidebar'>{}</div>",
        "<div class='layout sidebar-right'><div id=menu-page>{}</div></div>",
        "<div class=widget><main>{}</main></div>",
        "<div class=comments-open><main><form>{}</form></main></div>",
    ],
)
@pytest.mark.parametrize("element", ["article", "div"])
def test_main_text_inside_marked_wrapper(around, element):
    text = "The first of the long texts is here and it has many words in it."
    other = "This is not a part of the article, and it is here to be left out of it."
    parts = f"<nav>{other}</nav><{element}><h1>Head</h1><p>{text}</p><p>Short.</p></{element}><div class=sidebar>{other}</div>"
    comments = f"<div class=comments><article>{other} {other}</article></div><footer>{other}</footer>"
    assert html_text.main_text(f"<body>{around.format(parts + comments)}</body>") == f"Head\n\n{text}\n\nShort."


@pytest.mark.parametrize("element", ["article", "div", "main"])
def test_long_sidebar_does_not_outweigh_article(element):
    text = "The first of the long texts is here and it has many words in it."
    assert html_text.main_text(f"<form><{element}><p>{text}</p><div class=sidebar><p>{text} {text}</p></div></{element}></form>") == text


def test_toxicity_on_held_out_rows(spark):
    # Made up for the test: "vile" stands for an insult.
    texts = [(i, sentence(*np.random.default_rng(i).integers(0, 50, 40)) + (" vile vile" if i % 4 == 0 else "")) for i in range(600)]
    docs = spark.createDataFrame([*texts, (600, ""), (601, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    result = rows(toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels)))
    assert all(result[i].predicted == (i % 4 == 0) for i in range(400, 600))
    assert result[600].predicted == result[601].predicted == 0


def test_toxic_texts_name_their_passages(spark):
    # Made up for the test: "vile" stands for an insult; it is too short here to be rare in a clean text.
    texts = [(i, sentence(*np.random.default_rng(i).integers(0, 50, 40)) + (" vile" if i % 4 == 0 else "")) for i in range(600)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    result = rows(toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels)))
    for i in range(400, 600):
        assert result[i].predicted == (i % 4 == 0)
        assert any(p.first <= 40 <= p.last for p in result[i].passages) == (i % 4 == 0)


def test_weaker_passage_after_strong_one():
    first, last, score = toxicity._climbs(np.array([10.0] * 4 + [-10.0] * 2 + [10.0]))
    assert (first.tolist(), last.tolist(), score.tolist()) == ([0, 6], [3, 6], [40, 10])


def test_all_maximal_passages():
    def maximal(scores, lo, hi):  # by definition: the best passage, then the same on both sides of it
        sums = [(sum(scores[a:b]), a - b, a, b) for a in range(lo, hi) for b in range(a + 1, hi + 1)]
        if not sums or max(sums)[0] <= 0:
            return []
        best, _, a, b = max(sums)
        return [*maximal(scores, lo, a), (a, b - 1, best), *maximal(scores, b, hi)]

    rng = np.random.default_rng(5)
    for n in [0, 1, *rng.integers(2, 25, 300)]:
        scores = rng.permutation(1 << np.arange(n)) % 1009 * rng.choice([-1.0, 1.0], n)
        found = list(zip(*(x.tolist() for x in toxicity._climbs(scores)), strict=True))
        assert found == maximal(scores.tolist(), 0, n)


def test_vector_duplicates(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(20, 8))
    x = centres[rng.integers(0, 20, 400)] + rng.normal(size=(400, 8)) * rng.choice([0.02, 0.2, 1.0], (400, 1))
    table = [(i, v.tolist(), i % 2) for i, v in enumerate(x)]
    odd = [(400, None, 0), (401, [0.0] * 8, 0), (402, [float("nan")] * 8, 0), (403, x[0].tolist(), None), (404, x[0].tolist(), 0)]
    result = {r.vec_id: r for r in vector_duplicates.vector_duplicates(spark.createDataFrame(table + odd, "vec_id long, embedding array<double>, label int")).collect()}
    x = np.vstack((x, x[:1]))
    ids, label = np.append(np.arange(400), 404), np.append(np.arange(400) % 2, 0)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    assert [result[i].n_links for i in ids] == (linked.sum(axis=1) - 1).tolist()
    component = ids.copy()
    for _ in ids:
        component = np.where(linked, component, 999).min(axis=1)
    assert [result[i].component_id for i in ids] == component.tolist()
    assert all(result[i].n_links == 0 and result[i].kept for i in range(400, 404))


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert quality_rules.apply_quality_rules(docs).count() == line_dedup.dedup_lines(docs).count() == 0
    assert near_duplicates.near_duplicates(docs).count() == mixing.mix_sources(docs, mixing.cyclic_weights(docs)).count() == 0
    assert sharding.assign_shards(docs).count() == 0


def test_token_counts_of_very_long_blanks(spark):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    texts = ["a" + " " * 2_000_000 + "b\n" + "\n" * 20_000, "\u3000" * 10_000 + " it's", " " * 10_001]
    whole = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    docs = spark.createDataFrame([(i, [text]) for i, text in enumerate(texts)], "doc_id long, parts array<string>")
    found = token_counts.count_part_tokens(docs, os.path.join(folder, "byte_bpe_50k.tiktoken")).collect()
    assert {r.doc_id: r.n_tokens for r in found} == {i: len(whole.encode(text, add_special_tokens=False).ids) for i, text in enumerate(texts)}

"""Collocations against counting every phrase directly."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from shopfloor.llm import phrases

SCHEMA = "doc_id bigint, text string, lang string, phrase string, n int"


def slow_counts(rows):
    """Per language all words and every phrase of up to five words with its count."""
    totals, counts = Counter(), defaultdict(Counter)
    for _, text, lang in rows:
        folded = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 6):
                counts[lang or "und"].update(" ".join(words[i : i + size]) for i in range(len(words) - size + 1))
    return totals, counts


def slow_collocations(rows, least, percent, top):
    totals, counts = slow_counts(rows)
    out = []
    for lang, found in counts.items():
        candidates, n = {p: a for p, a in found.items() if " " in p and a >= least}, totals[lang]
        scored = []
        for phrase, a in candidates.items():
            if any(f" {phrase} " in f" {other} " and other != phrase and 100 * b >= percent * a for other, b in candidates.items()):
                continue
            words = phrase.split(" ")
            cuts = []
            for k in range(1, len(words)):
                left, right = found[" ".join(words[:k])], found[" ".join(words[k:])]
                cuts.append((1000 * a * n // (left * right), k, left, right))
            score, _, left, right = min(cuts)
            scored.append((-score, -a, phrase.encode(), left, right))
        out += [(lang, rank, p.decode(), -a, left, right, n, -s) for rank, (s, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return out


def made_up_rows():
    rng = random.Random(9)
    words = ["the", "The", "of", "a", " ", "é", "É", "z\x00", "new", "york", *(f"w{i}" for i in range(30))]
    stock = ["in the middle of nowhere", "New York", "new york city", "a a a a a a a", "of the of the"]
    rows = [(900, None, "en"), (901, "", None), (902, " \t\n", "xx"), (903, "one", None)]
    for i in range(120):
        parts = [rng.choice(stock) if rng.random() < 0.3 else rng.choice(words) for _ in range(rng.choice([1, 5, 60, 200]))]
        text = "".join(p + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\x0b"]) for p in parts)
        rows.append((i, text, rng.choice(["en", "en", "de", None])))
    return rows


@pytest.mark.parametrize("group,least,percent,top", [(10**6, 10, 100, 2000), (300, 10, 100, 15), (40, 5, 60, 2000)])
def test_collocations_equal_direct_counts(spark, monkeypatch, group, least, percent, top):
    monkeypatch.setattr(phrases, "GROUP_SUFFIXES", group)
    monkeypatch.setattr(phrases, "CHUNK_BYTES", 9000)
    monkeypatch.setattr(phrases, "RANKED_TOGETHER", 50)
    rows = made_up_rows()
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA).repartition(4)
    got = phrases.collocations(docs, least, percent, top)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    expected = slow_collocations(rows, least, percent, top)
    assert sorted(map(tuple, got.collect())) == sorted(expected) and len(expected) > 20


def chunk_batch(*rows):
    return iter([pa.RecordBatch.from_pylist([{"lang": lang, "text": text} for lang, text in rows])])


def test_longer_prefixes_are_counted_only_if_each_word_is_too_frequent():
    text = ("en", "of the sea of the sky of gold, the of")
    (words,) = phrases._count_prefixes([])(chunk_batch(text))
    crowded = [row["hash"] % 2**64 for row in words.to_pylist() if row["phrase"] in ("of", "the")]
    (found,) = phrases._count_prefixes([np.array(crowded, dtype=np.uint64)])(chunk_batch(text))
    assert {row["phrase"]: row["n"] for row in found.to_pylist()} == {"of the": 2, "the of": 1}


def test_small_languages_travel_in_one_group():
    rows = [(lang, " ".join(f"w{i}" for i in range(200))) for lang in ("en", "de")]
    deal = phrases._deal([], np.ones(phrases.SLOTS, dtype=bool), {"en": 8})
    parts = Counter(lang for batch in deal(chunk_batch(*rows)) for lang in batch.column("lang").to_pylist())
    assert parts == {"en": 8, "de": 1}


def test_scores_are_exact_beyond_64_bits(spark):
    rows = [(7 * 10**12 + 1, 10**13 + 7, 8 * 10**12 + 3, 9 * 10**15 + 11), (100, 100, 100, 10**14), (3, 3, 1, 1)]
    got = spark.createDataFrame(rows, "a bigint, l bigint, r bigint, n bigint").select("a", phrases.cut_score("a", "l", "r", "n").alias("score"))
    assert {r.a: r.score for r in got.collect()} == {a: 1000 * a * n // (left * right) for a, left, right, n in rows}
    assert got.dtypes[1][1] == "bigint"


def test_empty_table_and_repeated_rows(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).collect() == []
    assert phrases.collocations(spark.createDataFrame([(None, None, None, None, None)], SCHEMA)).collect() == []
    found = phrases.collocations(spark.createDataFrame([(1, "so it goes", "en", "", 0)] * 4, SCHEMA), least=4).collect()
    assert [tuple(r) for r in found] == [("en", 1, "so it goes", 4, 4, 4, 12, 3000)]


def test_registered_job(spark, data_root):
    folder = str(data_root / "odd")
    found = phrases.run_collocations(spark, folder)
    assert found.dtypes == [("lang", "string"), ("rank", "bigint"), ("phrase", "string"), *((c, "bigint") for c in ("a", "l", "r", "n", "score"))]
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang").collect()]
    assert sorted(map(tuple, found.collect())) == sorted(slow_collocations(rows, 100, 100, 2000))

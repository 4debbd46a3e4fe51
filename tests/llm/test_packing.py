"""Packing: exact tokens, gapless sequences, and how many of them."""

import json
import os
import random
import zlib
from collections import defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shopfloor.llm import packing, packing_plan, tokens

SCHEMA = "doc_id bigint, text string, task int, number string"


def contents(bins):
    total = defaultdict(int)
    for counts, times in bins:
        for length, copies in counts.items():
            total[length] += copies * times
    return dict(total)


@settings(max_examples=40, deadline=None)
@given(st.dictionaries(st.integers(1, 50), st.integers(0, 300), max_size=12))
def test_plan_places_every_piece_once(histogram):
    bins = packing_plan.plan_bins(histogram, 50)
    assert contents(bins) == {n: c for n, c in histogram.items() if c}
    assert all(sum(n * c for n, c in counts.items()) <= 50 and times > 0 for counts, times in bins)


def test_plan_finds_mixtures_that_greedy_filling_misses():
    histogram = {1064: 600, 593: 600, 552: 600, 430: 1200}
    assert sum(times for _, times in packing_plan.plan_bins(histogram, 2048)) == 900


def plain_best_fit(histogram, capacity):
    """Bins needed when the longest piece that fits always comes next."""
    left, bins = np.zeros(capacity + 1, dtype=np.int64), 0
    for length, count in histogram.items():
        left[length] = count
    while left.any():
        counts, room = np.zeros_like(left), capacity
        while len(fits := np.flatnonzero((left > counts)[: room + 1])):
            more = min(room // int(fits[-1]), int((left - counts)[fits[-1]]))
            counts[fits[-1]] += more
            room -= more * int(fits[-1])
        times = int((left[counts > 0] // counts[counts > 0]).min())
        left, bins = left - times * counts, bins + times
    return bins


def test_plan_needs_no_more_bins_than_best_fit():
    rng = np.random.default_rng(4)
    skewed = np.minimum((rng.pareto(1.2, 30_000) * 150).astype(int) + 1, 2048)
    histograms = [dict.fromkeys(range(1, 2049), 1000), dict(zip(*(x.tolist() for x in np.unique(skewed, return_counts=True))))]
    histograms.append({n: int(c) for n, c in zip(range(1, 2049), rng.integers(0, 40, 2048)) if c})
    for histogram in histograms:
        bins = packing_plan.plan_bins(histogram, 2048)
        assert contents(bins) == histogram
        assert sum(times for _, times in bins) <= plain_best_fit(histogram, 2048)


def test_pieces_hold_the_tokenizers_ids_and_fill_sequences(spark):
    rng = random.Random(8)
    texts = [" ".join(rng.choices(["über", "The", "don't", "x1", "&&&", "　a", "ﬁ", "\n", "İΣ", "<|endoftext|>"], k=rng.choice([0, 1, 30, 500, 2047, 6000]))) for _ in range(60)]
    rows = [(i, t, 1, "") for i, t in enumerate([*texts, None, "", " ", "á ́b\x1cc\x85d"])]
    got = packing.pack_documents(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    tokenizer = Tokenizer.from_file(tokens.tokenizer_path(os.environ["TOKENIZER_DIR"]))
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in got:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    for doc_id, text, *_ in rows:
        expected = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        parts = sorted(by_doc[doc_id], key=lambda r: r.piece)
        assert [r.start for r in parts] == list(range(0, len(expected), 2048))
        assert np.frombuffer(b"".join(r.ids for r in parts), dtype="<u4").tolist() == expected
    for parts in by_sequence.values():
        parts.sort(key=lambda r: r.offset)
        assert [r.offset for r in parts] == [sum(p.length for p in parts[:i]) for i in range(len(parts))]
        assert sum(p.length for p in parts) <= 2048
    bins = []  # room left when the longest piece always goes to the first bin with room
    for length in sorted((r.length for r in got), reverse=True):
        fits = next((i for i, room in enumerate(bins) if room >= length), None)
        if fits is None:
            bins.append(2048 - length)
        else:
            bins[fits] -= length
    assert len(by_sequence) <= len(bins)


def test_checksum_empty_table_and_repeated_rows(spark):
    assert packing.pack_documents(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = spark.createDataFrame([(1, "a", 0, "")] * 3 + [(None, None, None, None)], SCHEMA)
    got = packing.pack(packing.token_pieces(rows).selectExpr("doc_id", "length", "crc32(ids) as ids_crc32")).collect()
    assert sorted(r.offset for r in got) in ([0, 1, 3, 5], [0, 2, 4, 6], [0, 2, 3, 5], [0, 2, 4, 5])
    assert {r.ids_crc32 for r in got if r.doc_id is None} == {zlib.crc32(bytes(4))}


@cache
def encoders():
    path = tokens.tokenizer_path(os.environ["TOKENIZER_DIR"])
    with open(path, encoding="utf-8") as file:
        return Tokenizer.from_file(path), tokens.encoder({"model": file.read()}, 500)


LATIN = "aAbsStTrEvmlLdzZ019'&.,-_<|>\x7f\xa0ªµ²¼×÷ßÀéÿÖøŸſK\u0301\u0331 \n"
WORD = st.sampled_from(["don't", "WE'LL", "'S", "it''s", "<|endoftext|>", "x<|EndOfText|>", "H\u0331", "<\u0338", "Straße9²"])


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(LATIN, max_size=12) | WORD, max_size=40))
def test_ids_put_together_from_parts_are_the_tokenizers(texts):
    tokenizer, encode = encoders()
    got = encode(pa.array([" ".join(texts), None, *texts], pa.string())).to_pylist()
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in [" ".join(texts), "", *texts]]
    assert [np.frombuffer(ids, dtype="<u4").tolist() for ids in got] == expected


def test_other_tokenizers_encode_whole_stretches():
    with open(tokens.tokenizer_path(os.environ["TOKENIZER_DIR"]), encoding="utf-8") as file:
        model = json.load(file)
    model["normalizer"] = None  # capitals stay
    encode, tokenizer = tokens.encoder({"model": json.dumps(model)}), Tokenizer.from_str(json.dumps(model))
    ids = encode(pa.array(["The END, the end."])).to_pylist()[0]
    assert np.frombuffer(ids, dtype="<u4").tolist() == tokenizer.encode("The END, the end.", add_special_tokens=False).ids


def test_words_are_encoded_once_whatever_signs_and_capitals_and_frequent_ones_stay_known(monkeypatch):
    encoded = []

    class Counted:
        """The tokenizer, writing down what it is asked for."""

        def __init__(self, tokenizer):
            self.tokenizer, self.model = tokenizer, self

        from_str = classmethod(lambda cls, text: cls(Tokenizer.from_str(text)))

        def tokenize(self, part):
            encoded.append(part)
            return self.tokenizer.model.tokenize(part)

        def encode_batch_fast(self, texts, **options):
            encoded.extend(texts)
            return self.tokenizer.encode_batch_fast(texts, **options)

    monkeypatch.setattr(tokens, "Tokenizer", Counted)
    with open(tokens.tokenizer_path(os.environ["TOKENIZER_DIR"]), encoding="utf-8") as file:
        encode = tokens.encoder({"model": file.read()}, 40)
    for i in range(100):
        encode(pa.array([f"Often, often. OFTEN {'abcdefghij'[i // 10]}{'klmnopqrst'[i % 10]}"]))
    assert encoded.count("often") == 1
    assert len(encoded) == 103

"""The audit of filters against applying every order of them to every document."""

import re
from collections import defaultdict
from itertools import permutations

from shopfloor.llm import filter_audit

DOCS = "doc_id bigint, text string, lang string, part string, digest string"


def slow_fails(rows):
    """Filters that each row fails, by place in ``rows``."""
    out = []
    for doc_id, text, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": any(other < doc_id and (t or "") == text for other, t, _ in rows),
        }
        out.append({f for f, failed in fails.items() if failed})
    return out


def slow_audit(rows, good, toxic):
    out, fails, shares = {}, slow_fails(rows), defaultdict(int)
    for part in {lang or "" for *_, lang in rows}:
        inside = [(doc_id, f) for (doc_id, _, lang), f in zip(rows, fails) if (lang or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = inside
            for step, name in enumerate(order, 1):
                gone, here = [d for d, f in left if name in f], len([1 for _, f in inside if name in f])
                left = [(d, f) for d, f in left if name not in f]
                shares[part, name] += len(gone)
                out[part, order, step] = [len(left), len(gone), here - len(gone), sum(f == {name} for _, f in inside), len(good & set(gone)), len(toxic & set(gone))]
    return {key: (*values, shares[key[0], key[1][key[2] - 1]]) for key, values in out.items()}


def made_up_rows():
    many = " ".join(f"word{i}" for i in range(120))
    texts = [None, "", many, many + " #1", many.upper(), "same " * 150, "é" * 30 + " ABC", f"{many}\n{many} |", "A" * 10 + "b" * 90, " ".join(f"w{i % 80}" for i in range(100)), "x  y $"]
    return [(i * 5 % 67, texts[i * i % len(texts)], [None, "en", "de", "", "en"][i % 5]) for i in range(67)]


def test_every_order_equals_applying_it(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*row, "x", "y") for row in rows], DOCS).repartition(3)
    judged = filter_audit.judge_texts(docs)
    got = {r.doc_id: {f for f in "ABCDE" if r[f]} for r in judged.collect()}
    assert got == {row[0]: fails for row, fails in zip(rows, slow_fails(rows))}
    good, toxic = set(range(0, 67, 3)), set(range(0, 67, 4))
    labels = spark.createDataFrame([(i, i in good, i in toxic or None) for i in range(60)], "doc_id bigint, good boolean, toxic boolean")
    audit = filter_audit.audit_orders(judged.join(labels, "doc_id", "left"), "ABCDE", "part", {"good_lost": "good", "toxic_lost": "toxic"})
    assert audit.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    expected = slow_audit(rows, {i for i in good if i < 60}, {i for i in toxic if i < 60})
    assert {tuple(r)[:3]: tuple(r)[3:] for r in audit.collect()} == expected
    assert len(expected) == 3 * 120 * 5


def test_ranks_follow_the_list_of_orders():
    for size in (1, 3, 5):
        assert [filter_audit.lehmer_rank(order, size) for order in permutations(range(size))] == list(range(len(list(permutations(range(size))))))


def test_empty_table_and_repeated_rows(spark):
    empty = filter_audit.judge_texts(spark.createDataFrame([], DOCS))
    assert filter_audit.audit_orders(empty, "ABCDE", "part", {}).collect() == []
    rows = [(1, "one", "en", "", ""), (1, "one", "en", "", ""), (None, "one", "en", "", ""), (None, "two", "en", "", "")]
    assert sorted((r.doc_id or 0, r.E) for r in filter_audit.judge_texts(spark.createDataFrame(rows, DOCS)).collect()) == [(0, False), (0, True), (1, False), (1, False)]


def test_registered_job(spark, data_root):
    found = filter_audit.run_filter_audit(spark, str(data_root / "odd"))
    assert dict(found.dtypes) == {"part": "string", "filter_order": "string", "step": "int"} | dict.fromkeys(["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"], "bigint")
    documents = {r.part: r.n for r in filter_audit.read_table(spark, str(data_root / "odd"), "documents").selectExpr("coalesce(lang, '') as part").groupBy("part").agg(filter_audit.F.count("*").alias("n")).collect()}
    first = {r.part: r.kept + r.removed for r in found.where("step = 1 and filter_order = 'ABCDE'").collect()}
    assert first == documents and found.count() == 600 * len(documents)

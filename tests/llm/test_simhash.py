"""SimHash near-duplicates against a direct computation over all pairs."""

import random
import re

import pytest
import xxhash

from shopfloor.llm import simhash

SCHEMA = "doc_id bigint, text string, lang string, bits string, node int"


def slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(prints):
    group = {i: i for i, _ in prints}
    changed = True
    while changed:
        changed = False
        for i, a in prints:
            for j, b in prints:
                if (a ^ b).bit_count() <= 3 and group[i] > group[j]:
                    group[i], changed = group[j], True
    return group


def made_up_rows():
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(300)]
    rows, number = [], 0
    for _ in range(40):
        words = rng.choices(vocabulary, k=rng.choice([1, 2, 3, 60, 300, 900]))
        for copy in range(rng.choice([1, 1, 2, 6])):
            number += rng.randint(1, 5)
            rows.append((number, " ".join(words), "en", "x", 1))
            words = [*words]
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
    rows += [(9001, None, None, None, None), (9002, "", "en", "y", 2), (9003, "\n\t ", "en", "y", 2), (9004, "Über ÄRGER\x0bund", "de", "", 0)]
    return rows


def test_groups_equal_brute_force(spark):
    rows = made_up_rows()
    got = {r.doc_id: r for r in simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    prints = [(r[0], slow_fingerprint(r[1])) for r in rows]
    assert {i: r.bits & (1 << 64) - 1 for i, r in got.items()} == dict(prints)
    groups = slow_groups(prints)
    assert {i: r.component_id for i, r in got.items()} == groups
    assert 1 < len(set(groups.values())) < len(rows)


def test_dense_group_is_linked_within_one_anchor(spark):
    rng = random.Random(1)
    bits = sorted({sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for _ in range(400)} | {(1 << 63) | 12345})
    import numpy as np

    signed = np.array(bits, dtype=np.uint64).view(np.int64).tolist()
    table = spark.createDataFrame([(b, i) for i, b in enumerate(signed)], "bits bigint, node bigint")
    links = table.mapInArrow(simhash._to_anchors, "anchor bigint, home boolean, bits bigint, node bigint").repartition(3, "anchor").sortWithinPartitions("anchor", "home", ascending=[True, False]).mapInArrow(simhash._links(3), "a bigint, b bigint")
    found = {r.node: r.component for r in simhash.connected_components(links).collect()}
    groups = slow_groups(list(enumerate(bits)))
    assert {i: found.get(i, i) for i in groups} == groups


def test_one_document_of_each_group_stays_with_its_columns(spark):
    docs = spark.createDataFrame(made_up_rows(), SCHEMA)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    groups = simhash.near_duplicates(docs).collect()
    assert sorted(r.doc_id for r in kept.collect()) == sorted({r.component_id for r in groups})


def test_empty_table_null_ids_and_repeated_rows(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = [(None, "a b c d", "en", "x", 1), (3, "a b c d", "en", "x", 1), (3, "a b c d", "en", "x", 1), (None, "q r s t u v", None, None, None)]
    got = simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (0, 3), (3, 3), (3, 3)]


def test_distance_beyond_the_covering_is_refused(spark):
    with pytest.raises(ValueError):
        simhash.near_duplicates(spark.createDataFrame([], SCHEMA), max_distance=4)

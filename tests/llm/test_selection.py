"""Quality grades, address rules and archive audits."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from skyledger.llm.archive_fixity import audit_replicas
from skyledger.llm.quality_grades import fit_grades, good_documents, grade_documents, graded
from skyledger.llm.url_rules import judge_addresses


@pytest.fixture(scope="module")
def rated(spark):
    """Made-up documents of three grades: insults, shouting, plain words."""
    draw = random.Random(5)
    rows = []
    for i in range(900):
        words = ["".join(draw.choices("aeioulmnrst", k=draw.randint(2, 6))) for _ in range(draw.choice([20, 60, 400]))]
        if i % 3 == 0:
            words[draw.randrange(len(words))] = draw.choice(["dolt", "oaf"])
        if i % 3 == 1:
            words = [f"{word.upper()}!!" for word in words]
        rows.append((i, " ".join(words), int(i % 3 != 1), int(i % 3 == 0), "kept"))
    return spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int, keep string").cache()


def test_grades_hold_on_unseen_documents(rated):
    model = fit_grades(rated, graded(rated.where("doc_id < 600")))
    assert (model.thresholds[1:] > model.thresholds[:-1]).all()
    rows = grade_documents(rated.where("doc_id >= 600"), model).collect()
    right = sum(row.keep == (row.doc_id % 3 == 2) for row in rows)
    assert right >= 0.97 * len(rows) == 291
    for row in rows:
        assert abs(row.expected_grade - row.p_above_toxic - row.p_good) < 1e-9 and row.p_good <= row.p_above_toxic
    kept = good_documents(rated, model)
    assert kept.columns == rated.columns and 290 <= kept.count() <= 310


def test_rows_that_repeat_a_document_are_used_once(rated):
    ratings = graded(rated)
    assert fit_grades(rated.unionAll(rated).unionAll(rated), ratings, sample=50).ratings == 50


def test_grades_of_odd_texts_and_without_labels(spark, rated, odd_texts):
    odd = spark.createDataFrame(list(enumerate(odd_texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1, None), (1, 0, 0), (2, None, 1), (None, 1, 1), (9, 1, 0)], "doc_id long, quality int, toxic int")
    assert sorted(map(tuple, graded(labels).collect())) == [(1, 1), (2, 0), (9, 2)]
    for ratings in (graded(labels), graded(labels.where("false"))):
        assert grade_documents(odd, fit_grades(odd, ratings)).count() == len(odd_texts)
    for ratings in (graded(labels.where("false")), graded(labels).withColumn("doc_id", F.col("doc_id") + 1000)):
        unrated = fit_grades(odd, ratings)
        assert grade_documents(odd, unrated).where("keep").count() == good_documents(odd, unrated).count() == len(odd_texts)
    assert grade_documents(odd.where("false"), fit_grades(odd, graded(labels))).count() == 0


def test_addresses_follow_the_longest_rule_and_then_mined_ones(spark):
    # Made-up addresses; those of bad.org are labelled as rejected.
    urls = [
        ("http://EXAMPLE.com/en/1", "example.com/en/", "block"), ("http://www.example.com/en/1", "www.example.com/en/", "allow"),
        ("http://a.example.com/fr/1", "com/", "allow"), ("http://x.net/es/2?q", "net/es/", "block"), ("http://notexample.com", None, "allow"),
        ("http://shop.bad.org/en/7", None, "block"), ("http://good.org/en/8", None, "allow"), (None, None, "allow"), ("no address", None, "allow"),
    ]
    pages = spark.createDataFrame([(i, url, "x") for i, (url, _, _) in enumerate(urls)], "page_id long, url string, verdict string")
    labels = spark.createDataFrame([(f"http://{host}.org/en/{i}", host == "bad") for i in range(30) for host in ("bad", "good")], "url string, rejected boolean")
    rows = judge_addresses(pages, labels).orderBy("page_id").collect()
    assert [(r.rule, r.verdict) for r in rows] == [(rule, verdict) for _, rule, verdict in urls]
    assert (rows[0].host, rows[0].path, rows[7].host, rows[8].path) == ("example.com", "/en/1", "", "")
    assert judge_addresses(pages, labels.where("false")).where("confidence IS NOT NULL").count() == 0
    assert judge_addresses(pages.where("false"), labels).count() == 0


def test_audit_finds_exactly_the_damage(spark):
    draw = random.Random(3)
    first = {(f"a{i % 3}", i // 3 * 9000): draw.randbytes(50) for i in range(900)}
    second = dict(first)
    # Made-up damage: a changed, a lost and an added record, and a lost file.
    second["a0", 9000], second["a1", 1800001] = b"changed", b"added"
    del second["a1", 0]
    second = {key: value for key, value in second.items() if key[0] != "a2"}
    schema = "archive string, offset long, record binary, hash string"
    a, b = (spark.createDataFrame([(*key, value, "x") for key, value in side.items()], schema) for side in (first, second))
    found = {(r.archive, r.offset): r.status for r in audit_replicas(a, b).collect()}
    want = {key: "missing" if key not in second else "added" if key not in first else "changed" for key in first.keys() | second.keys() if first.get(key) != second.get(key)}
    assert found == want and len(found) == 303
    assert audit_replicas(a, a).count() == audit_replicas(a.where("false"), b.where("false")).count() == 0


def test_audit_sees_through_shifted_records(spark):
    # Made-up archive that lost its fourth record and has a wrong byte in a later one.
    records = [bytes([65 + i % 26]) * (900 + i) for i in range(300)]
    damaged = [*records[:3], *records[4:200], b"?" + records[200][1:], *records[201:]]
    starts = [sum(map(len, records[:i])) for i in range(300)]
    a, b = (
        spark.createDataFrame([("a", sum(map(len, side[:i])), x) for i, x in enumerate(side)], "archive string, offset long, record binary")
        for side in (records, damaged)
    )
    assert sorted((r.offset, r.status) for r in audit_replicas(a, b).collect()) == [(starts[3], "missing"), (starts[200], "changed")]
    assert sorted((r.offset, r.status) for r in audit_replicas(b, a).collect())[0] == (starts[3], "added")

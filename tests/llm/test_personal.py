"""Personal data: patterns against plain regular expressions, message passing against all labellings, and whole documents.

All names, addresses and numbers are made up for the tests.
"""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from kitbase.llm import personal
from tests.llm.conftest import ODD

PATTERNS = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]
CARD = "4556 7375 8689 9855"
PHONE = "+1 (487) 555-7209"


def _luhn(digits):
    total = 0
    for i, d in enumerate(reversed([int(c) for c in digits])):
        total += d if i % 2 == 0 else 2 * d - 9 * (2 * d > 9)
    return total % 10 == 0


def _plain(text):
    found = []
    for label, pattern in enumerate(PATTERNS, 1):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (label == 1 or label == 2 and all(int(p) <= 255 for p in m[0].split("."))
                    or label == 3 and 14 <= len(digits) <= 19 and _luhn(digits) or label == 4 and 10 <= len(digits) <= 15):
                found.append((m.start(), label, m.end()))
    return sorted(found)


def test_patterns_find_what_plain_expressions_find():
    rng = random.Random(1)
    parts = ["a", "b.c", "@", "@x.org", ".", "-", "+", " ", "(", ")", "1", "22", "255", "256", "0001", "é", "%", CARD, PHONE, "10.0.0.7", "\n"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 25)))
        assert personal.found_by_pattern(text) == _plain(text), text


def test_message_passing_equals_all_labellings_on_a_tree():
    rng = np.random.default_rng(2)
    own, links, both = rng.normal(size=(5, 3)), np.array([[0, 1], [1, 2], [1, 3], [3, 4]]), rng.normal(size=(4, 3, 3))
    expected = np.zeros((5, 3))
    for labels in itertools.product(range(3), repeat=5):
        weight = np.exp(sum(own[i, x] for i, x in enumerate(labels)) + sum(p[labels[a], labels[b]] for (a, b), p in zip(links, both)))
        expected[range(5), labels] += weight
    assert np.allclose(personal.marginals(own, links, both), expected / expected.sum(axis=1, keepdims=True), atol=1e-3)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(4)
    number = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    phones = [f"+1 ({number(3)}) {number(3)}-{number(4)}" for _ in range(200)]
    texts = [f"call {p} now, yes, {p}" for p in phones] + [
        f"write to user.{number(2)}@mail.example or order {number(8)}" for _ in range(200)] + [f"item {number(16)} sold" for _ in range(500)]
    return personal.fit_personal_data(spark.createDataFrame([(t,) for t in texts], "text string").repartition(3))


def _added(model, text):
    return [(personal.KINDS[label - 1], text[a:b]) for a, label, b in model.added(text, personal.found_by_pattern(text))]


def test_documents_settle_their_mentions_together(model):
    far = " and so on" * 500
    assert _added(model, f"Reach me at {PHONE}.{far} As said: (487) 555-7209") == [("phone", "(487) 555-7209")]
    assert _added(model, f"ana.12@mail.example wrote.{far} Ask ana.12 again, not ana.13") == [("email", "ana.12")]
    # One digit is wrong, so only the right number elsewhere tells that this is one as well.
    wrong = "4557737586899855"
    assert _added(model, f"paid by {CARD}{far} or {wrong}") == [("card", wrong)]
    assert _added(model, f"paid by {wrong}") == []
    assert _added(model, "In 2024-05-17 there were 12345678 visits, see 3.1.4 and 99") == []


def test_spans_and_masked_texts(spark, model, odd_docs, no_docs):
    texts = [f"🦙 {PHONE}, {CARD}", None, "", "nothing", f"a@b.org {PHONE}" * 3000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    spans = [r.s for r in docs.select("doc_id", model.spans(F.col("text")).alias("s")).orderBy("doc_id").collect()]
    assert [tuple(s) for s in spans[0].found] == [("phone", 2, 19), ("card", 21, 40)]
    assert all(s.found == s.added == [] for s in spans[1:4])
    assert len(spans[4].found) == 6000
    hidden = personal.masked(docs, model)
    assert hidden.columns == docs.columns
    assert [r.text for r in hidden.orderBy("doc_id").collect()][:4] == ["🦙 <phone>, <card>", None, "", "nothing"]
    assert personal.masked(odd_docs, model).exceptAll(odd_docs).count() == 0 and odd_docs.count() == len(ODD)
    assert personal.masked(no_docs, personal.fit_personal_data(no_docs)).count() == 0

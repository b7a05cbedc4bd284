"""Ranked lexical search against scores of all documents."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from ledgerflow.llm import lexical


def terms(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"(?:[0-9a-z]|[^\x00-\x7f])+", lower)


@pytest.mark.parametrize("query_bytes", [1 << 20, 40])
def test_search_against_all_scores(spark, monkeypatch, query_bytes):
    monkeypatch.setattr(lexical, "QUERY_BYTES", query_bytes)  # queries in one group, and in several
    draw = np.random.default_rng(4)
    texts = [" ".join(f"W{k}" for k in draw.zipf(1.3, draw.integers(1, 80)).clip(max=200)) for _ in range(300)]
    texts += [None, "", "-- !", "w1 " * 50_000, "É é É", texts[0], texts[0]]
    asked = {"a": "w1, w2-w3 W200", "b": texts[0], "c": "É", "d": None, "e": "nowhere", "f": texts[0]}
    held = [Counter(terms(t)) for t in texts]
    filled, total = sum(bool(h) for h in held), sum(h.total() for h in held)
    holding = Counter(term for h in held for term in h)
    expected = []
    for name, query in asked.items():
        scored = []
        for doc, h in enumerate(held):
            m = 50 + 50 * h.total() * filled // total
            weigh = lambda t: math.floor(1000 * math.log((2 * filled + 2) / (2 * holding[t] + 1)))
            score = sum(weigh(t) * (10**9 * h[t] // (1000 * h[t] + 20 * m)) for t in set(terms(query)) if h[t])
            scored += [(-score, doc)] if score else []
        expected += [(name, i + 1, doc, -score) for i, (score, doc) in enumerate(sorted(scored)[:7])]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    queries = spark.createDataFrame(list(asked.items()), "item_id string, text string")
    assert sorted(map(tuple, lexical.search(documents, queries, 7).collect())) == sorted(expected)
    assert lexical.search(documents.where("false"), queries).count() == 0
    assert lexical.search(documents, queries.where("false")).count() == 0

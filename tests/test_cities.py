"""The search finds what a comparison with everybody finds."""

from __future__ import annotations

import random
import unicodedata

from marketlens.operators.cities import customer_search


def _plain(text):
    bare = "".join(c for c in unicodedata.normalize("NFD", text.lower()) if unicodedata.category(c)[0] != "M")
    return " ".join(bare.split())


def _near(a, b):
    """0, 1 or None for more: one character inserted, removed or replaced."""
    if a == b:
        return 0
    if abs(len(a) - len(b)) > 1:
        return None
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return 1 if a[i + (len(a) >= len(b)):] == b[i + (len(b) >= len(a)):] else None


def test_equals_comparing_with_everybody(spark):
    rng = random.Random(2)
    cities = ["São Paulo", "sao  paulo", " SAO PAULO", "Itu", "Itú", "itus", "a", "ab", "", None, " ", "Rio", "Rios Novo"]
    people = [("".join(rng.choices("abc0", k=rng.randint(1, 8))) + str(i % 7), rng.choice(cities)) for i in range(300)]
    people = list(dict(people).items())
    searches = cities[:9] + ["sao paul", "sau paulo", "ítu", "b", "　", "nowhere", "S̃ao Paulo"] + [p[0][1:] for p in people[:80]]
    got = customer_search(spark.createDataFrame([(s,) for s in searches + ["Itu"]], "search_text string"),
                          spark.createDataFrame(people, "customer_unique_id string, customer_city string"), top=6)
    want = []
    for s in set(searches) - {None}:
        found = []
        for person, city in people:
            near = [d for t in (person, city or "") if _plain(s) and _plain(t) and (d := _near(_plain(s), _plain(t))) is not None]
            if near:
                found.append((min(near), person, city))
        want += [(s, k, person, city, d) for k, (d, person, city) in enumerate(sorted(found, key=lambda x: x[:2])[:6], 1)]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_a_city_shared_by_many_stands_for_its_first_people(spark):
    people = spark.range(5000).selectExpr("lpad(id, 32, '0') AS customer_unique_id", "'Campinas' AS customer_city")
    got = customer_search(spark.createDataFrame([("canpinas",)], "search_text string"), people).collect()
    assert [(r.position, int(r.customer_unique_id), r.distance) for r in sorted(got)] == [(k + 1, k, 1) for k in range(20)]

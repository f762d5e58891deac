"""Edited passages are found at the target rate, clean texts never; distances equal a plain computation."""

import random

import numpy as np

from marketlens.llm import contamination

rng = random.Random(6)


def prose(n):
    return " ".join("".join(rng.choice(["th", "er", "on", "an", "re", "he", "in", "ed"]) for _ in range(rng.randint(1, 4)))
                    for _ in range(n))


def edited(text, share):
    return "".join(rng.choice(["", c + "x", "q"]) if rng.random() < share else c for c in text)


def plain_edits(pattern, text):
    row = [0] * (len(text) + 1)
    for i, p in enumerate(pattern, 1):
        before, row = row, [i]
        for j, t in enumerate(text, 1):
            row.append(min(before[j - 1] + (p != t), before[j] + 1, row[j - 1] + 1))
    return min(row)


def test_edit_distance():
    for _ in range(60):
        a, b = prose(rng.randint(1, 6)).encode(), prose(rng.randint(0, 9)).encode()
        assert contamination.edits(a, b) == plain_edits(a, b)


def test_recall_and_precision(spark):
    items = [(i, prose(35)) for i in range(60)] + [(60, "Short one."), (61, None), (62, " ")]
    rows, want = [], set()
    for d in range(240):
        text = prose(rng.randint(0, 300))
        if d % 2:
            i = d // 2 % 60
            share = [0, 0.03, 0.08][d % 3]
            text += "\n" + (items[i][1].upper().replace(" ", "!! ") if share == 0 else edited(items[i][1], share)) + " " + prose(40)
            want.add((d, i))
        rows.append((d, text, "x"))
    rows += [(900, "a SHORT, one b", "x"), (901, None, "x"), (902, "shorter one", "x"), (903, "", "x")]
    want.add((900, 60))
    docs = spark.createDataFrame(rows, "doc_id long, text string, item string")
    found = contamination.with_items(docs, spark.createDataFrame(items, "item_id long, text string"))
    got = {(r.doc_id, x.item) for r in found.collect() for x in r["items"]}
    assert found.columns == ["doc_id", "text", "item", "items"]
    assert not got - want
    assert len(got) >= 0.9 * len(want)
    assert {p for p in want if p[0] % 3 == 0} <= got  # copies without edits are never missed
    none = contamination.with_items(docs, spark.createDataFrame([], "item_id long, text string"), keep=["doc_id"])
    assert none.count() == len(rows)


def test_passages_in_scripts_without_spaces():
    # Made-up strings of Chinese, Japanese and Thai letters, each inside a paragraph without spaces.
    for first, last in ((0x4E00, 0x9000), (0x3041, 0x3090), (0x0E01, 0x0E2E)):
        letters = lambda n: "".join(chr(rng.randint(first, last)) for _ in range(n))
        items = [letters(n) for n in (6, 12, 40, 120)]
        index = contamination.Index(list(enumerate(items)))
        for i, item in enumerate(items):
            data = np.frombuffer((letters(50) + item + letters(50)).encode(), np.uint8)
            assert {"item": i, "edits": 0} in index.found(data, np.array([0, len(data)]))[0]


def test_recall_of_much_edited_short_passages():
    items = [(i, prose(40)[:rng.randint(30, 100)].strip()) for i in range(300)]
    index = contamination.Index(items)
    for share in (0.1, 0.15, 0.2):
        found = 0
        for i, item in items:
            letters = list(item)
            for at in rng.sample(range(len(item)), int(share * len(item))):
                letters[at] = rng.choice(["", letters[at] + "x", "q"])
            data = np.frombuffer(f"{prose(20)} {''.join(letters)} {prose(20)}".encode(), np.uint8)
            found += any(x["item"] == i for x in index.found(data, np.array([0, len(data)]))[0])
        assert found >= 0.95 * len(items), (share, found)

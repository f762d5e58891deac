"""Pseudonyms are permutations of their format. All personal data here is made up for the test."""

import re

from marketlens.llm import pseudonyms
from marketlens.llm.pseudonyms import check_digit, permuted, pseudonymised

KEY = b"test"


def test_permutation():
    for size in (1, 2, 3, 10, 97, 1000):
        assert sorted(permuted(v, size, KEY, "x") for v in range(size)) == list(range(size))


def test_formats_survive():
    card = "4000 1234 5678 901"
    card += str(check_digit(re.sub(r"\D", "", card)))
    text = f"Ann: {card}, ann.b7@mail.example.com, +1 (017) 555-7713, 10.20.30.40, born 1980-02-29; again {card}."
    new, n = pseudonymised(text, KEY)
    assert n == 6 and re.sub(r"[a-z]", "a", re.sub(r"\d+", "9", new)) == re.sub(r"[a-z]", "a", re.sub(r"\d+", "9", text))
    cards = re.findall(r"\d{4} \d{4} \d{4} \d{4}", new)
    assert cards[0] == cards[1] != card and check_digit(re.sub(r"\D", "", cards[0])[:-1]) == int(cards[0][-1])
    for private in (card, "ann.b7", "555-7713", "10.20.30.40", "1980-02-29"):
        assert private not in new


def test_values_beside_other_numbers():
    for text, private in (("4111 1111 1111 1111 12/27", "4111 1111 1111 1111"), ("4111-1111-1111-1111 123", "4111-1111-1111-1111"),
                          ("12 4111111111111111 x", "4111111111111111"), ("at 1980-02-29T10:00", "1980-02-29"),
                          ("call (614) 555-8001.", "555-8001"), ("614-555-8001", "555-8001"), ("030 1234 5678", "1234 5678")):
        new, n = pseudonymised(text, KEY)
        assert n == 1 and private not in new and re.sub(r"\d", "9", new) == re.sub(r"\d", "9", text), (text, new)


def test_one_number_written_in_many_ways():
    digits = lambda text: re.sub(r"\D", "", pseudonymised(text, KEY)[0])
    for code, own, written in (
            ("1", "6145558001", ["+1 614 555 8001", "+1-614-555-8001", "+1 (614) 555-8001", "+16145558001", "(614) 555-8001", "614-555-8001"]),
            ("44", "2079460958", ["+44 20 7946 0958", "+44-20-7946-0958", "+442079460958", "020 7946 0958"]),
            ("351", "212345678", ["+351 21 234 5678", "+351-21-234-5678"])):
        made = {digits(w).removeprefix(code if w[0] == "+" else "0" if w[0] == "0" else "") for w in written}
        assert len(made) == 1 and made != {own}
        assert all(pseudonymised(w, KEY)[0].startswith("+" + code) for w in written if w[0] == "+")


def test_invalid_values_stay():
    text = "4000123456789012 1980-02-31 300.1.1.1 v1.2.3.4.5 a@b"
    assert pseudonymised(text, KEY) == (text, 0)


def test_table(spark):
    docs = spark.createDataFrame([(1, "1999-01-01"), (1, "1999-01-01"), (None, None), (2, "")], "doc_id long, text string")
    rows = pseudonyms.pseudonymise(docs, "k").collect()
    assert sorted(r.n_values for r in rows) == [0, 0, 1, 1] and len({r.safe_text for r in rows}) == 2

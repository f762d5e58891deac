"""Secrets are masked, harmless long tokens stay, and odd rows have defined results. All secrets are made up for the test."""

import random
import string

from marketlens.llm import secrets


def _texts(seed, n):
    rng = random.Random(seed)
    draw = lambda letters, size: "".join(rng.choice(letters) for _ in range(size))
    rows = []
    for i in range(n):
        key, word, number = draw(string.ascii_letters + string.digits, 32), draw("aeimnorst", 26), draw(string.digits, 24)
        text = f"the order {number} was sent to {word} today"
        rows.append((i, f'{text} api_key = "{key}" as agreed' if i % 2 else text, "mail", key, word, number))
    return rows


def test_masks_secrets_and_keeps_harmless_tokens(spark):
    schema = "doc_id long, text string, source string, key string, word string, number string"
    model = secrets.fit(spark.createDataFrame(_texts(1, 300), schema))
    rows = secrets.mask_secrets(spark.createDataFrame(_texts(2, 100), schema), model).collect()
    assert len(rows) == 100
    assert all(r.key not in r.text for r in rows)
    assert sum(r.doc_id % 2 == (secrets.MASK in r.text) for r in rows) == 100
    assert all(r.word in r.text and r.number in r.text for r in rows)

    # Odd rows: no key, no text, repeated rows, a long text, and columns named like the operator's own.
    secret = 'token = "q8Zt5LmX2vKp9RwB4nYc7HdF3sJg6TaE"'
    odd = [(None, None, None, 1, "a"), (None, secret, None, 2, "b"), (5, "", "mail", 3, "c"), (5, "", "mail", 3, "c"),
           (6, "word " * 100_000 + secret, "mail", 4, "d")]
    table = spark.createDataFrame(odd, "doc_id long, text string, source string, tokens int, same_key string")
    masked = secrets.mask_secrets(table, model)
    assert masked.columns == table.columns
    found = {r.tokens: r.text for r in masked.collect()}
    assert masked.count() == 5 and found[1] is None and found[3] == ""
    assert found[2] == f'token = "{secrets.MASK}"' and found[4].endswith(f'token = "{secrets.MASK}"')


def test_an_empty_table_has_no_secrets(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, source string")
    assert secrets.mask_secrets(empty, secrets.fit(empty)).count() == 0


def test_masks_short_passwords_with_any_characters(spark):
    schema = "doc_id long, text string, source string, key string, word string, number string"
    model = secrets.fit(spark.createDataFrame(_texts(1, 300), schema))
    values = ['password = "Winter2024!"', "api_key: k3J9x2Lq8Zt5Lm0X", "{'db_password': 'a b#7$x'}", r'PWD="q\"7\\E9z"', "secret=x9!kQ2, then"]
    masks = ['password = "[SECRET]"', "api_key: [SECRET]", "{'db_password': '[SECRET]'}", 'PWD="[SECRET]"', "secret=[SECRET], then"]
    docs = spark.createDataFrame([(i, f"see {v} and xx9!kQ2", "mail") for i, v in enumerate(values)], "doc_id long, text string, source string")
    got = {r.doc_id: r.text for r in secrets.mask_secrets(docs, model).collect()}
    assert [got[i] for i in range(len(values))] == [f"see {m} and xx9!kQ2" for m in masks]
    # Long names, wide gaps, a value on the next line, and many escapes.
    far = ['secret_key_for_the_production_database_server = "Winter2024!"', "password:\n        Winter2024!", 'pwd     =     "x9!kQ2"',
           'token = "' + r'\"a7' * 3000 + '"']
    docs = spark.createDataFrame([(i, v, "mail") for i, v in enumerate(far)], "doc_id long, text string, source string")
    got = {r.doc_id: r.text for r in secrets.mask_secrets(docs, model).collect()}
    assert [got[i] for i in range(4)] == ['secret_key_for_the_production_database_server = "[SECRET]"', "password:\n        [SECRET]",
                                          'pwd     =     "[SECRET]"', 'token = "[SECRET]"']
    harmless = spark.createDataFrame([(1, "author: Smith7 wrote it", "mail")], "doc_id long, text string, source string")
    assert secrets.findings(harmless).count() == 0

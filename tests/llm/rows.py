"""Documents made up for these tests, with the odd cases that real corpora hold."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, id string"


def odd_documents():
    """Null, empty, blank, very long, repeated and oddly spaced texts; sources with ties and a null."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(40)]
    texts = [
        None,
        "",
        " \n\t ",
        "one",
        "\x0bone\x1ctwo\x85three\xa0four ",
        "a b c a b c a b",
        "same line\nsame line\n \nsame  line\n\nlast",
        "é ß 漢字 😀 " * 30,
        " ".join(rng.choices(vocabulary, k=30_000)),
        " ".join(rng.choices(vocabulary, k=400)) + " # $% <a|b>",
    ]
    texts += [" ".join(f"{rng.choice(vocabulary)}x{rng.randrange(400)}" for _ in range(rng.randrange(1, 300))) for _ in range(40)]
    texts += texts[10:14]
    sources = [None, "b", "a", "b", "é", ""]
    return [(i, t, "en", sources[i % 6] if i % 2 else "b", 0, "x", "y") for i, t in enumerate(texts)]


def documents(spark, rows=None):
    return spark.createDataFrame(odd_documents() if rows is None else rows, SCHEMA).repartition(4)

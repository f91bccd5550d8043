"""Small document tables that the tests make up, with odd rows among them."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, member long"


def documents(spark, texts: list[str | None]):
    """One document per text; two further columns have names that the operators use themselves."""
    rows = [(k, t, "en", [None, "a", "b"][k % 3], None, "x", 1) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(words: int, seed: int) -> str:
    """Made-up words, a line break after every twelfth."""
    rng = random.Random(seed)
    names = ["".join(rng.choice("aeioulmnrst") for _ in range(rng.randint(2, 8))) for _ in range(words)]
    return " ".join(w + ("\n" if k % 12 == 11 else "") for k, w in enumerate(names))


def odd_texts() -> list[str | None]:
    """Copies, near copies, a chain of links, NULL, empty, blank, one word, very long and non-ASCII texts."""
    base, other = prose(200, 1), prose(60, 2)
    chain = base.split(" ")
    drifted = [" ".join(chain[:k] + ["other"] + chain[k + 1 :]) for k in (30, 90, 150)]
    return [
        None, "", " \n\t ", "word", "Word", "a b c d", "a b c d", base, base.upper(), *drifted, other, other + " end",
        prose(20_000, 3), "é ü　ß\x0b ø " * 30, "same line\n" * 40, "#$% ** " * 60, None, base + "\n" + other, prose(300, 4), "\x00 odd \x1c bytes",
    ]

"""Small tables for the tests: made-up texts with the odd cases that operators must bear."""

from __future__ import annotations

import random
import re

WORDS = "ash birch cedar elm fir hazel larch maple oak pine rowan spruce willow yew alder aspen".split()


def prose(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return [rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n)]


def odd_texts() -> list[str | None]:
    """Nulls, empty and blank texts, ties, repeats, non-ASCII letters, control characters, one long text."""
    base = prose(1, 60)
    near = base[:30] + ["changed"] + base[31:]
    return [None, "", " \t\n ", "one", "one", "One", "two words", " ".join(base), " ".join(base).upper(), "\n".join(near),
            " ".join(base[:59]), "x\x00y \x1f \x85 z", "Éa éa ßß 中文 中文 \U0001f600", "a " * 500, "aaaa" * 300,
            " ".join(prose(2, 30_000)), "no break one two", " ".join(base + base)]


def documents(spark, texts, first: int = 0):
    """A documents table with columns whose names clash with those that operators use inside."""
    rows = [(first + k, t, [None, "a", "b"][k % 3], "x", k, k) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, a string, size int, id int").repartition(3)


def spaced(text: str | None) -> list[str]:
    """Words between ASCII white space, A-Z in lower case."""
    lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower)


def letters(text: str | None) -> list[str]:
    """Runs of ASCII letters and digits and of all characters beyond ASCII, A-Z in lower case."""
    lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def doubled(n: int) -> tuple[str, str]:
    """Two different words of ``2 ** n`` letters on which sums modulo a power of two agree: each half is the other's swapped."""
    a, b = "a", "b"
    for _ in range(n):
        a, b = a + b, b + a
    return a, b

"""Documents made up for the tests: odd texts, copies, near copies and shared passages."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, part string, anchor string"


def sentence(rng: random.Random, words: int) -> str:
    stems = ["stone", "river", "lamp", "Quiet", "winter", "birds", "über", "maple"]
    return " ".join(rng.choice(stems) + rng.choice(stems) + str(rng.randrange(40)) for _ in range(words))


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    rng = random.Random(5)
    line = sentence(rng, 30)
    base = sentence(rng, 120).split()
    out: dict[int, str | None] = {0: None, 1: "", 2: " \n\t ", 3: "One", 4: "one", 5: "a" * 300, 6: "x\u0085y <|endoftext|> it's 12 é"}
    for i in range(10, 30):
        out[i] = sentence(rng, 60) + "\n" + line
    for i in range(30, 70):  # near copies: one word in sixty differs
        words = list(base)
        for at in rng.sample(range(120), 2):
            words[at] = f"new{rng.randrange(10**6)}"
        out[i] = " ".join(words)
    out[70] = out[71] = out[72] = sentence(rng, 80)
    out[73] = " ".join(sentence(rng, 3000).split())
    return out


@pytest.fixture(scope="session")
def docs(spark, texts):
    # extra columns whose names the operators use themselves
    return spark.createDataFrame([(i, t, "p", "q") for i, t in texts.items()], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)

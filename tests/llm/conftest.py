"""Small document tables, made up for the tests, with the odd rows that real corpora have."""

from __future__ import annotations

import random

import pytest

DOCS = "doc_id long, text string, lang string, source string, score string, _copy string"


def prose(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abcdeéß", k=rng.randint(2, 5))) for _ in range(words))


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    """Unique texts, exact and near copies, shared passages, repeated lines, and null, empty and very long texts."""
    rng = random.Random(4)
    made = [prose(rng, rng.randint(60, 300)) for _ in range(40)]
    passage, line = prose(rng, 70), prose(rng, 12)
    near = made[0].split(" ")
    made += [made[0], made[0], made[1], " ".join([*near[:30], "changed", *near[31:]]), " ".join([*near[:-1], "end"])]
    made += [f"{made[2]} {passage} {made[3]}", f"{passage}\n{made[4]}", f"{passage}  {passage}", "\n".join([line] * 40), "\n".join([line] * 12) + made[5]]
    made += [None, None, "", " \t\n", "one", "one two three", "12 34 !?", made[6][:99], prose(rng, 20_000)]
    order = list(range(len(made)))
    rng.shuffle(order)
    return {i * 3: made[k] for i, k in enumerate(order)}


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts as documents, with columns whose names clash with those of results."""
    rows = [(i, t, "xx" if i % 2 else None, None if i % 7 == 0 else f"s{i % 4}", "own", "own") for i, t in texts.items()]
    return spark.createDataFrame(rows, DOCS).repartition(5)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)

"""Small invented documents for the text operators' tests."""

import random

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()


def sentence(seed: int, words: int = 40) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(SYLLABLES, k=pick.randint(1, 3))) for _ in range(words))


# Null, empty, blank, non-ASCII and very long texts, and a repeated row.
ODD = [(900, None), (901, ""), (902, " \t\n"), (903, "Ünï ÑANDÚ ñandú"), (904, sentence(904, 60_000)), (905, "one"), (905, "one")]


def documents(spark, rows, extra="n_words long, score double, shard int, size string"):
    """A table of ``rows`` (doc_id, text) with further columns named like the operators' own."""
    return spark.createDataFrame([(i, t, None, 0.5, -1, "x") for i, t in rows], "doc_id long, text string, " + extra)

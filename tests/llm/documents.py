"""Made-up documents for the tests: small vocabularies, shared passages, copies and odd rows."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key long, at long, first long, component string"


def corpus(seed: int = 0, size: int = 60) -> list[tuple[int, str | None]]:
    pick = random.Random(seed)
    words = ["ash", "Birch", "cédar", "dogwood", "elm", "fir,", "ginkgo.", "hazel", "IVY", "juniper", "42"]
    passages = [" ".join(pick.choice(words) + str(pick.randrange(40)) for _ in range(n)) for n in (30, 55, 70, 130)]
    rows: list[tuple[int, str | None]] = []
    for i in range(size):
        parts = []
        for _ in range(pick.randrange(1, 5)):
            chosen = pick.choice(passages)
            if pick.random() < 0.4:
                parts.append(chosen)
            elif pick.random() < 0.3:
                parts.append(chosen[pick.randrange(200) :])
            parts.append(" ".join(pick.choice(words) + str(pick.randrange(500)) for _ in range(pick.randrange(60))))
        rows.append((pick.randrange(10_000) * 100 + i, pick.choice(["\n", " \n", "  ", "\t"]).join(parts)))
    copied = rows[3][1]
    top = 2_000_000
    rows += [(top + i, copied) for i in range(6)]
    rows += [(top + 20, None), (top + 21, ""), (top + 22, " \n\t "), (top + 23, "one"), (top + 24, "x" * 70_000), (top + 25, "\n\n"), (top + 26, "é ß   \x1c ok")]
    rows += [(top + 30, " ".join(f"long{i % 700}" for i in range(9_000)))]
    return rows


def frame(spark, rows: list[tuple[int | None, str | None]]):
    """The rows with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "en", None, 1, 7, 7, 7, "x") for i, t in rows], SCHEMA)

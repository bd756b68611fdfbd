"""Made-up documents for the tests, with odd rows among them."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, kept string, score double"


def documents(n: int = 120, seed: int = 1) -> list[tuple]:
    """Random prose with copies, near copies, shared passages, junk, nulls,
    empty and very long texts, and repeated rows."""
    rnd = random.Random(seed)
    vocabulary = ["".join(rnd.choices("abcdefgéü日", k=rnd.randint(2, 8))) for _ in range(600)]

    def prose(k):
        return " ".join(rnd.choices(vocabulary, k=k)).replace(" a", "\na")

    passages = [prose(25) for _ in range(4)]
    texts = [prose(rnd.randint(20, 200)) for _ in range(n // 2)]
    while len(texts) < n:
        base = rnd.choice(texts[:n // 2])
        kind = rnd.randrange(4)
        if kind == 0:
            texts.append(base)
        elif kind == 1:
            texts.append(base + " " + rnd.choice(vocabulary))
        elif kind == 2:
            texts.append(prose(30) + "\n" + rnd.choice(passages) + "\t" + prose(10))
        else:
            texts.append("spam " * 60 + prose(5))
    texts += ["", None, " \n\t", "one", "\x1cword word \x0b end", prose(9000), "same " * 3000]
    rows = [(i, t, rnd.choice(["en", "de", None]), "hot" if i % 3 else f"s{i % 7}", len(t or ""), "x", 0.5)
            for i, t in enumerate(texts)]
    rnd.shuffle(rows)
    return rows + [rows[0], rows[1]]


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)

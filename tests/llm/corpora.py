"""Small corpora made up for the tests, with odd rows, and plain-Python versions of the operators."""

from __future__ import annotations

import random
import re

COLUMNS = "doc_id long, text string, lang string, bucket int, _chunk string"


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def documents() -> list[tuple]:
    """Texts that repeat whole, in part and nearly, beside nulls, empty, very short and very long ones."""
    random.seed(5)
    vocabulary = ["".join(random.choices("abcdeé", k=random.randint(1, 6))) for _ in range(400)]

    def prose(count: int) -> list[str]:
        return random.choices(vocabulary, k=count)

    base, passage = prose(120), prose(45)
    texts = [None, "", " \t\n", "a", "a b c d", "A b  c\nd", "one two three four five", "!?", "x" * 5000, None]
    texts += [" ".join(base)] * 3 + ["\n".join(base)]
    for _ in range(12):  # near copies, each with a few words changed
        copy = list(base)
        for _ in range(random.randint(1, 6)):
            copy[random.randrange(len(copy))] = random.choice(vocabulary)
        texts.append(" ".join(copy))
    texts += [" ".join(prose(random.randint(10, 90)) + passage + prose(30)) for _ in range(8)]
    texts += [" ".join(passage * 3), " ".join(prose(6000)), *(" ".join(prose(60)) for _ in range(20))]
    random.shuffle(texts)
    return [(at, text, None, 1, "clash") for at, text in enumerate(texts)]

"""Documents that tests build: invented words, copies, near copies and odd rows."""

from __future__ import annotations

import random
import re

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, value long, key long, n long"


def prose(rng: random.Random, words: int, vocabulary: int = 3000) -> list[str]:
    return [f"w{int(rng.paretovariate(0.6)) % vocabulary}" for _ in range(words)]


def documents(seed: int = 1, count: int = 150) -> list[tuple]:
    """Rows of (doc_id, text, ...) whose extra columns have names that operators use themselves."""
    rng = random.Random(seed)
    texts: list[str | None] = [" ".join(prose(rng, rng.choice([3, 40, 90, 200]))) for _ in range(count)]
    shared = " ".join(prose(rng, 60))
    for i in range(40):
        words = texts[i % 7].split()
        for _ in range(i % 9):
            words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
        texts.append(" ".join(words))
    texts += [f"{' '.join(prose(rng, 20))} {shared}\t{' '.join(prose(rng, 9))}" for _ in range(12)]
    texts += [texts[0], texts[0].upper(), None, None, "", "", "  \n ", "one", "ONE", "one two", "same same same same same same", "é ü \x0bwörd", " ".join(prose(rng, 9000))]
    rows = [(i, t, "en", f"s{i % 3}", 1, i, i, i) for i, t in enumerate(texts)]
    return rows


def words_of(text: str | None, lower: bool = False) -> list[str]:
    text = text or ""
    if lower:
        text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
    return re.findall(r"[^\x20\x09-\x0D]+", text)

"""Invented text for the corpus tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Syllables that make two invented languages easy to tell apart.
SYLLABLES = {"aa": ["ka", "lo", "mi", "ta", "ru"], "bb": ["sch", "wen", "gür", "oft", "zeh"]}


def sentence(rng: random.Random, lang: str, n_words: int) -> str:
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 4))) for _ in range(n_words))

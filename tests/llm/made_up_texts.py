"""Invented texts for the tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = "ba ke li mo nu ra se ti vo za".split()


def prose(seed: int, words: int) -> str:
    """Invented sentences with the function words of English."""
    draw = random.Random(seed)
    common = "the of and to in a is that for it".split()
    word = lambda: draw.choice(common) if draw.random() < 0.4 else "".join(draw.choices(SYLLABLES, k=draw.randint(2, 4)))
    text = " ".join(word() for _ in range(words))
    return ". ".join(part.strip().capitalize() for part in [text[i : i + 70] for i in range(0, len(text), 70)]) + "."

"""Generators for synthetic test text in artificial languages."""

import random

SYLLABLES = {
    "ka": "ka ki ku to ta na no shi ro mi".split(),
    "el": "el ber gen ung sch ach tz eit pf dor".split(),
    "ру": "ра то не ви ск ой ль да му же".split(),
}

DOCUMENTS_SCHEMA = "doc_id long, text string"


def words(rng: random.Random, word_count: int, language: str = "ka") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(word_count)
    ]


def prose(rng: random.Random, word_count: int, language: str = "ka") -> str:
    return " ".join(words(rng, word_count, language))


def replace_random_words(rng: random.Random, text: str, word_count: int) -> str:
    """Replace ``word_count`` randomly chosen words in ``text`` with new ones."""
    tokens = text.split(" ")
    for index in rng.sample(range(len(tokens)), word_count):
        tokens[index] = f"x{rng.randrange(10**9)}"
    return " ".join(tokens)

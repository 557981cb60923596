"""Synthetic text and edge-case rows for the corpus operator tests."""

import random

DOC_SCHEMA = "doc_id bigint, text string"

_SYLLABLES = (
    "ba de fi go hu ja ké li mo nu pa re si to vü wa xe yo zu an er ing".split()
)

# Synthetic toxic words derived from two shared stems.
TOXIC_WORDS = [
    stem + suffix
    for stem in ("grox", "snarq")
    for suffix in ("", "y", "er", "ish", "head")
]


def words(chance: random.Random, count: int) -> list[str]:
    """Generate `count` random words of one to four syllables."""
    return [
        "".join(chance.choices(_SYLLABLES, k=chance.randint(1, 4)))
        for _ in range(count)
    ]


def prose(chance: random.Random, count: int) -> str:
    """Generate a text of `count` random words."""
    return " ".join(words(chance, count))


def generate_chinese_text(chance: random.Random, count: int) -> str:
    """Generate a text of `count` random Chinese characters."""
    return "".join(chr(0x4E00 + chance.randrange(3000)) for _ in range(count))


def insulting(chance: random.Random, count: int) -> str:
    """Generate a random text with a few synthetic toxic words inserted."""
    tokens = words(chance, count)
    for _ in range(2 + count // 50):
        tokens.insert(chance.randrange(len(tokens)), chance.choice(TOXIC_WORDS))
    return " ".join(tokens)


def apply_random_edits(chance: random.Random, text: str, num_edits: int) -> str:
    """Apply `num_edits` random word substitutions, insertions or deletions to `text`."""
    tokens = text.split()
    for _ in range(num_edits):
        index = chance.randrange(len(tokens))
        num_removed, num_added = chance.choice([(1, 1), (0, 1), (1, 0)])
        tokens[index : index + num_removed] = words(chance, num_added)
    return " ".join(tokens)


def make_edge_case_rows(long_words: int = 40_000) -> list[tuple]:
    """Return rows with null IDs and texts, empty and very long texts, and duplicate rows and IDs."""
    rng = random.Random(99)
    duplicate_text = prose(rng, 30)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \n\t "),
        (9004, "日本語 \U0001f600 e\u0301 \x00"),
        (9005, prose(rng, long_words)),
        (9006, duplicate_text),
        (9006, duplicate_text),
        (9007, prose(rng, 20)),
        (9007, prose(rng, 25)),
        (None, prose(rng, 15)),
        (-(2**63), "x"),
    ]

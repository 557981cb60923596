"""Labelled training examples built by inserting synthetic PII in many formats into real text."""

import random
import string
from collections.abc import Iterator, Sequence

from postpulse.llm.pii_patterns import Span, luhn_sum, pattern_spans

Example = tuple[str, Sequence[Span]]

# Placeholders: # is a digit, {w} a word, {t} a top-level domain, {n} a number up to 255 and {h}
# up to four hex digits. Templates under None are hard negatives that only resemble PII.
_TEMPLATES = {
    "email": (
        "{w}@{w}.{t}",
        "{w}.{w}@{w}.{t}",
        "{w}_##@{w}#.{w}.{t}",
        "{w}.##@{w}-{w}.{t}",
        "{w}[at]{w}[dot]{t}",
        "{w}.{w} [at] {w} [dot] {t}",
        "{w}(at){w}.{t}",
        "{w} @ {w}.{t}",
    ),
    "ip": (
        "{n}.{n}.{n}.{n}",
        "{n}[.]{n}[.]{n}[.]{n}",
        "{h}:{h}:{h}:{h}:{h}:{h}:{h}:{h}",
        "2001:{h}::{h}:{h}",
    ),
    "card": (
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "####.####.####.####",
        "#### ###### #####",
    ),
    "phone": (
        "+# (###) ###-####",
        "+## ## #### ####",
        "+###########",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "0# ## ## ## ##",
        "0###/#######",
    ),
    None: (
        "####-##-##",
        "##.##.####",
        "##/##/####",
        "##:##:##",
        "####-##-## ##:##",
        "#.#",
        "#.##.#",
        "$#,###.##",
        "#,###,###",
        "##",
        "####",
        "######",
        "(####)",
        "####-####",
        "@{w}",
        "{w}.{t}",
        "https://{w}.{w}.{t}/{w}",
        "{w}={h}{h}{h}{h}{h}",
        '"{h}{h}{h}{h}{h}{h}{h}{h}{h}{h}"',
    ),
}

_TOP_LEVEL_DOMAINS = ("com", "org", "net", "de", "fr", "es", "io", "co.uk")
_CONTEXT_CHARACTERS = 120


def generate_synthetic_examples(
    texts: Sequence[str], count: int, seed: int = 0
) -> Iterator[Example]:
    """Yield passages from `texts`, each with one synthetic value inserted at a word boundary."""
    rng = random.Random(seed)
    corpus = "\n".join(texts)
    for _ in range(count):
        offset = rng.randrange(len(corpus) + 1)
        passage = corpus[offset : offset + _CONTEXT_CHARACTERS]
        words = passage.split(" ")
        # Random words keep the tagger from overfitting to the languages in the sample.
        if len(words) < 4 or pattern_spans(passage) or rng.random() < 0.2:
            words = [
                _random_word(rng) + rng.choice(["", "", "", ",", ".", ":"])
                for _ in range(16)
            ]
        split_idx = rng.randrange(len(words) + 1)
        prefix = "".join(f"{word} " for word in words[:split_idx])
        suffix = rng.choice(["", "", ",", ".", "!"]) + "".join(
            f" {word}" for word in words[split_idx:]
        )

        kind = rng.choice([*_TEMPLATES, None])
        value = _fill_template(rng.choice(_TEMPLATES[kind]), rng)
        if kind == "card":
            value = value[:-1] + str(
                -luhn_sum("".join(filter(str.isdigit, value[:-1])) + "0") % 10
            )
        spans = [Span(kind, len(prefix), len(prefix) + len(value))] if kind else []
        yield prefix + value + suffix, spans


def _random_word(rng: random.Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))


def _fill_template(template: str, rng: random.Random) -> str:
    generators = {
        "w": lambda: _random_word(rng),
        "t": lambda: rng.choice(_TOP_LEVEL_DOMAINS),
        "n": lambda: str(rng.randrange(256)),
        "h": lambda: f"{rng.getrandbits(16):x}",
        None: str,
    }
    filled = "".join(
        text + generators[field]()
        for text, field, *_ in string.Formatter().parse(template)
    )
    return "".join(rng.choice(string.digits) if c == "#" else c for c in filled)

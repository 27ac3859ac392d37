"""Synthetic annotated sentences for training the default PII model.

Sentences contain the four kinds of PII, in formats that strict patterns miss, or hard negatives.
"""

from __future__ import annotations

import random
import re
import string

# Template placeholders: # is a digit, % a digit from 2 to 9, x a hex digit, O a number up to 255,
# W a word and T a top-level domain. C is the Luhn check digit of the preceding digits.
_UNAMBIGUOUS_TEMPLATES = {
    "email": (
        *(
            "W.W@W.T",
            "éW.##@W#.W.T",
            "W@Wü.T",
            "W @ W.T",
            "W_W##@W.T",
            "W [at] W [dot] T",
        ),
        *(
            "W.W(at)W.T",
            "W (at) W (dot) T",
            "W{at}W.T",
            "W at W dot T",
            "W[at]W[dot]W[dot]T",
        ),
    ),
    "ip": (
        *(
            "O.O.O.O",
            "O[.]O[.]O[.]O",
            "O.O.O[.]O",
            "2xxx:xxx:xxxx:x:xxxx:xxx:xxxx:xxxx",
        ),
        *("2xxx" + ":xxxx" * 7, "2xxx:xxx::xxxx:xx", "fe80::xxx:xxxx:xxxx:xxxx"),
    ),
    "card": (
        *(
            "4##############C",
            "4### #### #### ###C",
            "52##-####-####-###C",
            "55#############C",
        ),
        *("37## ###### ####C", "6011.####.####.###C", "34############C"),
    ),
    "phone": (
        *(
            "(%##) %##-####",
            "%##-%##-####",
            "%##.%##.####",
            "+1 (###) %##-####",
            "+1-%##-%##-####",
        ),
        *("+%# %# #### ####", "+%#%#########", "0% ## ## ## ##", "(0%#) #### ####"),
    ),
}
# These formats are PII only when preceded by a matching context keyword.
_AMBIGUOUS_TEMPLATES = {
    "email": ("W at W.T",),
    "ip": ("O.O.O.O",),
    "card": ("%###############", "%### #### #### ####"),
    "phone": ("%##%######", "%## %## ####", "0%## #######", "%##-####", "0%#/########"),
}
_NON_PII_TEMPLATES = (
    *(
        "19##-0%-1#",
        "20##-1#-2#",
        "1#.0%.20##",
        "0%/2#/20##",
        "1#:%#:%#",
        "20##-0%-1# 1#:%#:%#",
    ),
    *(
        "19##-20##",
        "1###-1###",
        "% ### ###",
        "%#.###.###",
        "%## ### ###",
        "%#.######",
        "%####",
    ),
    *(
        "978-%-###-#####-#",
        "978##########",
        "1############",
        "1#########",
        "%#####",
        "%####-####",
    ),
    *(
        "#.#.#",
        "#.##.9##.#",
        "%# %# %# %# %#",
        "%## %#",
        "%##.##",
        "%:%:#",
        "W::W",
        "ab::cd",
    ),
    *(
        "W at W.W",
        "W at W.W.W",
        "W@%.#.#",
        "%###############",
        "%##############",
        "19## 19## 20##",
    ),
)
_PII_CONTEXT_KEYWORDS = {
    "email": (
        "email",
        "E-mail:",
        "write to",
        "contact",
        "mail me:",
        "courriel :",
        "correo",
    ),
    "ip": ("IP", "client address", "logged in from", "host", "ip="),
    "card": ("card", "credit card number:", "Visa", "Kreditkarte", "carte", "tarjeta"),
    "phone": (
        "call",
        "Tel.",
        "phone:",
        "mobile",
        "fax",
        "Telefon",
        "call me on",
        "teléfono",
    ),
}
_NON_PII_CONTEXT_KEYWORDS = (
    "order",
    "invoice no.",
    "ISBN",
    "version",
    "serial",
    "tracking id",
    "page",
    "sum $",
)
_TOP_LEVEL_DOMAINS = ("com", "org", "net", "edu", "de", "fr", "es", "io", "uk")


def _random_word(rng: random.Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))


def _luhn_check_digit(digits: str) -> str:
    weighted = (
        int(digit) * (2 - index % 2) for index, digit in enumerate(reversed(digits))
    )
    return str(-sum(value // 10 + value % 10 for value in weighted) % 10)


def _fill_template(template: str, rng: random.Random) -> str:
    generators = {
        "#": lambda: rng.choice(string.digits),
        "%": lambda: rng.choice(string.digits[2:]),
        "x": lambda: rng.choice(string.hexdigits[:16]),
        "O": lambda: str(rng.randint(1, 255)),
        "W": lambda: _random_word(rng),
        "T": lambda: rng.choice(_TOP_LEVEL_DOMAINS),
    }
    value = re.sub("[#%xOWT]", lambda match: generators[match[0]](), template)
    return value.replace("C", _luhn_check_digit(re.sub(r"\D", "", value)))


def _sample_mention(rng: random.Random) -> tuple[str, str, str | None]:
    """Sample a context keyword, a template and their PII kind (``None`` for a negative example)."""
    kind = rng.choice(list(_UNAMBIGUOUS_TEMPLATES))
    rand = rng.random()
    pii_keyword = rng.choice(_PII_CONTEXT_KEYWORDS[kind])
    non_pii_keyword = rng.choice(_NON_PII_CONTEXT_KEYWORDS)
    if rand < 0.4:
        return (
            rng.choice([pii_keyword, "", ""]),
            rng.choice(_UNAMBIGUOUS_TEMPLATES[kind]),
            kind,
        )
    if rand < 0.5:
        return pii_keyword, rng.choice(_AMBIGUOUS_TEMPLATES[kind]), kind
    if rand < 0.62:
        keywords = [non_pii_keyword] if kind == "ip" else [non_pii_keyword, ""]
        return rng.choice(keywords), rng.choice(_AMBIGUOUS_TEMPLATES[kind]), None
    return rng.choice([non_pii_keyword, "", ""]), rng.choice(_NON_PII_TEMPLATES), None


def generate_annotated_sentences(count: int, seed: int = 0) -> list[dict]:
    """Generate ``count`` records with ``text`` and its ``spans`` (``kind``, ``start``, ``end``)."""
    rng = random.Random(seed)
    sentences = []
    for _ in range(count):
        text = "".join(f"{_random_word(rng)} " for _ in range(rng.randint(0, 3)))
        spans = []
        mentions = [_sample_mention(rng)]
        # Include adjacent values, since the detectors also emit candidates that straddle the two.
        if mentions[0][2] and rng.random() < 0.4:
            kind = rng.choice(list(_UNAMBIGUOUS_TEMPLATES))
            mentions.append(("", rng.choice(_UNAMBIGUOUS_TEMPLATES[kind]), kind))
        for keyword, template, kind in mentions:
            text = text + (keyword and f"{keyword} ")
            value = _fill_template(template, rng)
            if kind:
                spans.append(
                    {"kind": kind, "start": len(text), "end": len(text) + len(value)}
                )
            text += f"{value} "
        separator = rng.choice(["", ". ", ", ", " ", " ", "!! ", "\n"])
        sentences.append(
            {
                "text": text[:-1] + (separator and separator + _random_word(rng)),
                "spans": spans,
            }
        )
    return sentences

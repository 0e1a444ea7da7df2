"""Synthetic training examples for an unlabeled corpus: fake PII and hard negatives inserted into corpus text."""

import re
import string
from collections.abc import Sequence
from random import Random

from rooftally.llm.pii_candidates import (
    CONTEXT_KEYWORDS,
    NON_PII_KEYWORDS,
    Span,
    iban_remainder,
)

# Each template placeholder is replaced with a random character from its alphabet.
_ALPHABETS = {
    "#": string.digits,
    "%": "23456789",
    "&": "0123456789abcdef",
    "^": string.ascii_uppercase,
    "~": string.ascii_lowercase,
    "*": string.ascii_letters + string.digits,
}

# Templates that count as PII even without a context keyword.
_DISTINCTIVE_TEMPLATES = {
    "account": (
        "3### ###### #####",
        *(separator.join(["####"] * 4) for separator in ("", " ", "-", ".")),
    ),
    "contact": (
        *(
            "(%##) %##-####",
            "%##-%##-####",
            "%##.%##.####",
            "0% ## ## ## ##",
            "0%## #######",
            "0%# #### ####",
        ),
        *(
            "~~~~~ [at] ~~~~~~ [dot] com",
            "~~~.~~~~(at)~~~~.org",
            "~~~~~~ at ~~~~~ dot net",
            "~~~~## @ ~~~~~.de",
        ),
    ),
    "host": (
        "2001:&&&:&&&&:&&:&&&&:&&&&:&&&:&&&&",
        "fe80::&&&&:&&&:&&&&",
        "&&:&&:&&:&&:&&:&&",
        "1##[.]##[.]1##[.]#",
    ),
    "identity": ("###-##-####",),
    "secret": ("sk_" + "*" * 30 + "##", "api-#" + "*" * 34, "^^^^#^^^^^#^^^^#^^^^"),
}
# Templates that count as PII only after a context keyword.
_AMBIGUOUS_TEMPLATES = {
    "account": ("#" * 12, "#" * 14, "#" * 18),
    "contact": ("%#########", "0%#########", "%## ### ###"),
    "identity": ("### ## ####",),
    "secret": ("&" * 32, "&" * 40, "&" * 64, "~~~~~~~~~~~~~~~##"),
}
# Templates for hard negatives: dates, times, amounts, versions and catalogue numbers.
_NON_PII_TEMPLATES = (
    *(
        "20##-0%-1#",
        "1#.0%.19##",
        "0%/2#/20##",
        "19##-20##",
        "20## 20## 20##",
        "1#:2#:3#",
        "17###########",
    ),
    *(
        "#.##",
        "### ###",
        "% ### ###",
        "##-###",
        "## ##",
        "%.##.###",
        "%##.9##.#.##",
        "978-#-##-######-#",
    ),
    *(
        "&&&&&&&&-&&&&-4&&&-&&&&-&&&&&&&&&&&&",
        "~~~~~-~~~~~~-~~~~-20##",
        "~~~~~~_~~~~~~_~~~#",
    ),
)
_KEYWORD_SEPARATORS = (
    " ",
    ": ",
    " no. ",
    " number ",
    " is ",
    "=",
    " = ",
    ' = "',
    ': "',
)


def generate_synthetic_examples(
    sample_texts: Sequence[str], count: int, seed: int
) -> list[tuple[str, list[Span]]]:
    """Generate `count` (text, PII spans) pairs. Each text has one synthetic value, sometimes twice in a row."""
    rng = Random(seed)
    tokenized_texts = [
        [word for word in text.split() if not re.search("[0-9@]", word)]
        for text in sample_texts
    ] or [[]]
    examples = []
    for _ in range(count):
        value, keywords, kind = _sample_value(rng)
        words = rng.choice(tokenized_texts)
        insert_at = rng.randint(0, len(words))
        prefix = (
            f"{rng.choice(keywords)}{rng.choice(_KEYWORD_SEPARATORS)}"
            if keywords
            else ""
        )
        before = " ".join([*words[:insert_at][-8:], prefix])
        after = " ".join(
            [
                '"' if prefix.endswith('"') else rng.choice(("", "", ".", ",")),
                *words[insert_at:][:8],
            ]
        )
        starts = [
            len(before) + i * (len(value) + 1)
            for i in range(1 if rng.random() < 0.9 else 2)
        ]
        spans = [Span(kind, start, start + len(value)) for start in starts if kind]
        examples.append((before + " ".join([value] * len(starts)) + after, spans))
    return examples


def _sample_value(rng: Random) -> tuple[str, Sequence[str], str | None]:
    """Return a random value, the keywords to pick its prefix from (if any), and its PII kind (None if not PII)."""
    draw = rng.random()
    if draw < 0.25:
        return (
            _fill_template(rng.choice(_NON_PII_TEMPLATES), rng),
            rng.choice(((), (), NON_PII_KEYWORDS)),
            None,
        )
    if draw < 0.3:
        return (
            _generate_iban(rng),
            rng.choice(((), CONTEXT_KEYWORDS["account"])),
            "account",
        )
    templates = _DISTINCTIVE_TEMPLATES if draw < 0.75 else _AMBIGUOUS_TEMPLATES
    kind, template = rng.choice(
        [
            (kind, template)
            for kind, kind_templates in templates.items()
            for template in kind_templates
        ]
    )
    keywords = rng.choice(
        ((), (), CONTEXT_KEYWORDS[kind], CONTEXT_KEYWORDS[kind], NON_PII_KEYWORDS)
    )
    value = _fill_template(template, rng)
    is_pii = keywords == CONTEXT_KEYWORDS[kind] or (
        templates is _DISTINCTIVE_TEMPLATES and not keywords
    )
    return rng.choice((value, value, value.upper())), keywords, kind if is_pii else None


def _fill_template(template: str, rng: Random) -> str:
    return "".join(rng.choice(_ALPHABETS.get(char, char)) for char in template)


def _generate_iban(rng: Random) -> str:
    country, account = _fill_template("^^", rng), _fill_template(
        "#" * rng.randint(14, 23), rng
    )
    iban = f"{country}{98 - iban_remainder(f'{country}00{account}'):02d}{account}"
    return rng.choice((iban, " ".join(re.findall(".{1,4}", iban))))

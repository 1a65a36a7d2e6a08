"""Synthetic annotated sentences, generated from templates, for training the default PII model.

In a template, `#` is a digit, `^` an uppercase letter, `%` a hexadecimal digit, `*` a letter of either case, `~` a
word, `` ` `` a capitalised word and `&` a month. In a context template, `{}` is the placeholder for the value.
"""

import random
import re
import string
from dataclasses import dataclass

from tsrisk.llm.pii_features import KEYWORDS

_DATE_TEMPLATES = [
    "##/##/19##",
    "19##-##-##",
    "##.##.19##",
    "& ##, 19##",
    "# & 19##",
    "## & 19##",
    "#/##/19##",
]
_KEY_TEMPLATES = ["%" * 32, "%" * 40, "%" * 64, "*#" * 12, "*#" * 20]
_LONG_NUMBER_TEMPLATES = [
    "#" * 9,
    "#" * 12,
    "#" * 15,
    "#" * 16,
    "#### #### #### ####",
    "####-####-####-####",
]

# Entity type -> (context templates, value templates).
ENTITY_TEMPLATES = {
    "secret": (
        [
            'token = "{}"',
            "token: {}",
            "api_key={}",
            "secret_key = '{}'",
            "password: {}",
            "password is {}",
            "Bearer {}",
        ],
        [*_KEY_TEMPLATES, "sk-" + "*#" * 12, "~_" + "*#" * 16, "`##~", "~###"],
    ),
    "account_number": (
        ["account {}", "account no. {}", "card number {}", "card: {}", "passport {}"],
        _LONG_NUMBER_TEMPLATES,
    ),
    "iban": (
        ["{}", "IBAN: {}", "pay to {}"],
        ["^^## #### #### #### #### ##", "^^## ^^^^ #### #### #### ##"],
    ),
    "local_phone": (
        ["{}", "call {}", "phone: {}", "Tel. {}", "reach me on {}"],
        [
            "(###) ###-####",
            "###-###-####",
            "###.###.####",
            "### #### ####",
            "##### ######",
            "## ## ## ## ##",
        ],
    ),
    "national_id": (
        ["{}", "SSN {}", "SSN: {}", "social security number is {}"],
        ["###-##-####"],
    ),
    "spelled_email": (
        ["{}", "write to {}", "mail: {}"],
        [
            "~ at ~ dot com",
            "~.~ at ~ dot org",
            "~ [at] ~ [dot] net",
            "~(at)~(dot)com",
            "~ dot ~ at ~ dot com",
        ],
    ),
    "birth_date": (
        ["born {}", "born on {}", "date of birth: {}", "DOB {}", "birthday is {}"],
        _DATE_TEMPLATES,
    ),
    "address": (
        ["{}", "lives at {}", "address: {}", "ship to {}"],
        [
            "## ` Street",
            "### ` Road",
            "# ` ` Avenue",
            "#### ` Lane",
            "## ` ` Drive",
            "### ` ` Street",
        ],
    ),
    "person": (
        [
            "Mr. {}",
            "Mrs {}",
            "Dr. {}",
            "Prof. {}",
            "Ms {}",
            "my name is {}",
            "Name: {}",
        ],
        ["`", "` `", "` ^. `"],
    ),
}
# Hard negatives: numbers and cue words that are not PII.
NEGATIVE_TEMPLATES = [
    (
        [
            "{}",
            "version {}",
            "Version {}",
            "^^ ^^-^^ {}",
            "^^^ {}",
            "section {}",
            "v{}",
        ],
        ["#", "#.#", "#.#.#", "#.##.#"],
    ),
    (
        ["{}", "on {}", "published {}", "updated on {}", "date: {}", "deadline is {}"],
        [*_DATE_TEMPLATES, "19##", "19##-20##"],
    ),
    (
        ["{}", "${}", "{} km", "page {}", "about {} ~", "{} `", "({})"],
        ["#", "##", "###", "####", "#,###", "##.##"],
    ),
    (
        ["{}", "order {}", "ISBN {}", "id={}"],
        ["#" * 6, "#,###,###", "##:##", "##:##:##", "###-#-##-######-#"],
    ),
    (["{}", "{}", "tracking {}", "serial number {}"], _LONG_NUMBER_TEMPLATES),
    (
        ["{}", "commit {}", "sha256: {}", 'checksum = "{}"', "model {}"],
        [*_KEY_TEMPLATES, "%" * 7, "^^###", "~#", "##~"],
    ),
    (
        ["{}"],
        [
            "the key ~",
            "key is ~",
            "a token of ~",
            "name of `",
            "the name ~",
            "secret ~",
            "a dot ~",
            "## ms",
            "at ~",
        ],
    ),
    (
        ["{}"],
        [
            "# # # # # #",
            "## ## ###",
            "#, #, ##, ##",
            "###.###.###.###",
            "#.#.#.#.#",
            "#-#",
            "#/#",
            "-##.####",
        ],
    ),
]
_FUNCTION_WORDS = "the of and to in is on at for with a it was by number".split()
_ALPHABETS = {
    "#": string.digits,
    "^": string.ascii_uppercase,
    "%": "0123456789abcdef",
    "*": string.ascii_letters,
}


@dataclass(frozen=True)
class Example:
    """One line of text, with its entities as (kind, start, end) in code points."""

    text: str
    spans: tuple[tuple[str, int, int], ...] = ()


def generate_synthetic_examples(count: int, seed: int = 0) -> list[Example]:
    """Generate sentences of random words, each with either one entity or one hard negative, with equal probability."""
    rng = random.Random(seed)

    def random_word() -> str:
        return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(4, 9)))

    def fill_placeholder(match: re.Match) -> str:
        if match[0] in _ALPHABETS:
            return rng.choice(_ALPHABETS[match[0]])
        return {
            "~": random_word(),
            "`": random_word().title(),
            "&": rng.choice(KEYWORDS["month"].split()).title(),
        }[match[0]]

    def render(template: str) -> str:
        return re.sub(r"[#^%*~`&]", fill_placeholder, template)

    def random_filler() -> list[str]:
        choices = ["~", "~", "~,", "~. `", "~.", *rng.sample(_FUNCTION_WORDS, 2)]
        return rng.choices(choices, k=rng.randint(0, 3))

    examples = []
    for _ in range(count):
        kind = rng.choice(list(ENTITY_TEMPLATES)) if rng.random() < 0.5 else None
        context_templates, value_templates = (
            ENTITY_TEMPLATES[kind] if kind else rng.choice(NEGATIVE_TEMPLATES)
        )
        prefix, suffix = rng.choice(context_templates).split("{}")
        suffix += rng.choice(
            ["", "", "", ".", ",", ". `", "" if kind in ("person", "address") else " `"]
        )
        left_context = render(" ".join([*random_filler(), prefix]))
        value = render(rng.choice(value_templates))
        spans = (
            ((kind, len(left_context), len(left_context) + len(value)),) if kind else ()
        )
        examples.append(
            Example(
                left_context + value + render(" ".join([suffix, *random_filler()])),
                spans,
            )
        )
    return examples

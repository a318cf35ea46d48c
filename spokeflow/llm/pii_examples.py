"""Generate training examples by injecting synthetic entities into unlabeled texts.

Each entity appears once after a cue word and may be repeated without one, which trains the skip
edges. Unlabeled hard negatives keep the tagger from relying on token shape or a cue word alone.
All names, numbers and credentials are randomly generated.
"""

import re
from collections.abc import Iterator
from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from spokeflow.llm.pii_graph import CUES
from spokeflow.llm.pii_patterns import Span

# In these templates, {group} is replaced by a word from that cue group and @ by the entity.
_CUE_TEMPLATES = {
    "name": (
        "{title}. @ said",
        "{title} @ and",
        "{title}. @.",
        "{greeting} @,",
        "{greeting},\n@\n",
        "{naming}: @\n",
        "my {naming} {copula} @.",
        "the {naming} {copula} @ and",
        "{naming} @,",
    ),
    "secret": (
        '{secret} = "@"',
        "{secret}: @",
        "{secret}=@",
        "{secret} @",
        "the {secret} {copula} @.",
        '"{secret}": "@",',
    ),
    "account": (
        "{account} @",
        "{account}: @",
        "{account} {numbering} @,",
        "{account} {numbering}. @",
        "{account} {numbering}: @",
        "my {account} {numbering} {copula} @.",
        "{account} {copula} @",
    ),
    "contact": (
        "{contact} @",
        "{contact}: @",
        "{contact}. @,",
        "my {contact} {numbering} {copula} @.",
    ),
}
_MENTION_TEMPLATES = (
    "@ then",
    "with @,",
    "and @.",
    ". @ has",
    "\n@ will",
    "(@)",
    "@'s own",
    "to @ for",
)
_MENTION_COUNTS = (0, 0, 1, 1, 2, 3, 8)
# Cue words in non-PII contexts; @ is a random capitalized word.
_NEGATIVE_TEMPLATES = (
    "the {secret}. @ are",
    "a {naming}. @ had",
    "this {account}. @ can",
    "{contact}. @ may",
    "{secret} @ of",
    "{contact} @ now",
    "{account} @ in",
    "{naming}, @ and",
    "{greeting}. @ do",
    "{greeting}! @ do",
    "{secret} {copula} @ and",
    "{account} 9 of",
    "{contact} 99 times",
    "{secret} 9 in",
    "{naming} 9999",
    "{numbering} 999999",
    "{secret}: the",
    "{naming}.\n@ is",
)
# Format placeholders: 9 = digit, f = hex digit, A = uppercase, a = lowercase, * = alphanumeric.
_ALPHABETS = {
    "9": digits,
    "f": digits + "abcdef",
    "A": ascii_uppercase,
    "a": ascii_lowercase,
    "*": ascii_letters + digits,
}
_FORMATS = {
    "secret": (
        "f" * 32,
        "f" * 40,
        "f" * 16,
        "9" + "*" * 23,
        "aa_9" + "*" * 24,
        "AAAA9A99AAA9AAAA9AAA",
        "aaaaaa9",
        "Aaaaaaa99",
        "*9*A*a****",
    ),
    "account": (
        "999-99-9999",
        "9" * 8,
        "9" * 10,
        "9" * 16,
        "AA" + "9" * 20,
        "A99999999",
        "AA9999999",
        "9999 9999 9999 9999",
    ),
    "contact": (
        "999-999-9999",
        "999-9999",
        "999 999 9999",
        "9999 9999999",
        "999.999.9999",
        "9" * 10,
        "(999) 999-9999",
        "+9 (999) 999-9999",
        "+99 99 9999999",
    ),
}

_CUE_PATTERN = re.compile(
    rf"\b(?:{'|'.join(' '.join(CUES.values()).split())})\b", re.IGNORECASE
)

_Phrase = tuple[str, str, str | None]


def generate_synthetic_example(base_text: str, rng: Random) -> tuple[str, list[Span]]:
    """Inject entities and hard negatives into ``base_text``; return the text and entity spans.

    Cue words already in ``base_text`` are masked. Any entities following them would be unlabeled,
    which would train the tagger to ignore those cues.
    """
    phrases: list[_Phrase] = [
        ("@", word, None) for word in _CUE_PATTERN.sub("word", base_text).split(" ")
    ]
    for phrase in _generate_phrases(rng):
        phrases.insert(rng.randint(0, len(phrases)), phrase)
    text, spans = "", []
    for template, value, label in phrases:
        prefix, _, suffix = template.partition("@")
        if label:
            spans.append((label, len(text + prefix), len(text + prefix + value)))
        text += f"{prefix}{value}{suffix} "
    return text, spans


def _generate_phrases(rng: Random) -> Iterator[_Phrase]:
    for kind in ("name", rng.choice(list(_FORMATS))):
        value = _generate_entity(kind, rng)
        hard_negative = _generate_entity(kind, rng).lstrip("+")
        yield _render_template(rng.choice(_CUE_TEMPLATES[kind]), rng), value, kind
        for _ in range(rng.choice(_MENTION_COUNTS)):
            yield rng.choice(_MENTION_TEMPLATES), _generate_variant(
                kind, value, rng
            ), kind
        for _ in range(rng.choice((1, 1, 2, 3, 8))):
            yield rng.choice(_MENTION_TEMPLATES), _generate_variant(
                kind, hard_negative, rng
            ), None
        if kind == "name" and rng.random() < 0.2:
            # Many names are also ordinary words, e.g. "Brown" and "brown".
            yield rng.choice(_MENTION_TEMPLATES), value.split()[-1].lower(), None
    for template in rng.sample(_NEGATIVE_TEMPLATES, 2):
        yield _render_template(template, rng), (
            _generate_word(rng) if "@" in template else ""
        ), None
        for digit_run in re.findall("9+", template):
            yield rng.choice(_MENTION_TEMPLATES), digit_run, None
    if rng.random() < 0.2:
        phone_number = _fill_format("+9 (999) 999-9999", rng)
        yield rng.choice(_MENTION_TEMPLATES), phone_number, "contact"
        yield rng.choice(_MENTION_TEMPLATES), phone_number.split()[-1], "contact"
        assignment = _render_template(rng.choice(_CUE_TEMPLATES["secret"][:3]), rng)
        secret = _fill_format("a" * rng.randint(4, 20), rng)
        yield assignment, secret, "secret"
        for _ in range(rng.choice(_MENTION_COUNTS)):
            yield rng.choice(_MENTION_TEMPLATES), secret, "secret"


def _render_template(template: str, rng: Random) -> str:
    cue_words = {group: rng.choice(cues.split()) for group, cues in CUES.items()}
    text = template.format(**cue_words)
    return text[0].upper() + text[1:] if rng.random() < 0.6 else text


def _generate_entity(kind: str, rng: Random) -> str:
    if kind != "name":
        return _fill_format(rng.choice(_FORMATS[kind]), rng)
    given, middle, family = (_generate_word(rng) for _ in range(3))
    full_name = f"{given} {family}"
    rare_forms = (
        f"{given} {middle} {family}",
        f"{given} {middle[0]}. {family}",
        f"O'{family}",
    )
    return rng.choice((family, family, full_name, full_name, full_name, *rare_forms))


def _generate_variant(kind: str, value: str, rng: Random) -> str:
    words = value.split()
    if kind == "name":
        return rng.choice(
            (value, value, words[0], words[-1], words[-1], words[-1].upper())
        )
    return value


def _generate_word(rng: Random) -> str:
    return _fill_format("A" + "a" * rng.randint(2, 11), rng)


def _fill_format(format_spec: str, rng: Random) -> str:
    return "".join(rng.choice(_ALPHABETS.get(char, char)) for char in format_spec)

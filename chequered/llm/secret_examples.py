"""Generate labelled training files for the secret tagger by mixing fake secrets and hard negatives into real text."""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from random import Random

# A <name:min-max> template placeholder expands to between min and max random characters from the named alphabet.
ALPHABETS = {
    "alnum": string.ascii_letters + string.digits,
    "base64": string.ascii_letters + string.digits + "+/",
    "digit": string.digits,
    "hex": "0123456789abcdef",
    "HEX": "0123456789ABCDEF",
    "lower": string.ascii_lowercase,
    "upper": string.ascii_uppercase + string.digits,
    "url": string.ascii_letters + string.digits + "-_",
}
PLACEHOLDER_PATTERN = re.compile(r"<(\w+):(\d+)(?:-(\d+))?>")

# Publicly documented token formats identifiable on their own, then generic values that are secrets only in context.
TOKEN_FORMATS = (
    "AIza<url:35>",
    "AKIA<upper:16>",
    "eyJ<url:17-40>.eyJ<url:20-60>.<url:43>",
    "ghp_<alnum:36>",
    "glpat-<alnum:20>",
    "sk-<alnum:48>",
    "sk_live_<alnum:24>",
    "xoxb-<digit:12>-<alnum:24>",
)
VALUE_FORMATS = (
    "<alnum:10-40>",
    "<base64:22-42>==",
    "<base64:40>",
    "<hex:32-64>",
    "<HEX:32-64>",
    "<lower:5-9><digit:2-4>",
)
SECRET_NAMES = "access_token api_key apikey auth credential passwd password pwd secret token".split()
SECRET_CONTEXT_TEMPLATES = (
    "Authorization: Bearer {value}",
    "postgres://<lower:4-8>:{value}@<lower:5-9>.example.com/<lower:4>",
)
KEY_FILE_LINE = "<base64:64>"

# Hard negatives: technical-looking values that are not secrets, and the names they are assigned to.
NON_SECRET_FORMATS = (
    "<digit:1-3>.<digit:1-3>.<digit:1-3>.<digit:1-3>",
    "<digit:4>-<digit:2>-<digit:2>T<digit:2>:<digit:2>:<digit:2>Z",
    "<digit:4-19>",
    "+1 (<digit:3>) <digit:3>-<digit:4>",
    "<hex:8>-<hex:4>-<hex:4>-<hex:4>-<hex:12>",
    "<lower:3-12>.<digit:2>@<lower:4><digit:1>.example.com",
    "<lower:3-8>_<lower:3-8>(<lower:2-6>)",
    "<lower:3-30>",
    "getA<lower:3-8>B<lower:3-8>T<lower:3-8>F<lower:3-8>",
    "https://example.org/<lower:4-9>/<lower:4-9>.html",
    "v<digit:1>.<digit:1-2>.<digit:1>",
)
NON_SECRET_NAMES = "address date handler host id name path user version".split()
ASSIGNMENT_TEMPLATES = (
    '{name} = "{value}"',
    "{name} = '{value}'",
    "{name}={value}",
    "{name}: {value}",
    '"{name}": "{value}",',
)

LINES_PER_FILE = 8

LabelledText = tuple[str, list[tuple[int, int]]]


def fill_template(template: str, rng: Random) -> str:
    """Replace each placeholder in ``template`` with random characters."""

    def expand_placeholder(match: re.Match) -> str:
        length = rng.randint(int(match[2]), int(match[3] or match[2]))
        return "".join(rng.choices(ALPHABETS[match[1]], k=length))

    return PLACEHOLDER_PATTERN.sub(expand_placeholder, template)


def _generate_assignment(names: Sequence[str], rng: Random) -> str:
    return rng.choice(ASSIGNMENT_TEMPLATES).replace(
        "{name}", rng.choice((str.lower, str.upper))(rng.choice(names))
    )


def _generate_statement(rng: Random) -> LabelledText:
    """Generate a labelled secret or non-secret value, with or without surrounding context."""
    if rng.random() < 0.5:
        context = rng.choice(
            (
                "{value}",
                _generate_assignment(NON_SECRET_NAMES, rng),
                rng.choice(SECRET_NAMES),
            )
        )
        return (
            context.replace(
                "{value}", fill_template(rng.choice(NON_SECRET_FORMATS), rng)
            ),
            [],
        )
    if rng.random() < 0.3:
        context = "{value}"
        value_format = rng.choice((*TOKEN_FORMATS, KEY_FILE_LINE))
    else:
        context = (
            rng.choice(SECRET_CONTEXT_TEMPLATES)
            if rng.random() < 0.2
            else _generate_assignment(SECRET_NAMES, rng)
        )
        value_format = rng.choice(
            rng.choice((TOKEN_FORMATS, VALUE_FORMATS, VALUE_FORMATS))
        )
    prefix, _, suffix = fill_template(context, rng).partition("{value}")
    value = fill_template(value_format, rng)
    return prefix + value + suffix, [(len(prefix), len(prefix) + len(value))]


def _concat_labelled(parts: Sequence[LabelledText], separator: str) -> LabelledText:
    spans, offset = [], 0
    for text, part_spans in parts:
        spans += [(offset + start, offset + end) for start, end in part_spans]
        offset += len(text) + len(separator)
    return separator.join(text for text, _ in parts), spans


def _insert_statement(line: LabelledText, rng: Random) -> LabelledText:
    text, spans = line
    if spans or rng.random() < 0.5:
        return line
    words = [(word, []) for word in text.split(" ")]
    words.insert(rng.randint(0, len(words)), _generate_statement(rng))
    return _concat_labelled(words, " ")


def generate_training_files(
    lines: Sequence[LabelledText], n_config_files: int, seed: int
) -> list[LabelledText]:
    """Generate prose files from ``lines`` and config files containing only synthetic statements.

    About half of the prose lines without a labelled span have a synthetic statement inserted.
    """
    rng = Random(seed)
    lines = [_insert_statement(line, rng) for line in lines]
    lines += [_generate_statement(rng) for _ in range(n_config_files * LINES_PER_FILE)]
    return [
        _concat_labelled(lines[start : start + LINES_PER_FILE], "\n")
        for start in range(0, len(lines), LINES_PER_FILE)
    ]

"""Generate annotated training texts with synthetic PII and hard negatives.

Real annotations are themselves PII, and most corpora have none. Every value here is randomly
generated rather than taken from a real person.
"""

import string
from collections.abc import Iterator
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from candlewick.llm.pii.candidates import CUES, NON_PII_CUES, KEY_PREFIXES
from candlewick.llm.pii.patterns import (
    KINDS,
    Span,
    extract_digits,
    iban_remainder,
    luhn_remainder,
)
from candlewick.runtime import materialized

# Format placeholders: each expands to one character from its alphabet, and ~ expands to a word.
_ALPHABETS = {
    "#": string.digits,
    "%": "0123456789abcdef",
    "^": string.ascii_uppercase,
    "*": string.ascii_letters + string.digits,
}
# Formats that are PII regardless of context.
_UNAMBIGUOUS_FORMATS = {
    "email": [
        "~ [at] ~ [dot] com",
        "~(at)~.org",
        "~.~## at ~ dot net",
        "~ @ ~.com",
        "~.~@~.de",
    ],
    "ip": ["2001:db8::%%%%", "fe80::%%%%:%%%%:%%%%:%%%%", "2%%%" + ":%%%%" * 7],
    "card": [
        "4### #### #### ####",
        "5###-####-####-####",
        "#" * 16,
        "37## ###### #####",
    ],
    "phone": [
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "0# ## ## ## ##",
        "+## ###/######",
    ],
    "national_id": ["###-##-####"],
    "iban": ["DE00" + "#" * 18, "GB00 ^^^^ #### #### #### ##", "ES00" + " ####" * 5],
    "secret": [
        f"{prefix}#{'*' * length}" for prefix in KEY_PREFIXES for length in (15, 35)
    ],
}
# Formats that are PII only when preceded by a matching context keyword.
_AMBIGUOUS_FORMATS = {
    "card": ["#" * 16, "#" * 15, "#" * 13, "#### #### #### ####"],
    "phone": ["#" * 10, "0##########", "###-####", "### ### ####", "0#### ######"],
    "national_id": ["#" * 9, "### ## ####"],
    "birth_date": ["19##-0#-1#", "200#-11-2#", "1#.0#.19##", "0#/2#/20##"],
    "secret": ["%" * 32, "%" * 40, "%" * 64, "#" + "*" * 19, "#" + "*" * 39],
}
_NON_PII_FORMATS = [
    *(
        "19##-20##",
        "20##-0#-1# 1#:3#:0#",
        "1#:2#:4#",
        "### ### ###",
        "#######.##",
        "##.######",
    ),
    *(
        "#.##############",
        "978-#-###-#####-#",
        "## ## ### ##",
        "#### ## ######",
        "##.##.###.####",
    ),
    *(
        "#" * 7,
        "#" * 8,
        "#" * 12,
        "#" * 18,
        "^^##^^^^########",
        "~-~-~-20##-~",
        "~/~/~#/~_~",
    ),
    *(
        "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%",
        "## @ ##.##",
        "###.###.###.###",
        "##.###.##.###",
    ),
    *("###-###", "20## 20## 20## 20##", "+###.####", "####-####"),
]
_FILLER_WORDS = """
    about after anna below chen could garden house later maria north office omar people please
    report river small table thanks there under water which window""".split()
_CUE_DELIMITERS = [
    (" ", ""),
    (": ", ""),
    (" is ", ""),
    (" number ", ""),
    (' = "', '"'),
    ("=", ""),
]
_EXAMPLES_SCHEMA = "text string, spans array<struct<kind:string,start:long,end:long>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)


def generate_synthetic_examples(
    spark: SparkSession, count: int = 9000, seed: int = 42
) -> DataFrame:
    """Generate ``count`` short texts with annotated PII spans; about half contain no PII.

    The result is materialized so that no task needs a second Python worker for feature extraction.
    """

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, spans = zip(
                *(
                    _generate_example(Random(f"{seed} {n}"))
                    for n in batch["id"].to_pylist()
                )
            )
            yield pa.record_batch(
                {"text": texts, "spans": pa.array(spans, _SPANS_ARROW_TYPE)}
            )

    return materialized(
        spark.range(count).mapInArrow(generate_batches, _EXAMPLES_SCHEMA)
    )


def _generate_example(rng: Random) -> tuple[str, list[Span]]:
    kind, draw = rng.choice(KINDS), rng.random()
    non_pii_cue = rng.choice([rng.choice(NON_PII_CUES), None, None])
    if draw < 0.25:
        is_pii = False
        value = _fill_template(rng, _NON_PII_FORMATS)
        cue = non_pii_cue
    elif kind in _AMBIGUOUS_FORMATS and (
        draw < 0.7 or kind not in _UNAMBIGUOUS_FORMATS
    ):
        is_pii = rng.random() < 0.5
        value = _fill_template(rng, _AMBIGUOUS_FORMATS[kind])
        if kind == "card" and not is_pii and len(extract_digits(value)) == 16:
            value = _with_luhn_remainder(value, rng.randint(1, 9))
        cue = rng.choice(CUES[kind]) if is_pii else non_pii_cue
    else:
        is_pii = True
        value = _with_check_digits(
            kind, _fill_template(rng, _UNAMBIGUOUS_FORMATS[kind])
        )
        cue = rng.choice([rng.choice(CUES[kind]), None])

    opening, closing = (
        rng.choice(_CUE_DELIMITERS) if cue or rng.random() < 0.3 else _CUE_DELIMITERS[0]
    )
    prefix = (
        " ".join([*rng.choices(_FILLER_WORDS, k=4), cue or rng.choice(_FILLER_WORDS)])
        + opening
    )
    suffix = (
        closing
        + rng.choice([" ", ". ", ", ", "\n", "\n1 "])
        + rng.choice(_FILLER_WORDS)
    )
    return (
        prefix + value + suffix,
        [Span(kind, len(prefix), len(prefix) + len(value))] * is_pii,
    )


def _fill_template(rng: Random, formats: list[str]) -> str:
    return "".join(
        rng.choice(_FILLER_WORDS if char == "~" else _ALPHABETS.get(char, char))
        for char in rng.choice(formats)
    )


def _with_check_digits(kind: str, value: str) -> str:
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(value.replace(' ', '')):02}{value[4:]}"
    return _with_luhn_remainder(value, 0) if kind == "card" else value


def _with_luhn_remainder(value: str, remainder: int) -> str:
    return value[:-1] + str(
        (remainder - luhn_remainder(extract_digits(value[:-1]) + "0")) % 10
    )

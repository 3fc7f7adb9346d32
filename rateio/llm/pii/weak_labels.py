"""Generate weakly labelled PII training examples from an unlabelled corpus.

Corpus lines are labelled as non-PII except for pattern matches. They are interleaved with sentences containing
synthetic PII and with hard negatives. Names are random, which forces the model to learn from context, and a value
repeated without a context cue can only be identified through a skip edge.
"""

import random
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rateio.llm.pii.patterns import Span, luhn_sum, find_pattern_spans
from rateio.llm.sampling import bounded_sample

# Templates that introduce PII, keyed by the field that may be mentioned again later.
_PII_TEMPLATES = {
    "surname": (
        "my name is {name}",
        "dear {name},",
        "name: {name}",
        "signed by {name}",
        "please contact {name}",
        "Mr. {name}",
        "Mrs. {name}",
        "Ms. {name}",
        "Dr. {name}",
        "Mr. {surname}",
        "Mrs. {surname}",
        "Ms. {surname}",
        "Dr. {surname}",
    ),
    "local_phone": (
        "phone: {local_phone}",
        "call me at {local_phone}",
        "my phone is {local_phone}",
        "tel. {local_phone}",
        "{phone}",
        "ring {phone}",
    ),
    "id": (
        "passport {id}",
        "passport number: {id}",
        "account number {id}",
        "SSN: {id}",
        "tax ID {id}",
        "CPF: {id}",
    ),
    "card": ("{card}", "card number: {card}"),
    "email": ("{email}",),
    "ip": ("{ip}",),
    "address": ("lives at {address}", "address: {address}", "{address}"),
}
_HARD_NEGATIVE_TEMPLATES = (
    "{number}",
    "order {number}",
    "serial {number}",
    "{number} {serial}",
    "{serial}",
    "in {year}",
    "on {date}",
    "version {version}",
    "{small}",
    "chapter {small} {thing}",
    "{thing} {other}",
    "the {thing} {other} Company",
    "{thing}, {other}",
    "{thing}. {other}",
    "note: {thing}",
    "{thing} {thing} {thing} {thing} {thing} {thing}",
    "the road",
    "the street",
    "is called {thing}",
    "the name is long",
    "a dear friend",
    "the phone",
    "the number",
)
_FILLER_WORDS = "a about again and as at but by did for from in is it later of on or see that the then to was we with"
_FIELD_TO_KIND = {
    "name": "person",
    "surname": "person",
    "phone": "phone",
    "local_phone": "phone",
    "id": "id",
    "card": "card",
    "email": "email",
    "ip": "ip",
    "address": "address",
}
_STREET_SUFFIXES = ("Street", "Road", "Avenue", "Lane")


def generate_weak_labels(
    docs: DataFrame, *, n_examples: int = 600, max_bytes: int = 2000, seed: int = 0
) -> DataFrame:
    """Generate `n_examples` rows of `text` and `spans` from a sample of up to `n_examples` documents.

    Null texts and texts longer than `max_bytes` are excluded. With no documents, the examples contain only synthetic
    sentences.
    """
    sample_df = bounded_sample(
        docs.select("text").where(F.octet_length("text") <= max_bytes),
        n_examples,
        docs.count(),
    )
    corpus_texts = (row.text for row in sample_df.collect())
    rng = random.Random(seed)
    examples = [
        _generate_example(rng, next(corpus_texts, "")) for _ in range(n_examples)
    ]
    schema = StructType.fromDDL(
        "text STRING, spans ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT>>"
    )
    return docs.sparkSession.createDataFrame(
        pa.table(list(zip(*examples)), schema=to_arrow_schema(schema))
    )


def _generate_example(rng: random.Random, corpus_text: str) -> tuple[str, list[Span]]:
    segments = [(line, find_pattern_spans(line)) for line in corpus_text.splitlines()]
    for sentence in _generate_sentences(rng, corpus_text.split()):
        segments.insert(rng.randint(0, len(segments)), sentence)
    text, spans = "", []
    for segment, segment_spans in segments:
        spans += (
            Span(kind, start + len(text), end + len(text))
            for kind, start, end in segment_spans
        )
        text += segment + rng.choice(" \n" if segment.endswith(".") else "\n")
    return text, spans


def _generate_sentences(
    rng: random.Random, words: list[str]
) -> Iterator[tuple[str, list[Span]]]:
    fillers = _FILLER_WORDS.split()
    fillers += [word for word in words if word.isalpha() and word.islower()][
        : len(fillers)
    ]

    def build_sentence(phrase: str, values: dict[str, str]) -> tuple[str, list[Span]]:
        prefix, suffix = (rng.choices(fillers, k=rng.randint(0, 3)) for _ in range(2))
        template = " ".join(
            [*prefix, phrase + rng.choice(["", "", "", "," * bool(suffix)]), *suffix]
        )
        return _fill_template(
            template[0].upper() + template[1:] + rng.choice([".", ".", ".", ""]), values
        )

    for field in rng.sample([*_PII_TEMPLATES, "surname", "surname", "id"], 3):
        values = _generate_synthetic_values(rng)
        yield build_sentence(rng.choice(_PII_TEMPLATES[field]), values)
        yield from (
            build_sentence(f"{{{field}}}", values) for _ in range(rng.randint(0, 3))
        )
    for field in ("thing", "number", "serial"):
        values = _generate_synthetic_values(rng)
        yield build_sentence(rng.choice(_HARD_NEGATIVE_TEMPLATES), values)
        yield from (
            build_sentence(f"{{{field}}}", values) for _ in range(rng.randint(0, 3))
        )


def _fill_template(template: str, values: dict[str, str]) -> tuple[str, list[Span]]:
    text, spans = "", []
    for literal, field, _, _ in string.Formatter().parse(template):
        text += literal + values.get(field, "")
        if field in _FIELD_TO_KIND:
            spans.append(
                Span(_FIELD_TO_KIND[field], len(text) - len(values[field]), len(text))
            )
    return text, spans + find_pattern_spans(text)


def _generate_synthetic_values(rng: random.Random) -> dict[str, str]:
    def generate_word() -> str:
        syllables = (
            rng.choice("bcdfghjklmnprstvwz") + rng.choice("aeiou")
            for _ in range(rng.randint(2, 4))
        )
        return "".join(syllables).capitalize()

    def generate_digits(*masks: str) -> str:
        return "".join(
            rng.choice(string.digits) if char == "#" else char
            for char in rng.choice(masks)
        )

    surname, card_prefix = generate_word(), generate_digits("4" + "#" * 14)
    local_phone = generate_digits("###-###-####", "##########", "###.###.####")
    return {
        "name": f"{generate_word()} {surname}",
        "surname": surname,
        "phone": f"+{rng.randint(1, 99)} {rng.choice([local_phone, generate_digits('(#) ') + local_phone])}",
        "local_phone": local_phone,
        "id": generate_digits("###-##-####", "#########", "###.###.###-##", "X#######"),
        "card": card_prefix + str(-luhn_sum(card_prefix + "0") % 10),
        "email": f"{generate_word()}{generate_digits('', '.##')}@{generate_word()}.example".lower(),
        "ip": ".".join(str(rng.randrange(256)) for _ in range(4)),
        "address": f"{rng.randint(1, 999)} {generate_word()} {rng.choice(_STREET_SUFFIXES)}",
        "thing": generate_word(),
        "other": generate_word(),
        "number": generate_digits(
            "#####",
            "#########",
            "##########",
            "###-###-####",
            "###.###.####",
            "###-##-####",
        ),
        "serial": generate_digits("#" * 16, "#" * 13, "X#######", "###.###.###-##"),
        "year": generate_digits("19##", "20##"),
        "date": generate_digits("20##-0#-1#"),
        "version": generate_digits("#.#", "#.#.##"),
        "small": str(rng.randint(1, 120)),
    }

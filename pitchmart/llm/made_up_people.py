"""Synthetic training examples for the PII tagger, for corpora without labeled data.

Sentences about fictional people are inserted into real documents, along with hard negatives that name no person. All
names and numbers are random, so the tagger learns contexts, word shapes and the corpus's background distribution.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from random import Random
from string import Formatter, ascii_uppercase, digits

from pitchmart.llm.skip_chain import Example

ENTITY_TYPES = ("name", "address", "contact", "account")
# Entity type of each template slot that holds PII.
SLOT_ENTITY_TYPES = {
    **dict.fromkeys(("full", "given", "family"), "name"),
    "street": "address",
    **dict.fromkeys(("email", "phone", "ip"), "contact"),
    **dict.fromkeys(("card", "id"), "account"),
}

# Contexts that identify a word as a person's name, in English, German, French and Spanish.
INTRODUCTION_TEMPLATES = """Mr. {family} | Mrs. {family} | Ms. {full} | Dr. {family} | Dr. {full} | Prof. {family} | Mr {full} |
    My name is {full}. | my name is {given} | Dear {given}, | Dear {full}, | Signed by {full}. | Name: {full} |
    Please contact {full} at {email}. | {full} <{email}> | Kind regards, {full} | The patient {full} was seen. |
    Written by {full}. | {full} was born in {year}. | Herr {family} | Frau {full} | Ich heiße {full}. |
    Monsieur {family} | Madame {full} | Je m'appelle {full}. | Sr. {family} | Sra. {full} | Me llamo {full}."""
# PII other than names.
DETAIL_TEMPLATES = """{email} | {phone} | {ip} | {card} | {street} | Call {phone} today. | Tel: {phone} | phone {phone} |
    Write to {email}. | She lives at {street} in {place}. | Address: {street}, {place} | card number {card} |
    SSN {id} | Passport number {id} | account {id} | IBAN: {id} | Logged in from {ip}."""
# Ambiguous contexts that fit both people and things, so only another mention can disambiguate them.
MENTION_TEMPLATES = """{0} was mentioned again. | {0} is well known. | They talked about {0} for hours. | {0} came first. |
    Nobody had heard of {0}. | {0}'s future is open. | {0} | and then {0} changed | {0} has not been forgotten."""
# Capitalized words and numbers that are not PII.
HARD_NEGATIVE_TEMPLATES = """The city of {place} grew. | We flew to {place} in {year}. | made in {place} | the river {place} |
    {place} Ltd sells tools. | The University of {place} opened. | near Lake {place} | Version {version} is out. |
    It cost {amount} euros. | About {amount} people came. | on Monday, {day} March {year} | See page {day}. |
    Updated on {date} at {time}. | The New York Times reported it. | the United Nations and the European Union |
    Terms And Conditions Apply | Chapter {day}: The Long Winter | the General Public License, version {day} |
    checksum {hex} | key = "{hex}" | code {code} | Visit www.{site}.com for more. | The score was {day}-{day}. |
    {stutter} | {stutter} {place} {place}"""

# Format patterns, where # stands for a digit and ? for an uppercase letter.
PHONE_FORMATS = (
    "+1 (###) ###-####",
    "(###) ###-####",
    "###-###-####",
    "###.###.####",
    "+## ### #######",
    "0## #### ####",
)
CARD_FORMATS = ("################", "#### #### #### ####", "####-####-####-####")
ID_FORMATS = ("###-##-####", "?########", "??####################", "##########")
STREET_FORMATS = (
    "## {} Street",
    "### {} Avenue",
    "# {} Road",
    "#### {} Lane",
    "{}straße ##",
    "## rue {}",
    "Calle {} ##",
)
EMAIL_FORMATS = (
    "{}.{}@{}.com",
    "{}@{}.{}.org",
    "{}.##@{}#.{}.net",
    "{} [at] {} [dot] com",
    "{}_{}@{}.de",
)


def generate_synthetic_examples(
    backgrounds: Sequence[str], count: int, seed: int = 0
) -> list[Example]:
    """Generate ``count`` texts with labeled spans, cycling through background texts assumed to contain no PII."""
    rng = Random(seed)
    return [
        _generate_example(backgrounds[i % len(backgrounds)] if backgrounds else "", rng)
        for i in range(count)
    ]


def _generate_example(background: str, rng: Random) -> Example:
    def sample(templates: str, max_count: int, min_count: int = 0) -> list[str]:
        return rng.choices(
            re.split(r"\s*\|\s+", templates), k=rng.randint(min_count, max_count)
        )

    sentences = []
    background_words = re.findall(r"[^\W\d_]{5,}", background)
    for introduction in sample(INTRODUCTION_TEMPLATES, 3, 1):
        name_slot = "{given}" if "{given}" in introduction else "{family}"
        mentions = [
            mention.format(slot)
            for slot in (name_slot, "{place}")
            for mention in sample(MENTION_TEMPLATES, 2)
        ]
        mentions += [
            mention.format("{thing}") for mention in sample(MENTION_TEMPLATES, 1, 1)
        ]
        values = _slot_values(rng, background_words)
        sentences += [
            (template, values)
            for template in [
                introduction,
                *sample(DETAIL_TEMPLATES, 2),
                *sample(HARD_NEGATIVE_TEMPLATES, 2, 1),
                *mentions,
            ]
        ]
    rng.shuffle(sentences)

    boundaries = [0] + [
        match.end()
        for match in re.finditer(rng.choice([r"[.!?]\s+", r"\s+", r"\s+"]), background)
    ]
    insert_offsets = sorted(rng.choices(boundaries, k=len(sentences)))
    text, spans = background[: insert_offsets[0]], []
    for (sentence, values), start, end in zip(
        sentences, insert_offsets, [*insert_offsets[1:], None]
    ):
        for literal, slot, _, _ in Formatter().parse(sentence):
            text += literal + values.get(slot, "")
            if slot in SLOT_ENTITY_TYPES:
                spans.append(
                    (SLOT_ENTITY_TYPES[slot], len(text) - len(values[slot]), len(text))
                )
        text += rng.choice("    \n") + background[start:end]
    return text, spans


def _slot_values(rng: Random, background_words: Sequence[str]) -> dict[str, str]:
    """Generate random slot values. Half of the names are background words, so rarity does not signal a name."""

    def random_word() -> str:
        if background_words and rng.random() < 0.5:
            return rng.choice(background_words).lower()
        syllables = [
            rng.choice("bdfghjklmnprstvwz") + rng.choice("aeiou")
            for _ in range(rng.randint(2, 3))
        ]
        return "".join(syllables) + rng.choice(["", "n", "r", "s", "th", "l"])

    def fill_format(*formats: str) -> str:
        charsets = {"#": digits, "?": ascii_uppercase}
        return re.sub(
            "[#?]", lambda match: rng.choice(charsets[match[0]]), rng.choice(formats)
        )

    given_name = random_word().title()
    family_name = random_word().title()
    return {
        "given": given_name,
        "family": family_name,
        "full": f"{given_name} {family_name}",
        "email": fill_format(*EMAIL_FORMATS).format(
            given_name.lower(), random_word(), random_word()
        ),
        "street": fill_format(*STREET_FORMATS).format(random_word().title()),
        "phone": fill_format(*PHONE_FORMATS),
        "card": fill_format(*CARD_FORMATS),
        "id": fill_format(*ID_FORMATS),
        "ip": ".".join(str(rng.randrange(256)) for _ in range(4)),
        "place": random_word().title(),
        "thing": random_word().title(),
        "site": random_word(),
        "stutter": " ".join(
            [random_word().title() + rng.choice(["", "", ",", "."])]
            * rng.randint(3, 25)
        ),
        "year": fill_format("19##", "20##"),
        "day": fill_format("#", "1#", "2#"),
        "date": fill_format("20##-0#-1#", "1#.0#.20##"),
        "time": fill_format("1#:3#"),
        "amount": fill_format("###", "#,###", "##.##", "#####"),
        "version": fill_format("#.#", "#.##.#"),
        "hex": rng.randbytes(rng.choice([9, 16, 20])).hex(),
        "code": fill_format("??##", "????????#???#???????"),
    }

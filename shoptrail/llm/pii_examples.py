"""Generate synthetic labelled sentences to train a PII detector without real personal data.

All values are random. Non-PII numbers and codes outnumber PII values because the model mostly
needs to learn to avoid false positives.
"""

import calendar
import random
import re
import string
from collections.abc import Sequence

from shoptrail.llm.pii_patterns import Span, luhn_remainder

Example = tuple[str, Sequence[Span]]

# In a template, # is a random digit and {name} calls the _TemplateFiller method of that name.
# Maps each entity kind to its value templates and the cue phrases that may precede a value.
_ENTITIES = {
    "email": (
        "{word}@{word}.{domain}|{word}.{word}@{word}.{domain}|{word}_##@{word}-{word}.{domain}"
        "|{word}.##@{word}#.{word}.{domain}|{word} [at] {word} [dot] {domain}"
        "|{word}(at){word}(dot){domain}",
        "||||email |mail to |contact: ",
    ),
    "ip": (
        "{byte}.{byte}.{byte}.{byte}|{byte}.{byte}.{byte}.{byte}"
        "|2001:{quad}:{quad}:{quad}:{quad}:{quad}:{quad}:{quad}",
        "|||from |host |IP ",
    ),
    "card": ("{card}|{card}|{grouped_card}", "|||card |card number: |paid with "),
    "phone": (
        "+# (###) ###-####|+## ## #### ####|+## ### #######|+###########|+#-###-###-####"
        "|(###) ###-####|###-###-####|###.###.####|0# ## ## ## ##",
        "||||call |phone: |tel. |fax ",
    ),
    "ssn": ("###-##-####", "||SSN |social security number "),
    "iban": (
        "{country}## #### #### #### #### ##|{country}####################",
        "||IBAN |account ",
    ),
    "access_key": ("AKIA{key}|ASIA{key}|ghp_{code}{code}|sk-{code}{code}", "|||key "),
    "secret": (
        "{hex}|{hex}|{code}|{Word}####|{word}|{word}{word}|{Word}{Word}|{letters}"
        "|{word}-{word}-{word}",
        'password=|password: |passwd=|password = "|token = "|token=|secret: |api_key="|Bearer ',
    ),
    "birth_date": ("{date}", "born |born on |DOB: |date of birth: |birthday "),
    "address": (
        "{number} {Word} {street}|{number} {Word} {Word} {street}",
        "||lives at |address: ",
    ),
    "person": (
        "{Word}|{Word} {Word}",
        "Mr. |Mrs. |Ms. |Dr. |Prof. |Mr |Dr |my name is |Name: ",
    ),
}
KINDS = tuple(_ENTITIES)
CUE_PHRASES = tuple(
    cue for _, cues in _ENTITIES.values() for cue in cues.split("|") if cue
)

_NON_PII_TEMPLATES = (
    "{number}|{number}|{number} {number} {number}|{number}, {number}, {number}|19##|20##|#.#|#.##"
    "|version #|Version #.#|v#.#.##|{WORD} {WORD}-{WORD} #.#|###.##|$#,###.##|##%|##:##|##:##:##"
    "|{date}|on {date}|since {date}|19##-20##|pages ###-###|order ########|order {not_card}"
    "|ISBN 978-#-##-######-#|###########|commit {hex}|{hex}|sha {hex}|{word}#|{word}###|{Word}##"
    '|{WORD}-###|#{word}|@{word}|{word}=##|{word} = "{word}#"|{word}_#.{domain}'
    "|{WORD}{WORD}{WORD}|{key}{WORD}|#.#.###.9##|9##.#.#.#"
    "|{number} {Word}|{Word} {number}|{number} {Word} {Word}"
    "|name {word}|name of {Word}|name. {Word}|dot {word}|password {word} #|token {number}|## ms"
    "|password {word}|token {word}|secret {word}|key {word}|bearer {word}|secret. {Word}"
    '|{word}={word}|{word}: {word}|{word} = "{word}"|{word}-{word} #'
).split("|")

_STOP_WORDS = "the of and to in is a on at for with was by from it de la en un que der die und".split()
_DOMAINS = "com org net de fr es io edu".split()
_COUNTRIES = "AT CH DE ES FR GB IT NL".split()
_STREETS = "Street St Avenue Ave Road Rd Lane Drive Boulevard Way".split()


class _TemplateFiller(random.Random):
    """Fills template placeholders with random values."""

    def _drawn(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(self.choices(alphabet, k=self.randint(min_length, max_length)))

    def word(self) -> str:
        return self._drawn(string.ascii_lowercase, 2, 10)

    def number(self) -> str:
        return str(self.randrange(1, 10 ** self.randint(1, 4)))

    def byte(self) -> str:
        return str(self.randrange(self.choice((16, 256, 256))))

    def quad(self) -> str:
        return f"{self.getrandbits(16):x}"

    def hex(self) -> str:
        return self._drawn(string.hexdigits[:16], 12, 48)

    def key(self) -> str:
        return self._drawn(string.ascii_uppercase + "234567", 16, 16)

    def code(self) -> str:
        return self._drawn(string.ascii_letters + string.digits, 8, 20) + self.filled(
            "#"
        )

    def letters(self) -> str:
        return self._drawn(string.ascii_letters, 8, 32)

    def domain(self) -> str:
        return self.choice(_DOMAINS)

    def country(self) -> str:
        return self.choice(_COUNTRIES)

    def street(self) -> str:
        return self.choice(_STREETS)

    def card(self) -> str:
        payload = self.choice("3456") + self.filled("#" * 14)
        return payload + str(-luhn_remainder(payload + "0") % 10)

    def grouped_card(self) -> str:
        return self.choice(" -").join(re.findall("....", self.card()))

    def not_card(self) -> str:
        card = self.card()
        return card[:-1] + str((int(card[-1]) + self.randint(1, 9)) % 10)

    def date(self) -> str:
        year = self.randint(1930, 2030)
        month = self.randint(1, 12)
        day = self.randint(1, 28)
        month_name = calendar.month_name[month]
        long_dates = f"{month_name} {day}, {year}", f"{day} {month_name} {year}"
        return self.choice(
            [f"{year}-{month:02}-{day:02}", f"{day:02}/{month:02}/{year}", *long_dates]
        )

    def _field(self, match: re.Match) -> str:
        if match[0] == "#":
            return self.choice(string.digits)
        value = getattr(self, match[1].lower())()
        if match[1].islower():
            return value
        return value.upper() if match[1].isupper() else value.title()

    def filled(self, template: str) -> str:
        """Replace each placeholder with a random value, cased like the placeholder's name."""
        return re.sub(r"#|\{(\w+)\}", self._field, template)

    def prose(self, delimiter: str) -> str:
        """Generate filler words, each followed by optional punctuation, ``delimiter`` and whitespace."""
        text = ""
        for _ in range(self.randint(0, 3)):
            word = self.choice(_STOP_WORDS) if self.random() < 0.4 else self.word()
            text += (word.title() if self.random() < 0.15 else word) + self.ending(
                delimiter
            )
        return text

    def ending(self, delimiter: str) -> str:
        return (
            self.choice(["", "", "", "", "", ",", "."])
            + delimiter
            + self.choice(" " * 15 + "\n")
        )

    def sentence(self) -> Example:
        delimiter = self.choice(
            [" |", self.choice(string.punctuation) * self.randint(2, 3)]
        )
        delimiter = delimiter if self.random() < 0.15 else ""
        text, spans = self.prose(delimiter), []
        for _ in range(self.randint(1, 2)):
            if self.random() < 0.55:
                text += self.filled(self.choice(_NON_PII_TEMPLATES))
            else:
                kind = self.choice(KINDS)
                template, cue = (
                    self.choice(options.split("|")) for options in _ENTITIES[kind]
                )
                value = self.filled(template)
                spans.append(Span(kind, len(text + cue), len(text + cue + value)))
                text += cue + value + '"' * cue.endswith('"')
            text += self.ending(delimiter) + self.prose(delimiter)
        return (text.upper() if self.random() < 0.08 else text).rstrip(), spans


def generate_synthetic_examples(count: int, seed: int = 0) -> list[Example]:
    """Generate ``count`` sentences with their PII spans, deterministically for a given seed."""
    filler = _TemplateFiller(seed)
    return [filler.sentence() for _ in range(count)]

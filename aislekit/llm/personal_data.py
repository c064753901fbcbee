"""Find personal data: patterns propose, checksums confirm, context decides.

E-mail addresses, IPv4 addresses, payment cards that pass the Luhn check and
international phone numbers count wherever they stand. Weaker shapes start
from a low score that nearby words such as "IBAN" or "phone" raise and words
such as "order" or "version" lower; they count from a score of 0.5. A bank
account number needs its mod-97 checksum first, a short card the Luhn check.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

from aislekit.llm.spans import Span, find_spans

KINDS = ["email", "ip", "card", "phone", "iban", "ssn"]
THRESHOLD = 0.5
NEAR = 40

LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+")
DIGITS = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
SSN = re.compile(r"[0-9]{3}-[0-9]{2}-[0-9]{4}")
LOCAL_PHONE = re.compile(r"\(?0?[0-9]{2,4}\)?[\x20./-][0-9]{3,4}[\x20.-]?[0-9]{3,4}")

#: Words near a weak shape that raise or lower its score, by kind.
CONTEXT = {
    "card": (re.compile(r"(?i)\b(card|visa|amex|american express|diners|credit|karte|carte|tarjeta)"), re.compile(r"(?i)\b(order|isbn|serial|tracking|invoice)")),
    "iban": (re.compile(r"(?i)\b(iban|account|konto|compte|cuenta|bank)"), re.compile(r"(?i)\b(serial|licen[cs]e key|part no)")),
    "ssn": (re.compile(r"(?i)\b(ssn|social security)"), re.compile(r"(?i)\b(part|serial|order|version|isbn)")),
    "phone": (re.compile(r"(?i)\b(phone|tel|call|mobile|fax|telefon|t[ée]l[ée]phone|tel[ée]fono)"), re.compile(r"(?i)\b(order|version|serial|isbn|invoice)")),
}


def luhn(number: str) -> bool:
    """Whether a digit string passes the check that payment cards carry."""
    total = 0
    for place, char in enumerate(reversed(number)):
        digit = ord(char) - 48
        total += (digit * 2 - 9 * (digit > 4)) if place % 2 else digit
    return total % 10 == 0


def mod97(account: str) -> bool:
    """Whether an IBAN without spaces passes its checksum."""
    rearranged = account[4:] + account[:4]
    return int("".join(str(int(char, 36)) for char in rearranged)) % 97 == 1


def emails(text: str) -> list[Span]:
    """Leftmost non-overlapping addresses, found from their ``@`` so that plain prose costs nothing."""
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and (text[start - 1] in "._%+-" or (text[start - 1].isascii() and text[start - 1].isalnum())):
            start -= 1
        match = DOMAIN.match(text, at) if start < at else None
        if match:
            end = match.end()
            found.append(("email", start, end))
        at = text.find("@", max(at + 1, end))
    return found


def small(part: str) -> bool:
    kept = part.lstrip("0")
    return len(kept) < 4 and int(kept or 0) <= 255


def score(kind: str, text: str, start: int, end: int, first: float) -> float:
    """``first`` moved up or down by what stands within ``NEAR`` characters."""
    around = text[max(0, start - NEAR):start] + " " + text[end:end + NEAR // 2]
    helps, hurts = CONTEXT[kind]
    return first + 0.4 * bool(helps.search(around)) - 0.4 * bool(hurts.search(around))


def find_personal_data(text: str) -> tuple[list[Span], list[Span]]:
    """The base spans of a text and those that checksums and context add."""
    base = emails(text) if "@" in text else []
    weak: list[tuple[Span, float]] = []
    base += [("ip", m.start(), m.end()) for m in IP.finditer(text) if all(map(small, m[0].split(".")))]
    for m in DIGITS.finditer(text):
        number = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(number) <= 19 and luhn(number):
            base.append(("card", m.start(), m.end()))
        elif 13 <= len(number) <= 15 and luhn(number):
            weak.append((("card", m.start(), m.end()), 0.3))
        elif len(number) == 9 and SSN.fullmatch(m[0]):
            weak.append((("ssn", m.start(), m.end()), 0.3))
        elif 8 <= len(number) <= 12 and LOCAL_PHONE.fullmatch(m[0]):
            weak.append((("phone", m.start(), m.end()), 0.2))
    weak = [(("iban", m.start(), m.end()), 0.6) for m in IBAN.finditer(text)] + weak
    if "+" in text:
        base += [("phone", m.start(), m.end()) for m in PHONE.finditer(text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
    added: list[Span] = []
    taken = bytearray(len(text)) if weak else bytearray()
    for _, start, end in base if weak else ():
        taken[start:end] = b"\1" * (end - start)
    for span, first in weak:
        kind, start, end = span
        if kind == "iban" and not mod97(text[start:end].replace(" ", "")):
            continue
        if 1 not in taken[start:end] and score(kind, text, start, end, first) >= THRESHOLD:
            added.append(span)
            taken[start:end] = b"\1" * (end - start)
    return base, added


def personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in every text: ``doc_id``, ``base`` and ``spans`` (all, in the same order).

    Other columns than ``doc_id`` and ``text`` are ignored. NULL and empty
    texts have no spans; repeated rows give repeated results; an empty table
    gives an empty one.
    """
    return find_spans(docs, find_personal_data, KINDS, by_start=False)

"""Personal data in texts: patterns propose spans, checksums confirm them, context scores them.

E-mail addresses, IPv4 addresses, payment cards (Luhn) and international phone
numbers are reported whenever they are well formed. Bank accounts (mod 97) need
their checksum, and national phone and social security numbers need a telling
word nearby, since the same digits are common in other roles. Spans count code
points and exclude their end. Every search is linear in the length of the text.

Null and empty texts hold nothing.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: In the order that breaks ties between spans of one start.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "ssn", "local_phone")
#: Added spans of a lower score are not reported.
LEAST_SCORE = 0.6
#: Characters before and after a span that are searched for telling words.
CONTEXT_CHARS = 50

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: The start of a bank account number, and what may follow it.
_IBAN = re.compile(r"(?<![A-Za-z0-9])(?=([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}))")
_SSN = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")
_LOCAL_PHONE = re.compile(r"(?<![0-9+.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9.-])")
_NOT_DIGIT = re.compile("[^0-9]+")
#: Characters of a bank account number in each country.
IBAN_LENGTHS = {
    country: int(length)
    for length, countries in (x.split(":") for x in (
        "15:NO 16:BE 18:DK,FI,FK,FO,GL,NL,SD 19:MK,SI 20:AT,BA,EE,KZ,LT,LU,MN,XK 21:CH,HR,LI,LV 22:BG,BH,CR,DE,GB,GE,IE,ME,RS,VA "
        "23:AE,GI,IL,IQ,OM,SO,TL 24:AD,CZ,ES,MD,PK,RO,SA,SE,SK,TN,VG 25:LY,PT,ST 26:IS,TR 27:BI,DJ,FR,GR,IT,MC,MR,SM "
        "28:AL,AZ,BY,CY,DO,GT,HN,HU,LB,NI,PL,SV 29:BR,EG,PS,QA,UA 30:JO,KW,MU 31:MT,SC 32:LC 33:RU"
    ).split())
    for country in countries.split(",")
}

#: Words that speak for a kind of personal data when they stand near it.
CONTEXT = {
    "email": {"email", "mail", "contact", "write"},
    "ip": {"ip", "address", "host", "client"},
    "card": {"card", "credit", "visa", "mastercard", "amex", "payment"},
    "phone": {"phone", "tel", "telephone", "mobile", "call", "fax"},
    "iban": {"iban", "account", "bank", "transfer", "konto", "cuenta", "compte"},
    "ssn": {"ssn", "social", "security"},
    "local_phone": {"phone", "tel", "telephone", "mobile", "cell", "call", "fax"},
}
#: Score without a telling word; one adds 0.3.
BASE_SCORE = {"email": 0.7, "ip": 0.5, "card": 0.7, "phone": 0.6, "iban": 0.7, "ssn": 0.4, "local_phone": 0.4}


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


def luhn(digits: str) -> bool:
    """Whether the Luhn checksum of a digit string holds."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def mod97(account: str) -> bool:
    """Whether the ISO 7064 checksum of a bank account number holds."""
    code = account.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches, found from each ``@`` outwards."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at + 1) if start < at else None
        if found:
            end = found.end()
            yield start, end
        at = text.find("@", found.end() if found else at + 1)


def _base(text: str) -> Iterator[tuple[str, int, int]]:
    for start, end in _emails(text):
        yield "email", start, end
    for m in _IP.finditer(text):
        if all(len(part := p.lstrip("0")) <= 3 and int(part or 0) <= 255 for p in m.groups()):
            yield "ip", *m.span()
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(digits := _NOT_DIGIT.sub("", m.group())) <= 19 and luhn(digits):
            yield "card", *m.span()
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= len(_NOT_DIGIT.sub("", m.group())) <= 15:
                yield "phone", *m.span()


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """Bank account numbers as long as their country's; of an unknown country, the longest with a right checksum."""
    end = 0
    for m in _IBAN.finditer(text):
        start, run = m.start(), m.group(1)
        if start < end:
            continue
        wanted = IBAN_LENGTHS.get(run[:2])
        for stop in range(len(run), 14, -1):
            account = run[:stop]
            n = stop - account.count(" ")
            if n < 15 or wanted and n < wanted:
                break
            if account[-1] != " " and (not wanted or n == wanted) and not re.match("[A-Za-z0-9]", text[start + stop : start + stop + 1]) and mod97(account):
                end = start + stop
                yield start, end
                break


def _added(text: str) -> Iterator[tuple[str, int, int]]:
    yield from (("iban", *s) for s in _accounts(text))
    yield from (("ssn", *m.span()) for m in _SSN.finditer(text))
    yield from (("local_phone", *m.span()) for m in _LOCAL_PHONE.finditer(text))


def _score(text: str, kind: str, start: int, end: int) -> float:
    near = f"{text[max(0, start - CONTEXT_CHARS) : start]} {text[end : end + CONTEXT_CHARS]}".lower()
    return round(BASE_SCORE[kind] + 0.3 * bool(CONTEXT[kind].intersection(re.findall("[a-z]+", near))), 2)


def _joined(spans: list[Span]) -> list[tuple[int, int]]:
    """The stretches that ``spans`` cover, in order and apart from each other."""
    stretches: list[tuple[int, int]] = []
    for start, end in sorted((s.start, s.end) for s in spans):
        if stretches and start <= stretches[-1][1]:
            start, end = stretches[-1][0], max(end, stretches.pop()[1])
        stretches.append((start, end))
    return stretches


def find_personal_data(text: str | None) -> list[Span]:
    """All spans by start, then kind. Added kinds never overlap the well-formed ones."""
    if not text:
        return []
    spans = [Span(*s, _score(text, *s)) for s in _base(text)]
    taken = _joined(spans)
    starts = [start for start, _ in taken]
    for found in _added(text):
        span = Span(*found, _score(text, *found))
        before = bisect_left(starts, span.end) - 1
        if span.score >= LEAST_SCORE and (before < 0 or taken[before][1] <= span.start):
            spans.append(span)
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind)))


def personal_data(text: Column) -> Column:
    """Array of (kind, start, end, score) of the personal data in ``text``."""

    @F.pandas_udf("array<struct<kind string, start int, end int, score double>>")
    def spans(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [s._asdict() for s in find_personal_data(t)])

    return spans(text)

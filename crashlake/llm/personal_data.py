"""Spans of personal data in texts.

One Aho-Corasick automaton finds anchors: at-signs, plus signs, digits, URL schemes and words that
announce an account or a secret. A small parser per kind grows the span from its anchor and
checks it, so text without anchors costs one pass and long runs of name characters are never
scanned twice.

Kinds, in the order in which spans are listed:

- ``email``: name, at-sign and a domain of two or more labels
- ``ip``: four dotted numbers of at most 255
- ``card``: 16 to 19 digits, each at most one space or hyphen apart, that pass the Luhn check
- ``phone``: a plus sign and 8 to 15 digits with spaces, dots, brackets or hyphens between
- ``url``: a scheme and the address behind it, which may name a person's page
- ``account``: the identifier or secret behind a cue word such as ``account:`` or ``password=``

Spans of one kind do not overlap; spans of different kinds may. A candidate that fails its check is
dropped whole, and the search goes on behind it. Null and empty texts have no spans.
"""

from __future__ import annotations

import re
from functools import cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "url", "account")

# Words that announce an identifier or a secret.
CUES = ("account", "acct", "api_key", "customer", "iban", "login", "passport", "password", "passwd", "secret", "ssn", "token", "user", "userid", "username")

SPAN_TYPE = "array<struct<kind:string,start:int,end:int>>"

_ASCII_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
_NAME = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_RUN = re.compile(r"[0-9]+")
_ADDRESS = re.compile(r"[^\s<>\"'`{}|\\^\[\]]+")
_IDENTIFIER = re.compile(r"[\s:=#\"']{1,6}([A-Za-z0-9_+/-]{6,})")


def luhn(digits: str) -> bool:
    """Whether the last digit checks the others."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


@cache
def _anchors(cues: tuple[str, ...]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for sign in "@+0123456789":
        automaton.add_word(sign, ("digit" if sign.isdigit() else sign, 1))
    automaton.add_word("://", ("url", 3))
    for cue in cues:
        automaton.add_word(cue, ("account", len(cue)))
    automaton.make_automaton()
    return automaton


def find_spans(text: str | None, cues: tuple[str, ...] = CUES) -> list[tuple[str, int, int]]:
    """All spans of one text as (kind, start, end), in code points with the end exclusive."""
    found: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    done = dict.fromkeys(KINDS, 0)  # where the next span of a kind may start
    text = text or ""
    lower = text if text.islower() else text.translate(_ASCII_LOWER)
    for last, (anchor, length) in _anchors(cues).iter(lower) if text else ():
        at = last + 1 - length
        if anchor == "@":
            start = at
            while start > done["email"] and text[start - 1] in _NAME:
                start -= 1
            if start < at and (domain := _DOMAIN.match(text, at + 1)):
                found["email"].append((start, domain.end()))
                done["email"] = domain.end()
        elif anchor == "+":
            if at >= done["phone"] and (number := _PHONE.match(text, at)):
                done["phone"] = number.end()
                if 8 <= sum(c in "0123456789" for c in number[0]) <= 15:
                    found["phone"].append(number.span())
        elif anchor == "digit":
            if at >= done["ip"]:
                dotted = _DOTTED.match(text, at)
                done["ip"] = (dotted or _RUN.match(text, at)).end()
                if dotted and all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in dotted[0].split(".")):
                    found["ip"].append(dotted.span())
            if at >= done["card"] and (number := _DIGITS.match(text, at)):
                done["card"] = number.end()
                digits = number[0].replace(" ", "").replace("-", "")
                if 16 <= len(digits) <= 19 and luhn(digits):
                    found["card"].append(number.span())
        elif anchor == "url":
            start = at
            while start > done["url"] and text[start - 1].isascii() and text[start - 1].isalpha():
                start -= 1
            if start < at and (address := _ADDRESS.match(text, last + 1)):
                end = last + 1 + len(address[0].rstrip(".,;:!?)"))
                if end > last + 1:
                    found["url"].append((start, end))
                    done["url"] = end
        elif at >= done["account"] and not (at and text[at - 1].isalnum()):
            name = _IDENTIFIER.match(text, last + 1)
            if name and any(c.isdigit() for c in name[1]):
                found["account"].append(name.span(1))
                done["account"] = name.end()
    return [(kind, *span) for kind in KINDS for span in found[kind]]


def personal_data_spans(text: Column, cues: tuple[str, ...] = CUES) -> Column:
    """Each text's spans as an array of (kind, start, end), by kind and then by start."""

    @F.pandas_udf(SPAN_TYPE)
    def spans(texts: pd.Series) -> pd.Series:
        return texts.map(lambda x: [dict(zip(("kind", "start", "end"), span)) for span in find_spans(x, cues)])

    return spans(text)

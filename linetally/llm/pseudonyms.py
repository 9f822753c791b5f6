"""Personal data replaced by pseudonyms of the same format, equal values by equal ones.

Numbers are replaced only when they are valid: payment cards and IBANs by their
check digits, network addresses by their range, social security numbers by their
numbering plan, dates by the calendar. Phone numbers are known by their form alone. A Feistel network keyed with a
secret permutes the values of one format; a result that is not valid goes through
it again until one is. So the permutation stays inside the format, no two values
share a pseudonym, and whoever holds the key and the places can undo it. Punctuation and letter
case stay, and so do country codes and the domains of mail addresses.

Null texts stay null and empty ones empty. The key decides the result alone, not
the row, so repeated rows stay equal.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from datetime import date
from functools import lru_cache
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.llm.wordarrays import slices

_ROUNDS = 8
_FIRST_DAY, _LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()
#: How many digits follow a country code, so that amounts and numbers further on are not taken for phone numbers.
_PHONE_DIGITS = {
    "10": "[17]",
    "7,8": "4[57]|53|65",
    "7,9": "27|3[12346]|4[018]|5[16]|6[16]|9[34]",
    "7,10": "20|30|4[46]|5[278]|6[034]|8[124]|9[01258]",
    "7,11": "39|4[39]|5[45]|62|86",
    "6,10": r"(?:2[1-689]|3[578]|42|5[09]|6[7-9]|8[0578]|9[679])\d",
}
_PHONE = r"""(?P<phone>(?:\+\d{1,3}[\x20.-]?)?(?:\(\d{3}\)\x20?|\d{3}[\x20.-])\d{3}[\x20.-]\d{4}|\+[1-9]\d{7,14}|\+(?:%s))""" % "|".join(
    rf"(?:{codes})(?:\x20?\(0\))?(?:[\x20./-]?\(?\d\)?){{{size}}}" for size, codes in _PHONE_DIGITS.items()
)
_CARD = r"\d(?:[\x20-]?\d){12,18}"
_BEFORE, _AFTER = r"(?<![\w.+-])", r"(?![\w-]|\.\d)"
_FOUND = re.compile(
    _BEFORE
    + r"""(?:(?:
      (?P<date>\d{4}-\d\d-\d\d|\d\d[./]\d\d[./]\d{4})
    | (?P<ip>\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3})
    | (?P<ssn>\d{3}-\d\d-\d{4})
    | (?P<iban>[A-Z]{2}\d\d(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?)
    )"""
    + rf"{_AFTER} | (?P<card>{_CARD})(?!\w|\.\d) | {_PHONE}{_AFTER})",
    re.ASCII | re.VERBOSE,
)
_CARD_ALONE = re.compile(_CARD + _AFTER, re.ASCII)
_PHONE_ONLY = re.compile(_BEFORE + _PHONE + _AFTER, re.ASCII | re.VERBOSE)
_GROUPS = re.compile(r"\d+(?:[\x20-]\d+)*(?!\w|\.\d)", re.ASCII)
_GROUP = re.compile(r"[^\x20-]+[\x20-]?")
_YEAR = re.compile(r"(?:19|20)\d\d(?!\d)", re.ASCII)
_LONGEST_CARD, _SHORTEST_IBAN = 19, 15
_COUNTRY = re.compile(r"[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}")
_MAIL_NAME = re.compile(r"[A-Za-z0-9._%+-]+\Z")
_MAIL_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LONGEST_MAIL_NAME = 64


def permuted(value: int, size: int, key: bytes, kind: str, back: bool = False) -> int:
    """A keyed permutation of the numbers below ``size``; ``back`` undoes it."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1

    def noise(turn: int, x: int) -> int:
        text = f"{kind}:{size}:{turn}:{x}".encode()
        return int.from_bytes(blake2b(text, key=key, digest_size=16).digest(), "big") & mask

    while True:
        left, right = value >> half, value & mask
        for turn in range(_ROUNDS)[:: -1 if back else 1]:
            if back:
                left, right = right ^ noise(turn, left), left
            else:
                left, right = right, left ^ noise(turn, right)
        value = left << half | right
        if value < size:
            return value


def _walk(digits: str, valid: Callable[[str], bool], key: bytes, kind: str, back: bool) -> str:
    """Permute digits of one length, again and again until they are valid."""
    while True:
        digits = str(permuted(int(digits), 10 ** len(digits), key, kind, back)).zfill(len(digits))
        if valid(digits):
            return digits


def _luhn(digits: str) -> int:
    """The check digit that completes ``digits``."""
    doubled = [int(c) * (2 - i % 2) for i, c in enumerate(reversed(digits))]
    return -sum(d // 10 + d % 10 for d in doubled) % 10


def _iban_check(country: str, account: str) -> str:
    return f"{98 - int(''.join(str(int(c, 36)) for c in account + country + '00')) % 97:02d}"


def _refilled(pattern: str, digits: str) -> str:
    """``pattern`` with its digits replaced in order."""
    left = iter(digits)
    return "".join(next(left) if c.isdigit() else c for c in pattern)


def _date(text: str, key: bytes, back: bool) -> str | None:
    iso = text[4] == "-"
    parts = (text[:4], text[5:7], text[8:]) if iso else (text[6:], text[3:5], text[:2])
    try:
        day = date(*map(int, parts)).toordinal()
    except ValueError:
        return None
    if not _FIRST_DAY <= day <= _LAST_DAY:
        return None
    new = date.fromordinal(_FIRST_DAY + permuted(day - _FIRST_DAY, _LAST_DAY - _FIRST_DAY + 1, key, "date", back))
    return new.strftime("%Y-%m-%d" if iso else f"%d{text[2]}%m{text[5]}%Y")


def _ip(text: str, key: bytes, back: bool) -> str | None:
    parts = text.split(".")
    if any(int(p) > 255 or p != str(int(p)) for p in parts):
        return None
    new = permuted(int.from_bytes(bytes(map(int, parts)), "big"), 1 << 32, key, "ip", back)
    return ".".join(map(str, new.to_bytes(4, "big")))


def _ssn(text: str, key: bytes, back: bool) -> str | None:
    def valid(d: str) -> bool:
        return d[:3] not in ("000", "666") and d[0] != "9" and d[3:5] != "00" and d[5:] != "0000"

    digits = text.replace("-", "")
    return _refilled(text, _walk(digits, valid, key, "ssn", back)) if valid(digits) else None


def _iban(text: str, key: bytes, back: bool) -> str | None:
    plain = text.replace(" ", "")
    country, check, account = plain[:2], plain[2:4], plain[4:]
    if check != _iban_check(country, account):
        return None
    kind = "iban" + country
    new = _walk(account, lambda d: True, key, kind, back) if account.isdigit() else _name(account, key, kind, back)
    left = iter(_iban_check(country, new) + new)
    return country + "".join(c if c == " " else next(left) for c in text[2:])


def _card(text: str, key: bytes, back: bool) -> str | None:
    digits = re.sub(r"\D", "", text)
    if int(digits[-1]) != _luhn(digits[:-1]) or digits[0] == "0":
        return None
    body = digits[0] + _walk(digits[1:-1], lambda d: True, key, "card" + digits[0], back)
    return _refilled(text, body + str(_luhn(body)))


def _phone(text: str, key: bytes, back: bool) -> str:
    # A zero in parentheses is dialled only inside the country and is no part of the number.
    head, zero, tail = text.rpartition("(0)")
    digits = re.sub(r"\D", "", head + tail)
    country = _COUNTRY.match(digits)[0] if text[0] == "+" else ""
    own = digits[len(country) :]
    # A leading 0 or 1 means something else than other digits in most countries, so it stays one of the two.
    low = own[0] in "01"
    new = country + _walk(own, lambda d: (d[0] in "01") == low, key, "phone" + country, back)
    kept = sum(c.isdigit() for c in head)
    return _refilled(head, new[:kept]) + zero + _refilled(tail, new[kept:])


def _name(text: str, key: bytes, kind: str, back: bool) -> str:
    """Letters become letters and digits digits, each sort permuted as one number."""
    letters, digits = re.sub("[^A-Za-z]", "", text).lower(), re.sub("[^0-9]", "", text)
    number = 0
    for c in letters:
        number = number * 26 + ord(c) - 97
    # Both sorts are one number, so that short names have many pseudonyms.
    size = 26 ** len(letters) * 10 ** len(digits)
    shape = re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "0", text)))
    number = permuted(number * 10 ** len(digits) + int(digits or 0), size, key, kind + shape, back) if size > 1 else 0
    number, rest = divmod(number, 10 ** len(digits))
    new_digits, new_letters = iter(str(rest).zfill(len(digits))), []
    for _ in letters:
        number, letter = divmod(number, 26)
        new_letters.append(chr(97 + letter))
    pick = iter(reversed(new_letters))
    return "".join(
        next(new_digits) if c.isdigit() else (next(pick).upper() if c.isupper() else next(pick)) if c.isalpha() else c
        for c in text
    )


_RULES = {"date": _date, "ip": _ip, "ssn": _ssn, "iban": _iban, "card": _card, "phone": _phone}


@lru_cache(1 << 16)
def _pseudonym(kind: str, text: str, key: bytes, back: bool) -> str | None:
    return _name(text, key, kind, back) if kind == "mail" else _RULES[kind](text, key, back)


def _card_among(text: str, start: int, end: int, stop: int, key: bytes, back: bool) -> tuple[int, int] | None:
    """The place of a card in the row of numbers at ``start``, of which those before ``end`` may begin it.

    Next to other numbers, only the last group of a card may have fewer than four digits, and a year begins
    none; otherwise one in ten rows of small numbers would pass for a card.
    """
    # Digits and blanks of one card are fewer than twice its digits.
    run = _GROUPS.match(text, start, min(stop, end + 2 * _LONGEST_CARD))
    groups = [(start + g.start(), start + g.end()) for g in re.finditer(r"\d+", run[0])] if run else []
    # Most cards begin with 2 to 6; a number before them is less likely one.
    for first in sorted(range(len(groups)), key=lambda i: text[groups[i][0]] not in "23456"):
        low, size, ends = groups[first][0], 0, []
        if low >= end or _YEAR.match(text, low):
            continue
        for a, b in groups[first:]:
            size += b - a
            if size > _LONGEST_CARD:
                break
            if size >= 13:
                ends.append(b)
            if b - a < 4:
                break
        for high in reversed(ends):
            if _pseudonym("card", text[low:high], key, back):
                return low, high
    alone = _CARD_ALONE.match(text, start, stop)
    return alone.span() if alone and _pseudonym("card", alone[0], key, back) else None


def _numbers(text: str, at: int, stop: int, key: bytes, back: bool) -> Iterator[tuple[int, int, str]]:
    """Start, end and kind of every valid number from ``at`` to ``stop``."""
    searched = at  # no card begins before
    while m := _FOUND.search(text, at, stop):
        (start, end), kind = m.span(), m.lastgroup
        if kind == "card":
            place = None
            if start >= searched:
                place, searched = _card_among(text, start, end, stop, key, back), end
            if place:
                yield from _numbers(text, start, place[0], key, back)
            elif phone := _PHONE_ONLY.match(text, start, stop):
                place, kind = phone.span(), "phone"
        else:
            # Words in capitals or numbers may follow an account.
            ends = [end, *(start + i for i in range(end - start - 1, _SHORTEST_IBAN - 1, -1) if text[start + i] == " ")]
            ends = ends if kind == "iban" else [end]
            place = next(((start, e) for e in ends if _pseudonym(kind, text[start:e], key, back)), None)
        if place:
            yield *place, kind
            at = place[1]
        else:
            # Another number may begin inside, at the next group.
            at = _GROUP.match(text, start, end).end()


def _places(text: str, key: bytes, back: bool) -> Iterator[tuple[int, int, str]]:
    """Start, end and kind of all personal data in ``text``, in order."""
    done, at = 0, text.find("@")
    while at >= 0:
        # Any text may come before the sign; a name has a longest length.
        name = _MAIL_NAME.search(text[max(done, at - _LONGEST_MAIL_NAME) : at])
        if name and _MAIL_DOMAIN.match(text, at + 1):
            yield from _numbers(text, done, at - len(name[0]), key, back)
            yield at - len(name[0]), at, "mail"
            done = at
        at = text.find("@", at + 1)
    yield from _numbers(text, done, len(text), key, back)


def pseudonymized(
    text: str, key: bytes, back: bool = False, places: Iterable[tuple[int, int, str]] | None = None
) -> tuple[str, list[tuple[int, int, str]]]:
    """``text`` with pseudonyms, and start, end and kind of each in the new text.

    ``back`` restores the values. It needs the ``places`` of the pseudonyms where numbers stand side by side,
    as another part of these may pass for a number by chance; without them they are searched for.
    """
    out, found, before, length = [], [], 0, 0
    for start, end, kind in _places(text, key, back) if places is None else places:
        new = _pseudonym(kind, text[start:end], key, back)
        out += [text[before:start], new]
        length += start - before
        found.append((length, length + len(new), kind))
        length, before = length + len(new), end
    return "".join([*out, text[before:]]), found


def pseudonymize(documents: DataFrame, key: bytes, text: str = "text", back: bool = False) -> DataFrame:
    """``documents`` with pseudonyms in ``text``, and ``pseudonyms``, an array of ``start, end, kind``.

    ``back`` restores the values at the places that ``pseudonyms`` names, if ``documents`` has that column.
    """
    spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))
    names = [c for c in documents.columns if c != "pseudonyms"]
    known = back and "pseudonyms" in documents.columns

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                texts = part.column(text).to_pylist()
                places = [p and [tuple(x.values()) for x in p] for p in part.column("pseudonyms").to_pylist()] if known else [None] * len(texts)
                done = [pseudonymized(t, key, back, p) if t else (t, []) for t, p in zip(texts, places)]
                new = pa.array([t for t, _ in done], pa.string())
                found = [[dict(zip(("start", "end", "kind"), s)) for s in f] for _, f in done]
                columns = [new if c == text else part.column(c) for c in names]
                yield pa.record_batch([*columns, pa.array(found, spans)], [*names, "pseudonyms"])

    found = F.lit(None).cast("array<struct<start:int,end:int,kind:string>>")
    return documents.mapInArrow(work, documents.select(*names, found.alias("pseudonyms")).schema)

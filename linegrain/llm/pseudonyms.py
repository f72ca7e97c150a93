"""Replace personal data in texts by pseudonyms of the same format.

Numbers and dates are first validated (check digits, calendar, address ranges), and then
permuted within the set of all valid values by a keyed Feistel network. So a card number
turns into another valid card number and a date into another date. Under one key equal
values get equal pseudonyms in every document, and the key holder can undo them. Only a value right
after digits that belong to no value may be read differently then.
"""

from __future__ import annotations

import datetime
import hashlib
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 10


def permute(value: int, size: int, key: bytes, kind: str, undo: bool = False) -> int:
    """A keyed permutation of ``0 .. size - 1``.

    The network permutes the next larger range of an even number of bits. Values that
    leave the range go through it again until they are back inside.
    """
    half = max(1, (size - 1).bit_length() + 1 >> 1)
    mask = (1 << half) - 1
    label = f"{kind}:{size}:".encode()
    steps = range(ROUNDS)[:: -1 if undo else 1]
    while True:
        left, right = value >> half, value & mask
        for i in steps:
            seen = left if undo else right
            digest = hashlib.blake2b(label + b"%d:%d" % (i, seen), key=key, digest_size=half // 8 + 1).digest()
            mixed = int.from_bytes(digest, "big") & mask
            if undo:
                left, right = right ^ mixed, left
            else:
                left, right = right, left ^ mixed
        value = left << half | right
        if value < size:
            return value


def _walk(value: int, size: int, key: bytes, kind: str, undo: bool, valid: Callable[[int], bool]) -> int:
    """The permutation narrowed to valid values: invalid ones are passed through."""
    while True:
        value = permute(value, size, key, kind, undo)
        if valid(value):
            return value


def _fill(shape: str, digits: str) -> str:
    """``digits`` put in the places of the digits of ``shape``."""
    rest = iter(digits)
    return "".join(next(rest) if c.isdigit() else c for c in shape)


def _luhn(digits: str) -> int:
    """The check digit for a card number without one."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return -total % 10


def _card(text: str, key: bytes, undo: bool) -> str | None:
    digits = re.sub(r"\D", "", text)
    if not 13 <= len(digits) <= 19 or len(set(digits)) == 1 or int(digits[-1]) != _luhn(digits[:-1]):
        return None
    size = len(digits) - 1
    new = _walk(int(digits[:-1]), 10**size, key, "card", undo, lambda v: len(set(f"{v:0{size}}{_luhn(f'{v:0{size}}')}")) > 1)
    body = f"{new:0{size}}"
    return _fill(text, body + str(_luhn(body)))


def _phone(text: str, key: bytes, undo: bool) -> str | None:
    """The country code stays. Numbers whose area code or exchange starts with 0 or 1 change among themselves."""
    digits = re.sub(r"\D", "", text)
    code, digits = digits[:-10], digits[-10:]
    valid = lambda v: v >= 2 * 10**9 and v // 10**6 % 10 >= 2
    own = valid(int(digits))
    return _fill(text, f"{code}{_walk(int(digits), 10**10, key, 'phone', undo, lambda v: valid(v) == own):010}")


def _international(text: str, key: bytes, undo: bool) -> str | None:
    """A number with a plus sign: its first two digits stay."""
    digits = re.sub(r"\D", "", text)
    if not 8 <= len(digits) <= 15:
        return None
    size = len(digits) - 2
    return _fill(text, digits[:2] + f"{permute(int(digits[2:]), 10**size, key, 'international', undo):0{size}}")


def _address(text: str, key: bytes, undo: bool) -> str | None:
    parts = [int(p) for p in text.split(".")]
    public = lambda v: v >> 24 not in (0, 10, 127) and v >> 24 < 224 and v >> 16 != 0xC0A8 and v >> 20 != 0xAC1
    value = int.from_bytes(bytes(parts), "big") if max(parts) < 256 else 0
    if not public(value):
        return None
    return ".".join(map(str, _walk(value, 1 << 32, key, "address", undo, public).to_bytes(4, "big")))


def _social(text: str, key: bytes, undo: bool) -> str | None:
    valid = lambda v: v // 10**6 not in (0, 666) and v < 9 * 10**8 and v // 10**4 % 100 and v % 10**4
    value = int(text.replace("-", ""))
    return _fill(text, f"{_walk(value, 10**9, key, 'social', undo, valid):09}") if valid(value) else None


def _iban(text: str, key: bytes, undo: bool) -> str | None:
    """Letters and country stay; the digits of the account change, and so do the check digits."""
    plain = text.replace(" ", "")
    if not 15 <= len(plain) <= 34 or _mod97(plain) != 1:
        return None
    account = re.sub(r"\D", "", plain[4:])
    new = permute(int(account), 10 ** len(account), key, "iban" + re.sub(r"\d", "0", plain), undo)
    body = _fill(plain[4:], f"{new:0{len(account)}}")
    check = 98 - _mod97(plain[:2] + "00" + body)
    return _fill(text, f"{check:02}" + re.sub(r"\D", "", body))


def _mod97(iban: str) -> int:
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97


_FIRST, _LAST = datetime.date(1900, 1, 1).toordinal(), datetime.date(2099, 12, 31).toordinal()


def _date(order: str) -> Callable[[str, bytes, bool], str | None]:
    def change(text: str, key: bytes, undo: bool) -> str | None:
        fields = dict(zip(order, re.findall(r"\d+", text)))
        try:
            day = datetime.date(*(int(fields[f]) for f in "ymd")).toordinal()
        except ValueError:
            return None
        if not _FIRST <= day <= _LAST:
            return None
        new = datetime.date.fromordinal(_FIRST + permute(day - _FIRST, _LAST - _FIRST + 1, key, "date", undo))
        values = {"y": f"{new.year}", "m": f"{new.month:02}", "d": f"{new.day:02}"}
        return _fill(text, "".join(values[f] for f in order))

    return change


_RADIX = {"a": (26, 97), "A": (26, 65), "0": (10, 48)}


def _email(text: str, key: bytes, undo: bool) -> str | None:
    """ASCII letters and digits before the @ change within their kind; the domain stays."""
    name, domain = text.split("@")
    shape = [("0" if c.isdigit() else "a" if c.islower() else "A") if c.isascii() and c.isalnum() else c for c in name]
    value, size = 0, 1
    for c, kind in zip(name, shape):
        if kind in _RADIX:
            radix, first = _RADIX[kind]
            value, size = value * radix + ord(c) - first, size * radix
    value = permute(value, size, key, "email" + "".join(shape), undo) if size > 1 else value
    new = []
    for kind in reversed(shape):
        if kind in _RADIX:
            radix, first = _RADIX[kind]
            value, digit = divmod(value, radix)
            kind = chr(first + digit)
        new.append(kind)
    return "".join(reversed(new)) + "@" + domain


#: What is looked for, in this order at each place, and how a match is validated and changed.
KINDS: dict[str, tuple[str, Callable[[str, bytes, bool], str | None]]] = {
    "email": (r"[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}", _email),
    "iban": (r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?", _iban),
    "date_iso": (r"\d{4}(?P<sign>[-/.])\d{2}(?P=sign)\d{2}(?!\d)", _date("ymd")),
    "date_day_first": (r"\d{2}(?P<mark>[-.])\d{2}(?P=mark)\d{4}(?!\d)", _date("dmy")),
    "date_month_first": (r"\d{2}/\d{2}/\d{4}(?!\d)", _date("mdy")),
    "date_slash_day_first": (r"\d{2}/\d{2}/\d{4}(?!\d)", _date("dmy")),
    "address": (r"\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)", _address),
    "social": (r"\d{3}-\d{2}-\d{4}(?![-\d])", _social),
    "phone": (r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)", _phone),
    "card": (r"\d(?:[ -]?\d){12,18}(?!\d)", _card),
    "international": (r"\+\d{1,3}(?:[ .-]?\(?\d{2,4}\)?){2,5}(?!\d)", _international),
}
_ANY = re.compile(r"(?<![A-Za-z0-9.+@])(?=[A-Za-z0-9+(])(?:" + "|".join(f"(?P<{k}>{p})" for k, (p, _) in KINDS.items()) + ")")


_EACH = {kind: re.compile(pattern) for kind, (pattern, _) in KINDS.items()}
#: Kinds of no fixed length, which may run on into other numbers: whether the shortest is tried first.
_OPEN_ENDED = {"iban": True, "card": True, "international": False}


def _find(text: str, start: int, key: bytes) -> tuple[str, int] | None:
    """Kind and end of the first valid value that begins at ``start``."""
    for kind, pattern in _EACH.items():
        match = pattern.match(text, start)
        if not match:
            continue
        ends = [match.end()]
        if kind in _OPEN_ENDED:
            ends = [e for e in range(start + 1, match.end()) if not text[e].isalnum() and pattern.fullmatch(text, start, e)] + ends
            ends = ends if _OPEN_ENDED[kind] else ends[::-1]
        for end in ends:
            if KINDS[kind][1](text[start:end], key, False) is not None:
                return kind, end
    return None


def replace(text: str, key: bytes, undo: bool = False) -> tuple[str, int]:
    """The text with pseudonyms and their number; ``undo`` turns pseudonyms back."""
    parts, count, done = [], 0, 0
    match = _ANY.search(text)
    while match:
        start = match.start()
        found = _find(text, start, key)
        if found:
            kind, end = found
            old = new = text[start:end]
            while True:  # a pseudonym must be read as the same kind and length again
                new = KINDS[kind][1](new, key, undo)
                if new == old or _find(new, 0, key) == (kind, len(new)):
                    break
            parts += [text[done:start], new]
            count, done = count + 1, end
        match = _ANY.search(text, done if found else start + 1)
    return "".join([*parts, text[done:]]), count


def pseudonym_column(text: Column, key: str, undo: bool = False) -> Column:
    """``struct<text, n_replaced>`` for a text column; a null text stays null."""
    secret = hashlib.blake2b(key.encode()).digest()

    @F.pandas_udf("text string, n_replaced int")
    def pseudonyms(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(None, 0) if t is None else replace(t, secret, undo) for t in batch]
            yield pd.DataFrame(found, columns=["text", "n_replaced"])

    return pseudonyms(text)


def pseudonymize(docs: DataFrame, key: str, undo: bool = False) -> DataFrame:
    """``docs`` with its text pseudonymized, and ``n_replaced``; other columns stay."""
    if not key:
        raise ValueError("a secret key is needed")
    new = docs.withColumn("_lg_new", pseudonym_column(F.col("text"), key, undo))
    return new.withColumn("text", F.col("_lg_new.text")).withColumn("n_replaced", F.col("_lg_new.n_replaced")).drop("_lg_new")

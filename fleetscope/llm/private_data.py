"""Find personal data in texts, also in disguise, and mask it.

Plain patterns find e-mail addresses, IP addresses, card and phone numbers as they stand.  A second pass reads a normalised
copy of the text, in which look-alike letters, digits of other scripts, spelled-out digits and "at"/"dot" have become the
usual signs.  The copy remembers where each of its characters came from, so what it shows is reported at its source.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from heapq import merge

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
SPANS_TYPE = "array<struct<kind: string, start: int, end: int, plain: boolean>>"

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: A number that is followed by no dot cannot start an address, wherever in it one begins.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

DIGIT_WORDS = {w: str(d) for d, ws in enumerate(
    ["zero oh null cero zéro", "one eins uno un", "two zwei dos deux", "three drei tres trois", "four vier cuatro quatre",
     "five fünf cinco cinq", "six sechs seis", "seven sieben siete sept", "eight acht ocho huit", "nine neun nueve neuf"])
    for w in ws.split()}
#: Letters of other alphabets that look like Latin ones, and the Latin ones.
LOOK_ALIKES = str.maketrans("АВЕЅІЈКМНОРСТХУаеѕіјорсхуһԁԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧοαν＠．﹫․。",
                            "ABESIJKMHOPCTXYaesijopcxyhdqwABEZHIKMNOPTYXoav@.@..")
_BLANK, _WORD = r"[\x20\t\u00a0]", "|".join(sorted(DIGIT_WORDS, key=len, reverse=True))
#: Disguised signs: bracketed or spaced "at" and "dot" between the parts of an address, runs of spelled digits, marks
#: without width.  A run of blanks is read once, from its start.
_OPEN, _CLOSE = rf"(?<!{_BLANK}){_BLANK}*+[\[({{<]{_BLANK}*+", rf"{_BLANK}*+[\])}}>]{_BLANK}*+"
AT = rf"{_OPEN}(?:at|@){_CLOSE}"
DOT = rf"{_OPEN}(?:dot|punkt|punto|point|\.){_CLOSE}"
SPELLED = rf"\b(?:{_WORD})(?:[\x20,.-]{{1,2}}(?:{_WORD})){{3,}}\b"
#: Spoken without brackets, "at" and "dot" count only before one of these endings: those of all countries and common longer ones.
ENDINGS = "|".join((
    "ac ad ae af ag ai al am ao aq ar as at au aw ax az ba bb bd be bf bg bh bi bj bm bn bo br bs bt bw by bz ca cc cd cf cg ch ci ck "
    "cl cm cn co cr cu cv cw cx cy cz de dj dk dm do dz ec ee eg er es et eu fi fj fk fm fo fr ga gb gd ge gf gg gh gi gl gm gn gp gq "
    "gr gs gt gu gw gy hk hm hn hr ht hu id ie il im in io iq ir is it je jm jo jp ke kg kh ki km kn kp kr kw ky kz la lb lc li lk lr "
    "ls lt lu lv ly ma mc md me mg mh mk ml mm mn mo mp mq mr ms mt mu mv mw mx my mz na nc ne nf ng ni nl no np nr nu nz om pa pe pf "
    "pg ph pk pl pm pn pr ps pt pw py qa re ro rs ru rw sa sb sc sd se sg sh si sk sl sm sn so sr ss st su sv sx sy sz tc td tf tg th "
    "tj tk tl tm tn to tr tt tv tw tz ua ug uk us uy uz va vc ve vg vi vn vu wf ws ye yt za zm zw "
    "com org net edu gov mil int info biz name pro app dev xyz online site website shop store tech cloud blog email club agency digital "
    "media mobi museum coop aero asia cat jobs travel").split())
#: "Look at the dot in the middle" names no address: after these words, an ending that is a word itself does not count.
THE_DOT = (rf"(?:the|an?|this|that|each|every){_BLANK}+dot{_BLANK}+"
           r"(?:am|as|at|be|by|do|in|is|it|me|my|no|so|to|us|online)\b")
#: Words joined by spoken signs, and one such sign with the word behind it.
SPOKEN = rf"{_BLANK}++(?P<sign>at|dot){_BLANK}++(?P<word>[a-z0-9-]++)"
CHAIN = re.compile(rf"[a-z0-9](?:{_BLANK}++(?:at|dot){_BLANK}++[a-z0-9-]++)+", re.I)
SPOKEN_SIGN, ENDING, NO_ADDRESS = (re.compile(x, re.I) for x in (SPOKEN, rf"(?:{ENDINGS})\b", THE_DOT))
DISGUISE = re.compile(rf"(?P<at>{AT})|(?P<dot>{DOT})|(?P<digits>{SPELLED})|(?P<none>[\u00ad\u200b-\u200d\u2060\ufeff])", re.I)
BRACKETED = re.compile(rf"{AT}|{DOT}", re.I)
SPELLED_OUT = re.compile(SPELLED, re.I)
ODD_SIGNS = re.compile("[\u00ad\u0370-\u052f\u0660-\u0669\u06f0-\u06f9\u0966-\u096f\u200b-\u200d\u2024\u2060\u3002\ufe52\ufeff"
                       "\uff01-\uff5e\U0001d400-\U0001d7ff]")


def may_hide(text: str) -> bool:
    """Whether the second pass can find anything; cheap tests come first."""
    if not text.isascii() and ODD_SIGNS.search(text):
        return True
    low = text.lower()
    if " dot " in low or any(b in text for b in "([{<") and BRACKETED.search(text):
        return True
    words = low.replace("-", " ").replace(",", " ").replace(".", " ").split()
    return not DIGIT_WORDS.keys().isdisjoint(words) and SPELLED_OUT.search(text) is not None


@lru_cache(maxsize=1)
def letters() -> dict[int, str]:
    """One sign for one sign: full-width and styled letters, digits of all scripts, look-alikes."""
    table = {c: str(d) for c in range(0x80, sys.maxunicode + 1) if (d := unicodedata.decimal(chr(c), None)) is not None}
    for c in (*range(0xFF01, 0xFF5F), *range(0x1D400, 0x1D7CE)):
        if len(plain := unicodedata.normalize("NFKC", chr(c))) == 1 and plain.isascii():
            table[c] = plain
    return table | LOOK_ALIKES


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from the left, found from their @ signs, which takes time in proportion to the text."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (m := DOMAIN.match(text, at + 1)):
            yield start, m.end()
            done = m.end()
        else:
            done = max(done, start)
        at = text.find("@", max(at + 1, done))


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    """Personal data as it stands, from the left and without overlaps within a kind; by start, then kind."""
    found = [("email", *s) for s in emails(text)]
    if text.count(".") > 2:
        found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(digits := re.sub(r"[ -]", "", m[0])) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def spoken_signs(text: str) -> Iterator[tuple[int, int, str]]:
    """(start, end, sign) of each spaced "at" and "dot" of an address.

    A "dot" counts if only dots part it from an ending, an "at" if a domain follows.  Both are told from right to left, so that
    every word is looked at once.
    """
    for chain in CHAIN.finditer(text):
        found, ends_later = [], False
        for m in reversed(list(SPOKEN_SIGN.finditer(text, chain.start() + 1, chain.end()))):
            at, start = m["sign"].lower() == "at", m.start("word")
            if at:
                counts, ends_later = ends_later and not NO_ADDRESS.match(text, start), False
            else:
                counts = ends_later = ends_later or ENDING.match(text, start) is not None
            if counts and text[m.start() - 1] != "-":
                found.append((m.start(), start, "@" if at else "."))
        yield from reversed(found)


def disguises(text: str) -> Iterator[tuple[int, int, str | None]]:
    """(start, end, sign) of all disguised signs from the left, without overlaps; None stands for a run of spelled digits."""
    other = ((*m.span(), None if m["digits"] else "" if m["none"] else "@" if m["at"] else ".") for m in DISGUISE.finditer(text))
    done = 0
    for start, end, sign in merge(other, spoken_signs(text), key=lambda d: d[0]):
        if start >= done:
            yield start, end, sign
            done = end


def normalised(text: str) -> tuple[str, list[int], list[int]]:
    """The text without disguises; for the start of each stretch of it, its place there and in the source."""
    text = text.translate(letters())
    parts, own, source, at, size = [], [0], [0], 0, 0

    def put(piece: str, place: int) -> None:
        nonlocal size
        own.append(size)
        source.append(place)
        parts.append(piece)
        size += len(piece)

    for start, end, sign in disguises(text):
        put(text[at:start], at)
        if sign is None:
            for w in re.finditer(r"[^\W\d_]+", text[start:end]):
                put(DIGIT_WORDS[w[0].lower()], start + w.start())
        elif sign:
            put(sign, start)
        at = end
    put(text[at:], at)
    return "".join(parts), own, source


def find(text: str) -> list[tuple[str, int, int, bool]]:
    """(kind, start, end, plain) of all personal data.  Disguised finds are added where no plain one of any kind lies."""
    plain = plain_spans(text)
    found = [(*s, True) for s in plain]
    if may_hide(text):
        copy, own, source = normalised(text)

        def back(at: int) -> int:
            k = bisect_right(own, at) - 1
            return source[k] + at - own[k]

        taken = sorted((s, e) for _, s, e in plain)
        for kind, start, end in plain_spans(copy):
            last = back(end - 1)
            start = back(start)
            # The last sign may stand for a whole word.
            word = re.compile(r"[^\W\d_]+").match(text, last)
            end = word.end() if word and word[0].lower() in DIGIT_WORDS and kind != "email" else last + 1
            k = bisect_right(taken, (end - 1, sys.maxsize))
            if not any(e > start for _, e in taken[max(0, k - 4): k]):
                found.append((kind, start, end, False))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def masked(text: str) -> str:
    """The text with each find, or stretch of overlapping finds, replaced by its kind in angle brackets."""
    out, at = [], 0
    for kind, start, end, _ in find(text):
        if start >= at:
            out += [text[at:start], f"<{kind.upper()}>"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def private_spans(text: Column | str) -> Column:
    """Personal data per text as an array (kind, start, end, plain): code points, end exclusive, by start and kind.
    NULL and empty texts have none."""

    @F.pandas_udf(SPANS_TYPE)
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("kind", "start", "end", "plain"), s)) for s in find(t or "")] for t in texts], dtype=object)

    return spans.asNondeterministic()(text)


def mask(text: Column | str) -> Column:
    """The text with personal data masked; NULL stays NULL."""

    @F.pandas_udf("string")
    def hide(texts: pd.Series) -> pd.Series:
        return pd.Series([t and masked(t) for t in texts], dtype=object)

    return hide(text)

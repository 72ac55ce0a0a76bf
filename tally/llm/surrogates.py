"""Stand-ins for personal data: same kind, same format, another value.

A value is rewritten by a keyed permutation of all values of its format: digits
become digits, Latin, accented and Cyrillic letters letters of their own kind. So
one value has one stand-in wherever it occurs, two values never share one, and the
key alone leads back. People's given names come from lists by gender instead, where
two can meet; a higher ``attempt`` then invents another, of ever more syllables, so
there are stand-ins for any number of people.

People are found by a form of address, and then wherever the same text gives any of
their names with a capital, even where it is a common word ("Will", "May"). People who
are never addressed, and birth dates that are not called so, are not found.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import re
from collections.abc import Iterator
from typing import NamedTuple

HONORIFICS = {
    "m": ("Mr", "Mister", "Sir", "Herr", "Monsieur", "Señor", "Sr", "Don", "Господин", "г-н"),
    "f": ("Mrs", "Ms", "Miss", "Madam", "Frau", "Madame", "Mme", "Mademoiselle", "Señora", "Sra", "Doña", "Госпожа", "г-жа"),
    "n": ("Dr", "Doctor", "Doktor", "Prof", "Professor", "Mx", "Rev", "Reverend", "Доктор", "Профессор", "д-р"),
}
GIVEN_NAMES = {
    ("latin", "m"): "Adam Bruno Carl David Emil Felix Georg Hugo Ivan Jonas Karl Leon Martin Noel Oscar Paul Rafael Simon Tobias Viktor".split(),
    ("latin", "f"): "Alba Bianca Clara Diana Elena Flora Greta Helena Ida Julia Karla Lena Maria Nora Olivia Paula Rosa Sofia Tamara Vera".split(),
    ("cyrillic", "m"): "Антон Борис Виктор Глеб Денис Егор Иван Кирилл Лев Максим Никита Олег Павел Роман Семён Тимур".split(),
    ("cyrillic", "f"): "Алла Белла Вера Галина Дарья Ева Жанна Зоя Инна Клара Лидия Мария Нина Ольга Полина Раиса".split(),
    ("latin", "n"): "Alex Andrea Charlie Dominique Eden Frankie Jamie Jordan Kim Luca Morgan Noa Quinn Robin Sascha Taylor".split(),
    ("cyrillic", "n"): "Женя Саша Валя Слава Шура Паша".split(),
}
# Words inside family names, which stay as they are.
PARTICLES = "de del della di da do dos das du la le van von der den ter ten zu bin ibn al el y e фон де".split()
# Characters that stand in for one another.
ALPHABETS = ("0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "àáâãäåèéêëìíîïòóôõöùúûüý", "çñšžß", "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ")
HEX = "0123456789abcdef"
FIRST_YEAR, YEARS = 1900, 130
# Formats with few values, or none but the value itself, are left for longer stand-ins after so many attempts.
SAME_LENGTH_ATTEMPTS = 3

_TITLES = "|".join(re.escape(title) for titles in HONORIFICS.values() for title in titles)
# "Don" is also a given name.
_MORE_TITLES = "|".join(re.escape(title) for titles in HONORIFICS.values() for title in titles if title != "Don")
_NAME = r"[^\W\d_a-zà-ÿа-я][^\W\d_]+(?:[-'’](?!s\b)[^\W\d_]+)*"
_NAMES = rf"(?:(?:{'|'.join(PARTICLES)}) )*{_NAME}"
_STREETS = "Street|St|Road|Rd|Avenue|Ave|Lane|Ln|Drive|Dr|Boulevard|Blvd|Court|Ct|Square|Sq|Place|Pl|Terrace|Way"
PATTERNS = re.compile(
    rf"""
    (?P<email>(?<![\w.+-])[\w.+-]{{1,64}}@[\w-]+(?:\.[\w-]+)+)
    |(?P<ip>(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){{3}}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d))
    |(?P<ipv6>(?<![\w:.])(?=[0-9A-Fa-f:]{{0,39}}[0-9])(?:(?:[0-9A-Fa-f]{{1,4}}:){{7}}[0-9A-Fa-f]{{1,4}}
        |[0-9A-Fa-f]{{1,4}}(?::[0-9A-Fa-f]{{1,4}}){{0,5}}::(?:[0-9A-Fa-f]{{1,4}}(?::[0-9A-Fa-f]{{1,4}}){{0,5}})?)(?![\w:]))
    |(?P<address>(?<![\w.,-])\d{{1,5}}[A-Za-z]?[ ](?:[^\W\d_a-z][\w'’-]{{0,30}}[ ]){{1,4}}(?:{_STREETS})\b)
    |(?P<card>(?<!\d)\d(?:[ -]?\d){{12,18}}(?!\d))
    |(?P<phone>(?<![\w+])(?:\+\d{{1,3}}[ .-]?)?(?:\(\d{{2,5}}\)|\d{{2,5}})[ .-]?\d{{3,4}}[ .-]\d{{3,4}}(?!\d)|(?<!\w)\+\d{{8,15}}(?!\d))
    |(?P<social>(?<![\d-])\d{{3}}-\d{{2}}-\d{{4}}(?![\d-]))
    |(?P<iban>\b[A-Z]{{2}}\d{{2}}(?:[ ]?[A-Z0-9]{{4}}){{3,7}}(?:[ ]?[A-Z0-9]{{1,3}})?\b)
    |(?P<key>\b(?:AKIA[A-Z0-9]{{16}}|gh[pousr]_[A-Za-z0-9]{{30,}}|sk-[A-Za-z0-9]{{20,}}))
    """,
    re.VERBOSE,
)
SECRET = re.compile(
    r"""(?i:\b(?:token|secret|passw(?:or)?d|api[ _-]?key|access[ _-]?key)\b["']?\s*[:=]\s*["']?)(?P<secret>[A-Za-z0-9+/_.-]{8,})"""
)
LONGEST_SECRET_LABEL = 12
BORN = re.compile(r"(?i:\b(?:born(?: on)?|birth ?da(?:te|y)|date of birth|d\.?o\.?b\.?)\W{1,5})(?P<birth>(?:\d{4}([-/.])\d{1,2}\2\d{1,2}|\d{1,2}([-/.])\d{1,2}\3\d{4})(?!\d))")
NAMED = re.compile(
    rf"(?P<title>(?:{_TITLES})\b\.?(?: (?:{_MORE_TITLES})\b\.?)*) (?!(?:{_MORE_TITLES})\b)(?P<name>{_NAMES}(?: {_NAMES})*)"
)
LETTERS = re.compile(r"[^\W\d_]+")
# Every pattern but that of names holds one of these characters or prefixes, which ordinary prose seldom does.
TRIGGER = re.compile(r"[0-9@:=]|AKIA|gh[pousr]_|sk-")
LONGEST_BEFORE_TRIGGER = 64
KEY_PREFIX = re.compile("AKIA|gh[pousr]_|sk-")


class Entity(NamedTuple):
    kind: str
    start: int
    end: int
    value: str
    # Of a person mentioned by one of several given names: all names, and which of them it is.
    person: str = ""
    part: int = 0


def _patterned(text: str) -> Iterator[Entity]:
    """Entities with a fixed format, looked for only around what such formats need."""
    done = at = 0
    while trigger := TRIGGER.search(text, at):
        at = trigger.start()
        start = at
        while start > done and at - start < LONGEST_BEFORE_TRIGGER and text[start - 1] not in " \n\t":
            start -= 1
        match = next(filter(None, (PATTERNS.match(text, k) for k in range(start, at + 1))), None)
        if not match and text[at] in ":=":
            label = at
            while label > done and text[label - 1].isspace():
                label -= 1
            first = max(done, label - LONGEST_SECRET_LABEL)
            match = next(filter(None, (SECRET.match(text, k) for k in range(first, label))), None)
        if match:
            yield Entity(match.lastgroup, *match.span(match.lastgroup), match[match.lastgroup])
            done = at = match.end()
        else:
            at += 1


def _named(text: str) -> Iterator[Entity]:
    """Names of people after a form of address."""
    for match in NAMED.finditer(text):
        if match.start() == 0 or not text[match.start() - 1].isalnum():
            titles = match["title"].replace(".", "").split()
            genders = [g for title in titles for g, listed in HONORIFICS.items() if title in listed]
            gender = next((g for g in genders if g != "n"), "n")
            yield Entity(f"name-{gender}", *match.span("name"), match["name"])


def _people(text: str) -> Iterator[Entity]:
    """People named after a form of address, wherever the text mentions them by full or family name."""
    titled = list(_named(text))
    if not titled:
        return
    kinds: dict[str, str] = {}
    given: dict[str, tuple[str, str, int]] = {}
    telling_first = sorted(titled, key=lambda e: e.kind == "name-n")
    for entity in telling_first:
        kinds.setdefault(entity.value.lower(), entity.kind)
    for entity in telling_first:
        *names, family = entity.value.split(" ")
        kinds.setdefault(family.lower(), entity.kind)
        for part, name in enumerate(names):
            if name not in PARTICLES:
                given.setdefault(name.lower(), (entity.kind, entity.value, part))
    lengths: dict[str, set[int]] = {}
    for name in [*kinds, *given]:
        parts = LETTERS.findall(name)
        lengths.setdefault(parts[0], set()).add(len(parts))
    for entity in titled:
        yield entity._replace(kind=kinds[entity.value.lower()]) if entity.kind == "name-n" else entity
    between = zip([0, *(e.end for e in titled)], [*(e.start for e in titled), len(text)], strict=True)
    parts = [match.span() for start, end in between for match in LETTERS.finditer(text, start, end)]
    for k, (start, first_end) in enumerate(parts):
        if not text[start].islower():
            for length in lengths.get(text[start:first_end].lower(), ()):
                end = parts[min(k + length, len(parts)) - 1][1]
                name = text[start:end].lower()
                if kind := kinds.get(name):
                    yield Entity(kind, start, end, text[start:end])
                elif name in given:
                    kind, person, part = given[name]
                    yield Entity(kind, start, end, text[start:end], person, part)


def _date(value: str) -> tuple[dt.date, str] | None:
    """A numeric date and the order of its parts; the day comes before the month where both are possible."""
    numbers = [int(number) for number in re.findall(r"\d+", value)]
    for order in ("ymd",) if numbers[0] > 31 else ("dmy", "mdy"):
        parts = dict(zip(order, numbers, strict=True))
        try:
            return dt.date(parts["y"], parts["m"], parts["d"]), order
        except ValueError:
            continue
    return None


def find(text: str) -> list[Entity]:
    """Personal data in a text, from left to right and without overlaps."""
    result: list[Entity] = []
    born = [Entity("birth", *match.span("birth"), match["birth"]) for match in BORN.finditer(text) if _date(match["birth"])]
    for entity in sorted([*born, *_patterned(text), *_people(text)], key=lambda e: (e.start, -e.end)):
        if not result or entity.start >= result[-1].end:
            result.append(entity)
    return result


def _permuted(symbols: list[int], sizes: list[int], key: bytes, context: str) -> list[int]:
    """A keyed permutation of all lists of symbols with these alphabet sizes: a Feistel network."""
    middle = (len(symbols) + 1) // 2
    halves = [symbols[:middle], symbols[middle:]]
    limits = [sizes[:middle], sizes[middle:]]
    for step in range(6):
        side = step % 2
        seen = f"{context}|{step}|{sizes}|{halves[1 - side]}".encode()
        stream = hashlib.shake_256(hmac.digest(key, seen, "sha256")).digest(4 * len(halves[side]))
        halves[side] = [
            (symbol + int.from_bytes(stream[4 * k : 4 * k + 4], "big")) % size
            for k, (symbol, size) in enumerate(zip(halves[side], limits[side], strict=True))
        ]
    return halves[0] + halves[1]


def _rewritten(value: str, key: bytes, context: str, alphabets=ALPHABETS) -> str:
    """Permute the characters that belong to an alphabet and leave the others; case stays by position."""
    lower = value.lower() if len(value.lower()) == len(value) else value
    found = [(k, next((a for a in alphabets if c in a), "")) for k, c in enumerate(lower)]
    found = [(k, alphabet) for k, alphabet in found if alphabet]
    symbols = _permuted([a.index(lower[k]) for k, a in found], [len(a) for _, a in found], key, context)
    result = list(value)
    for (k, alphabet), symbol in zip(found, symbols, strict=True):
        result[k] = alphabet[symbol].upper() if value[k] != lower[k] else alphabet[symbol]
    return "".join(result)


def _invented(syllables: int, key: bytes, context: str, script: str = "latin") -> str:
    """A pronounceable word in lower case."""
    vowels, consonants = (ALPHABETS[5], ALPHABETS[6]) if script == "cyrillic" else (ALPHABETS[1], ALPHABETS[2])
    drawn = hashlib.shake_256(hmac.digest(key, context.encode(), "sha256")).digest(2 * syllables)
    return "".join(consonants[a % len(consonants)] + vowels[b % len(vowels)] for a, b in zip(drawn[::2], drawn[1::2], strict=True))


def _cased(new: str, old: str) -> str:
    return new.upper() if len(old) > 1 and old.isupper() else new.capitalize()


def _family_name(family: str, key: bytes, context: str, script: str) -> str:
    """The stand-in for a family name, the same for all its bearers and never the name itself."""
    new = _rewritten(family, key, context)
    return new if new != family else _cased(_invented(4, key, f"{context}|{family.lower()}", script), family)


def _check_digit(digits: str) -> int:
    """The digit that completes a card number."""
    doubled = [int(d) * (2 - k % 2) for k, d in enumerate(reversed(digits))]
    return -sum(d // 10 + d % 10 for d in doubled) % 10


def canonical(entity: Entity) -> str:
    """What all ways to write an entity have in common, for kinds that are written in several."""
    if entity.person:
        return entity.person.lower()
    if entity.kind in ("card", "phone", "iban"):
        return re.sub(r"[^0-9a-z+]", "", entity.value.lower())
    return entity.value if entity.kind in ("secret", "key") else entity.value.lower()


def surrogate(entity: Entity, key: bytes, attempt: int = 0) -> str:
    """The stand-in for an entity."""
    kind, value = entity.kind, entity.value
    if entity.person:
        whole = surrogate(Entity(kind, 0, 0, entity.person), key, attempt)
        return _cased(whole.split(" ")[entity.part], value)
    context = f"{kind}|{attempt}"
    longer = _invented(attempt - SAME_LENGTH_ATTEMPTS + 1, key, f"{context}|{value}") if attempt >= SAME_LENGTH_ATTEMPTS else ""
    if kind == "ip":
        return ".".join(map(str, _permuted([int(part) for part in value.split(".")], [256] * 4, key, context)))
    if kind == "card":
        digits = re.sub(r"\D", "", value)
        body = _rewritten(digits[:-1], key, context)
        # The last digit is as right or as wrong as it was.
        last = (int(digits[-1]) - _check_digit(digits[:-1]) + _check_digit(body)) % 10
        fresh = iter(f"{body}{last}")
        return re.sub(r"\d", lambda _: next(fresh), value)
    if kind == "phone":
        country = re.match(r"\+\d{1,3}(?=[ .-])", value)
        start = country.end() if country else 0
        return value[:start] + _rewritten(value[start:], key, context)
    if kind == "email":
        name, _, host = value.rpartition("@")
        host, dot, country = host.rpartition(".")
        return f"{_rewritten(name, key, context + host.lower())}{longer}@{_rewritten(host, key, context)}{dot}{country}"
    if kind == "birth":
        date, order = _date(value)
        day = (date - dt.date(FIRST_YEAR, 1, 1)).days % (365 * YEARS)
        year, day = _permuted([day // 365, day % 365], [YEARS, 365], key, context)
        new = dt.date(FIRST_YEAR, 1, 1) + dt.timedelta(365 * year + day)
        fresh = iter([{"y": new.year, "m": new.month, "d": new.day}[part] for part in order])
        return re.sub(r"\d+", lambda old: str(next(fresh)).zfill(2 if old[0][0] == "0" or len(old[0]) == 2 else 1), value)
    if kind == "ipv6":
        return _rewritten(value, key, context, (HEX,))
    if kind == "address":
        place, _, street = value.rpartition(" ")
        return f"{_rewritten(place, key, context)} {street}"
    if kind == "key":
        prefix = KEY_PREFIX.match(value)[0]
        return prefix + _rewritten(value[len(prefix) :], key, context)
    if kind == "iban":
        return value[:2] + _rewritten(value[2:], key, context)
    if kind == "secret" and not set(value.lower()) - set(HEX):
        return _rewritten(value, key, context, (HEX,)) + longer
    if kind.startswith("name"):
        *given, family = value.split(" ")
        people_names = [name for name in given if name not in PARTICLES]
        script = "cyrillic" if re.search("[а-яё]", value.lower()) else "latin"
        new_family = _family_name(family, key, "family", script)
        seed = f"{context}|{value.lower()}"
        if attempt and not people_names:
            return " ".join([*given, new_family + _invented(attempt, key, seed, script)])
        if attempt:
            picked = [_invented(attempt + 1, key, f"{seed}|{k}", script) for k in range(len(given))]
        else:
            names = GIVEN_NAMES[script, kind[-1]]
            drawn = hmac.digest(key, seed.encode(), "sha256")
            picked = [names[drawn[k % len(drawn)] % len(names)] for k in range(len(given))]
        return " ".join([*(old if old in PARTICLES else _cased(new, old) for new, old in zip(picked, given, strict=True)), new_family])
    return _rewritten(value, key, context) + (longer if kind == "secret" else "")

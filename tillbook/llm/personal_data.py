"""Detect and redact personally identifiable information (PII) by expanding anchor matches.

A single Aho-Corasick pass finds all anchors that may indicate PII: at-signs, plus signs, digits, URL schemes and cue
words such as "IBAN". A small parser for each PII kind then scans outwards from the anchor to find the boundaries and
validates the candidate. Parsers never rescan text they have consumed, so runtime is linear in the text length.
"""

import ipaddress
import re
import string
from collections.abc import Callable, Iterator
from functools import cache
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from tillbook.llm.tasks import make_batch_udf, arrow_to_strings

DIGITS = frozenset(string.digits)
UPPERCASE_ALPHANUMERIC = DIGITS | set(string.ascii_uppercase)
ALPHANUMERIC = DIGITS | set(string.ascii_letters)
EMAIL_LOCAL_CHARS = ALPHANUMERIC | set("._%+-")
HOST_LABEL_CHARS = ALPHANUMERIC | {"-"}
PHONE_CHARS = DIGITS | set(" ().-")
IPV6_CHARS = frozenset(string.hexdigits + ":")
URL_CHARS = ALPHANUMERIC | set("-._~:/?#@!$&*+,;=%")
SECRET_CHARS = ALPHANUMERIC | set("-._~+/=!@#$%^&*")
TOKEN_CHARS = ALPHANUMERIC | set("-_")

# Obfuscated forms of "@" and "." used to hide email addresses from crawlers.
OBFUSCATED_AT = ("[at]", "(at)", "{at}")
OBFUSCATED_DOT = re.compile(r"\.| ?[\[({]dot[\])}] ?", re.I)
# Street types by position: a separate word after the name, a suffix of the name, or a word before the name.
STREET_WORDS = (
    "Street",
    "Avenue",
    "Road",
    "Lane",
    "Drive",
    "Boulevard",
    "St.",
    "Ave.",
    "Rd.",
    "Blvd.",
)
STREET_SUFFIXES = ("straße", "strasse", "str.", "gasse", "allee", "weg", "platz")
STREET_PREFIXES = (
    "rue ",
    "avenue ",
    "boulevard ",
    "impasse ",
    "calle ",
    "avenida ",
    "plaza ",
    "paseo ",
)
# Access token prefixes of widely used services.
TOKEN_PREFIXES = (
    "ghp_",
    "gho_",
    "ghs_",
    "github_pat_",
    "glpat-",
    "xoxb-",
    "xoxp-",
    "sk_live_",
    "AIza",
)

# A URL counts as PII if it has credentials, a home or profile path, or a query parameter that identifies the visitor.
PERSONAL_URL = re.compile(
    r"^[^/?#]*@|/~\w|/(?:users?|profiles?)/\w|[?&](?:user|uid|email|token|session)\w{0,8}=",
    re.I,
)
NUMBER_LABEL = re.compile(r"\.?(?: (?:number|no|nr|id)\.?)?[ :#=]{1,4}", re.I)
ASSIGNMENT = re.compile(r"""["']? ?[:=] ?["']?""")
CAPITALIZED_WORD = r"[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]{1,20}"
HOUSE_NUMBER = r"[0-9]{1,5}[A-Za-z]?\b"
HOUSE_NUMBER_AND_STREET = re.compile(
    rf"\b{HOUSE_NUMBER} (?:[NSEW]\.? )?(?:(?:{CAPITALIZED_WORD}|[0-9]{{1,3}}(?:st|nd|rd|th)) ){{1,3}}\Z"
)
HOUSE_BEFORE = re.compile(rf"\b{HOUSE_NUMBER}(?: bis)?,? \Z")
HOUSE_AFTER = re.compile(rf",? {HOUSE_NUMBER}")
STREET_NAME_BEFORE = re.compile(
    rf"\b(?:(?:{CAPITALIZED_WORD}-){{1,3}}|{CAPITALIZED_WORD}(?:(?<=\w{{3}}er) )?)\Z"
)
STREET_NAME_AFTER = re.compile(
    rf"(?:(?:de|del|des|du|la|las|le|los) |[dl]['’]){{0,2}}{CAPITALIZED_WORD}(?:[ -]{CAPITALIZED_WORD}){{0,3}}"
)
# Optional parts after the street: a unit number, then either city, state and postcode, or postcode and city.
ADDRESS_SUFFIX = re.compile(
    rf"(?:,? (?:Apt|Suite|Unit)\.? {HOUSE_NUMBER})?"
    rf"(?:, {CAPITALIZED_WORD}(?: {CAPITALIZED_WORD})?, [A-Z]{{2}} [0-9]{{5}}(?:-[0-9]{{4}})?\b|,? [0-9]{{4,5}} {CAPITALIZED_WORD})?"
)
URL_SCHEME = re.compile(r"[A-Za-z][A-Za-z0-9+]{1,19}\Z")
IBAN_START = re.compile(r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11}| [A-Z0-9]{4} )")
PEM_PRIVATE_KEY = re.compile(
    r"(?:[A-Z]{2,10} )?PRIVATE KEY-----(?:[\w\s+/=]*+-----END [A-Z ]+-----|(?:\s+[\w+/=]{40,})+)"
)
SOCIAL_SECURITY_NUMBER = re.compile(
    r"(?!000|666|9)[0-9]{3}([ -]?)(?!00)[0-9]{2}\1(?!0000)[0-9]{4}"
)
# Standard formats of payment card numbers and North American phone numbers.
CARD_PATTERN = re.compile(
    r"(?<![\w.])[2-6][0-9]{3}([ -]?)(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})\b"
)
PHONE_PATTERN = re.compile(
    r"(?<![\w.-])(?:\+1[ .-]?)?(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[.-])[0-9]{3}[.-][0-9]{4}\b"
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int


# A parser takes the text, the anchor's start and end offsets, and the end offset of its previous candidate.
# It returns the new candidate as (start, end, is_valid).
Candidate = tuple[int, int, bool]
Parser = Callable[[str, int, int, int], Candidate]


def with_pii_spans(docs: DataFrame) -> DataFrame:
    """Add a `spans` column with the `kind`, `start` and exclusive `end` (in code points) of each PII match in `text`.

    Spans are sorted by start, then in `PII_RULES` order. Only spans of different kinds can overlap.
    Each row is processed independently, regardless of its id or length. Null and empty texts have no spans. An existing
    `spans` column is replaced and all other columns pass through. Empty input produces empty output.
    """

    def detect_spans(texts: pa.Array) -> list[list[Span]]:
        return [find_pii_spans(text) for text in arrow_to_strings(texts)]

    spans_udf = make_batch_udf(
        docs.sparkSession,
        detect_spans,
        "array<struct<kind: string, start: int, end: int>>",
    )
    return docs.withColumn("spans", spans_udf("text"))


def redact_pii(docs: DataFrame) -> DataFrame:
    """Replace each PII span in `text` with a tag such as `<EMAIL>`. Nulls and other columns are unchanged."""

    def redact(texts: pa.Array) -> list[str | None]:
        return [
            text and "".join(_iter_redacted_segments(text))
            for text in texts.to_pylist()
        ]

    return docs.withColumn(
        "text", make_batch_udf(docs.sparkSession, redact, "string")("text")
    )


def find_pii_spans(text: str) -> list[Span]:
    spans = []
    consumed = dict.fromkeys(PII_RULES, 0)
    last_span_end = {}
    for last_index, (length, kinds) in _build_anchor_automaton().iter(text):
        anchor = last_index + 1 - length
        for kind in kinds:
            if anchor >= consumed[kind] and anchor >= last_span_end.get(
                PII_RULES[kind].second_to, 0
            ):
                start, consumed[kind], is_valid = PII_RULES[kind].parse(
                    text, anchor, last_index + 1, consumed[kind]
                )
                if is_valid:
                    spans.append(Span(kind, start, consumed[kind]))
                    last_span_end[kind] = consumed[kind]
    return sorted(
        spans, key=lambda span: (span.start, list(PII_RULES).index(span.kind))
    )


def _iter_redacted_segments(text: str) -> Iterator[str]:
    """Yield segments of the redacted text, merging overlapping spans under the first span's tag."""
    position = 0
    for kind, start, end in find_pii_spans(text):
        if start >= position:
            yield f"{text[position:start]}<{kind.upper()}>"
        position = max(position, end)
    yield text[position:]


def _find_run_start(
    text: str, position: int, characters: frozenset[str], min_start: int
) -> int:
    while position > min_start and text[position - 1] in characters:
        position -= 1
    return position


def _find_run_end(text: str, position: int, characters: frozenset[str]) -> int:
    while position < len(text) and text[position] in characters:
        position += 1
    return position


def _scan_groups(
    text: str, start: int, characters: frozenset[str], separators: str, most: int = 0
) -> tuple[list[str], int]:
    """Return the runs of `characters` delimited by single separators (up to `most`, if set) and their end offset."""
    groups, end = [], start
    while (run_end := _find_run_end(text, start, characters)) > start:
        groups.append(text[start:run_end])
        end, start = run_end, run_end + 1
        if len(groups) == most or end == len(text) or text[end] not in separators:
            break
    return groups, end


def _find_value_start(
    label_pattern: re.Pattern, text: str, cue: int, cue_end: int
) -> int | None:
    """Return the value's start offset if the cue starts a word and `label_pattern` follows it, otherwise None."""
    match = (
        None if text[cue - 1 : cue].isalpha() else label_pattern.match(text, cue_end)
    )
    return match and match.end()


def _match_before_anchor(
    pattern: re.Pattern, text: str, anchor: int, consumed: int
) -> re.Match | None:
    """Search back up to 80 characters (about one line) for a pattern that must end at the anchor."""
    return pattern.search(text, max(consumed, anchor - 80), anchor)


def _match_email(text: str, at_sign: int, domain: int, consumed: int) -> Candidate:
    start = _find_run_start(text, at_sign, EMAIL_LOCAL_CHARS, consumed)
    labels, end = _scan_groups(text, domain, HOST_LABEL_CHARS, ".")
    return (
        (start, end, True)
        if start < at_sign and len(labels) > 1
        else (consumed, consumed, False)
    )


def _match_extended_email(
    text: str, sign: int, sign_end: int, consumed: int
) -> Candidate:
    """Match an obfuscated or non-ASCII email address that the basic rule misses or truncates."""
    is_obfuscated = sign_end - sign > 1
    start = local_part_end = sign - (is_obfuscated and text[sign - 1 : sign] == " ")
    while start > consumed and (
        text[start - 1] in EMAIL_LOCAL_CHARS or _is_cased(text[start - 1])
    ):
        start -= 1
    num_labels = 0
    end = sign_end
    position = sign_end + (is_obfuscated and text[sign_end : sign_end + 1] == " ")
    while (label_end := _find_domain_label_end(text, position)) > position:
        num_labels, end = num_labels + 1, label_end
        position = (
            dot.end() if (dot := OBFUSCATED_DOT.match(text, label_end)) else label_end
        )
    if start == local_part_end or num_labels < 2:
        return consumed, consumed, False
    return (
        start,
        end,
        not EMAIL_LOCAL_CHARS.issuperset(text[start:end].replace("@", "")),
    )


def _find_domain_label_end(text: str, position: int) -> int:
    while position < len(text) and (
        text[position] in HOST_LABEL_CHARS or _is_cased(text[position])
    ):
        position += 1
    return position


def _is_cased(character: str) -> bool:
    """Check for a cased letter. Most caseless scripts lack spaces, so a match would include the surrounding sentence."""
    return character.islower() or character.isupper()


def _match_ipv4_address(text: str, start: int, *_: int) -> Candidate:
    octets, end = _scan_groups(text, start, DIGITS, ".", most=4)
    return (
        start,
        end,
        len(octets) == 4
        and all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in octets),
    )


def _match_ipv6_address(text: str, colon: int, _: int, consumed: int) -> Candidate:
    """Match an IPv6 address. Require three groups and a digit to avoid matching code such as `a::b` and `1::2`."""
    start = _find_run_start(text, colon, IPV6_CHARS, consumed)
    end = _find_run_end(text, colon, IPV6_CHARS)
    candidate = text[start:end]
    is_inside_word = text[start - 1 : start].isalnum() or text[end : end + 1].isalnum()
    if (
        is_inside_word
        or sum(map(bool, candidate.split(":"))) < 3
        or DIGITS.isdisjoint(candidate)
    ):
        return start, end, False
    try:
        ipaddress.IPv6Address(candidate)
    except ValueError:
        return start, end, False
    return start, end, True


def _match_card(text: str, start: int, *_: int) -> Candidate:
    groups, end = _scan_groups(text, start, DIGITS, " -")
    digits = "".join(groups)
    return start, end, 12 <= len(digits) <= 19 and _passes_luhn(digits)


def _match_embedded_card(text: str, start: int, *_: int) -> Candidate:
    """Match a card number inside a longer numeric sequence, e.g. one followed by its expiry date."""
    match = CARD_PATTERN.match(text, start)
    if match and _passes_luhn("".join(filter(str.isdigit, match[0]))):
        return start, match.end(), True
    return start, _find_run_end(text, start, DIGITS), False


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _match_international_phone(text: str, plus: int, number: int, _: int) -> Candidate:
    if text[number : number + 1] not in DIGITS:
        return plus, number, False
    candidate = text[number : _find_run_end(text, number, PHONE_CHARS)].rstrip(" ().-")
    return (
        plus,
        number + len(candidate),
        9 <= sum(character in DIGITS for character in candidate) <= 15,
    )


def _match_local_phone(text: str, anchor: int, anchor_end: int, _: int) -> Candidate:
    """Match a phone number by its format or a cue word, even if it has no country code or other digits follow it."""
    if match := PHONE_PATTERN.match(text, anchor):
        return anchor, match.end(), True
    if text[anchor].isalpha() and (
        start := _find_value_start(NUMBER_LABEL, text, anchor, anchor_end)
    ):
        candidate = text[start : _find_run_end(text, start, PHONE_CHARS)].rstrip(
            " ().-"
        )
        return (
            start,
            start + len(candidate),
            9 <= sum(character in DIGITS for character in candidate) <= 15,
        )
    return anchor, max(anchor_end, _find_run_end(text, anchor, DIGITS)), False


def _match_personal_url(text: str, colon: int, host: int, consumed: int) -> Candidate:
    if not (scheme := _match_before_anchor(URL_SCHEME, text, colon, consumed)):
        return colon, host, False
    address = text[host : _find_run_end(text, host, URL_CHARS)].rstrip(".,;:!?")
    return scheme.start(), host + len(address), bool(PERSONAL_URL.search(address))


def _match_street_address(
    text: str, cue: int, cue_end: int, consumed: int
) -> Candidate:
    """Match a capitalized street name and house number, plus any trailing unit, postcode and city."""
    for matcher in (
        _match_number_name_street,
        _match_name_street_number,
        _match_street_name_number,
    ):
        if bounds := matcher(text, cue, cue_end, consumed):
            return bounds[0], ADDRESS_SUFFIX.match(text, bounds[1]).end(), True
    return consumed, consumed, False


def _match_number_name_street(
    text: str, cue: int, cue_end: int, consumed: int
) -> tuple[int, int] | None:
    if (
        text[cue:cue_end].title() not in STREET_WORDS
        or text[cue_end : cue_end + 1].isalpha()
    ):
        return None
    match = _match_before_anchor(HOUSE_NUMBER_AND_STREET, text, cue, consumed)
    return match and (match.start(), cue_end)


def _match_name_street_number(
    text: str, cue: int, cue_end: int, consumed: int
) -> tuple[int, int] | None:
    if text[cue:cue_end].lower() not in STREET_SUFFIXES or not (
        house_number := HOUSE_AFTER.match(text, cue_end)
    ):
        return None
    street_name = _match_before_anchor(STREET_NAME_BEFORE, text, cue, consumed)
    return street_name and (street_name.start(), house_number.end())


def _match_street_name_number(
    text: str, cue: int, cue_end: int, consumed: int
) -> tuple[int, int] | None:
    if text[cue:cue_end].lower() not in STREET_PREFIXES or not (
        end := _find_value_start(STREET_NAME_AFTER, text, cue, cue_end)
    ):
        return None
    if house_number := _match_before_anchor(HOUSE_BEFORE, text, cue, consumed):
        return house_number.start(), end
    house_number = HOUSE_AFTER.match(text, end)
    return house_number and (cue, house_number.end())


def _match_iban(text: str, cue: int, cue_end: int, consumed: int) -> Candidate:
    """Match an IBAN, adding groups only until the checksum passes because an uppercase word may follow it.

    Without a preceding cue word, the check digits are the anchor and the IBAN must be unspaced or in groups of four.
    """
    if text[cue] in DIGITS:
        start = (
            cue - 2 if cue - 2 >= consumed and IBAN_START.match(text, cue - 2) else None
        )
        cue_end = _find_run_end(text, cue, DIGITS)
    else:
        start = _find_value_start(NUMBER_LABEL, text, cue, cue_end)
    if start is not None:
        groups, _ = _scan_groups(text, start, UPPERCASE_ALPHANUMERIC, " ", most=9)
        for num_groups in range(1, len(groups) + 1):
            number = "".join(groups[:num_groups])
            if (
                15 <= len(number) <= 34
                and number[:2].isalpha()
                and _passes_mod_97(number)
            ):
                return start, start + len(number) + num_groups - 1, True
    return cue, cue_end, False


def _passes_mod_97(number: str) -> bool:
    return (
        int("".join(str(int(character, 36)) for character in number[4:] + number[:4]))
        % 97
        == 1
    )


def _match_account_number(text: str, cue: int, cue_end: int, _: int) -> Candidate:
    if not (start := _find_value_start(NUMBER_LABEL, text, cue, cue_end)):
        return cue, cue_end, False
    groups, end = _scan_groups(text, start, DIGITS, " -")
    return start, end, 6 <= sum(map(len, groups)) <= 20


def _match_ssn(text: str, *anchor: int) -> Candidate:
    start, end, is_valid = _match_account_number(text, *anchor)
    return (
        start,
        end,
        is_valid and bool(SOCIAL_SECURITY_NUMBER.fullmatch(text, start, end)),
    )


def _match_secret(text: str, cue: int, cue_end: int, _: int) -> Candidate:
    if not (start := _find_value_start(ASSIGNMENT, text, cue, cue_end)):
        return cue, cue_end, False
    value = text[start : _find_run_end(text, start, SECRET_CHARS)].rstrip(".")
    return start, start + len(value), len(value) >= 8 and not value.isalpha()


def _match_access_key(text: str, start: int, *_: int) -> Candidate:
    end = _find_run_end(text, start, UPPERCASE_ALPHANUMERIC)
    return start, end, end - start == 20 and text[start - 1 : start] not in ALPHANUMERIC


def _match_access_token(text: str, cue: int, cue_end: int, _: int) -> Candidate:
    """Match a long token that follows "Bearer" or starts with a known service prefix."""
    start = cue_end if text[cue_end - 1] == " " else cue
    groups, end = _scan_groups(text, start, TOKEN_CHARS, "./+")
    value = "".join(groups)
    return (
        start,
        end,
        len(value) >= 20
        and not DIGITS.isdisjoint(value)
        and text[cue - 1 : cue] not in TOKEN_CHARS,
    )


def _match_private_key(text: str, start: int, cue_end: int, _: int) -> Candidate:
    pem_match = PEM_PRIVATE_KEY.match(text, cue_end)
    return start, pem_match.end() if pem_match else cue_end, bool(pem_match)


class PiiRule(NamedTuple):
    """The parser and anchors for one PII kind. Anchors inside spans of the `second_to` kind are skipped."""

    parse: Parser
    anchors: tuple[str, ...]
    second_to: str | None = None


PII_RULES = {
    "email": PiiRule(_match_email, ("@",)),
    "ip": PiiRule(_match_ipv4_address, tuple(string.digits)),
    "card": PiiRule(_match_card, tuple(string.digits)),
    "phone": PiiRule(_match_international_phone, ("+",)),
    "url": PiiRule(_match_personal_url, ("://",)),
    "street": PiiRule(
        _match_street_address, STREET_WORDS + STREET_SUFFIXES + STREET_PREFIXES
    ),
    "iban": PiiRule(_match_iban, tuple(string.digits)),
    "account": PiiRule(
        _match_account_number, ("account", "acct", "konto", "compte", "cuenta")
    ),
    "ssn": PiiRule(_match_ssn, ("ssn", "social security")),
    "secret": PiiRule(
        _match_secret, ("password", "passwd", "secret", "token", "api_key", "apikey")
    ),
    "access_key": PiiRule(_match_access_key, ("AKIA",)),
    "ipv6": PiiRule(_match_ipv6_address, (":",)),
    "embedded_card": PiiRule(
        _match_embedded_card, tuple(string.digits), second_to="card"
    ),
    "local_phone": PiiRule(
        _match_local_phone,
        (*"+(", *string.digits, "phone", "telephone", "tel", "fax"),
        second_to="phone",
    ),
    "written_email": PiiRule(_match_extended_email, ("@", *OBFUSCATED_AT)),
    "access_token": PiiRule(_match_access_token, ("bearer ", *TOKEN_PREFIXES)),
    "private_key": PiiRule(_match_private_key, ("-----BEGIN ",)),
}


@cache
def _build_anchor_automaton() -> ahocorasick.Automaton:
    """Build an automaton that maps each anchor's common case variants to their length and candidate PII kinds."""
    automaton = ahocorasick.Automaton()
    for kind, rule in PII_RULES.items():
        for anchor in rule.anchors:
            for variant in {
                anchor,
                anchor.upper(),
                anchor.title(),
                anchor.capitalize(),
            }:
                length, kinds = automaton.get(variant, (len(variant), ()))
                automaton.add_word(variant, (length, (*kinds, kind)))
    automaton.make_automaton()
    return automaton

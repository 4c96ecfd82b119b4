"""Format-preserving pseudonyms for the personal data in a text, in built-in functions only.

A value is found by its pattern, validated, and replaced by its image under a keyed permutation of
all valid values of the same format. So a card number stays a card number with a right check digit
and a date stays a day of the calendar. Equal values get equal pseudonyms in every document, and
different values get different ones, without any lookup table, join or shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_position,
    array_repeat,
    array_union,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    date_format,
    datediff,
    dayofmonth,
    decode,
    exists,
    flatten,
    floor,
    format_string,
    left,
    lit,
    lpad,
    overlay,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_substr,
    reverse,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    unhex,
    when,
    zip_with,
)

from panelcast.llm.feistel import let, permute
from panelcast.llm.frames import with_struct_fields

Cipher = Callable[[Column, Column], Column]
"""Permutes symbols, given their radices, under the key of one format."""


def _full_match_span(match: Column) -> Column:
    return array(array(lit(1), F.length(match)))


@dataclass(frozen=True)
class PiiFormat:
    """`replace` gives the pseudonym of a value, or null if it is not valid.

    A match of `pattern` may take in its neighbours. `spans` then lists where in it a value may
    lie, as (start, length) with the likeliest first. Formats with the same name share their key.
    """

    name: str
    pattern: str
    replace: Callable[[Column, Cipher], Column]
    spans: Callable[[Column], Column] = _full_match_span


def _permute_within_ranges(
    values: Column, ranges: Callable[[Column], Column], cipher: Cipher
) -> Column:
    """Permute numbers so that each stays in its range, an array (lowest, how many)."""

    def shuffled(numbers: Column, bounds: Column) -> Column:
        symbols = zip_with(numbers, bounds, lambda number, bound: number - bound[0])
        sizes = transform(bounds, lambda bound: bound[1])
        moved = let(sizes, lambda radices: cipher(symbols, radices))
        return zip_with(moved, bounds, lambda symbol, bound: symbol + bound[0])

    return let(
        values, lambda v: let(transform(v, ranges), lambda bounds: shuffled(v, bounds))
    )


def _make_range_lookup(*ranges: range) -> Callable[[Column], Column]:
    def find(value: Column) -> Column:
        choices = (when(value < one.stop, lit([one.start, len(one)])) for one in ranges)
        return coalesce(*choices)

    return find


def _parts(value: Column, pattern: str) -> Column:
    return regexp_extract_all(value, lit(pattern), 0)


def _replace_matches(value: Column, pattern: str, parts: Column) -> Column:
    """Put `parts` in place of the matches of a pattern, and leave what lies between them."""
    pairs = zip_with(
        split(value, pattern), parts, lambda gap, part: concat_ws("", gap, part)
    )
    return array_join(pairs, "")


def _code_point_to_char(code: Column) -> Column:
    return decode(unhex(lpad(F.hex(code), 4, "0")), "UTF-16BE")


def _make_char_permuter(
    pattern: str, *alphabets: str
) -> Callable[[Column, Cipher], Column]:
    """Permutes the characters that match, each within its alphabet, such as "az"."""
    ranges = _make_range_lookup(
        *(range(ord(first), ord(last) + 1) for first, last in sorted(alphabets))
    )

    def replace(value: Column, cipher: Cipher) -> Column:
        codes = _permute_within_ranges(
            transform(_parts(value, pattern), lambda c: F.ascii(c)), ranges, cipher
        )
        return _replace_matches(value, pattern, transform(codes, _code_point_to_char))

    return replace


_permute_digits = _make_char_permuter("[0-9]", "09")
_permute_hex_digits = _make_char_permuter("[0-9a-fA-F]", "09", "af", "AF")
_permute_alphanumerics = _make_char_permuter("[0-9a-zA-Z]", "09", "az", "AZ")

# First and last letters of the alphabets of Latin, Greek, Cyrillic, Armenian, Hebrew, Arabic,
# Devanagari, Thai, Georgian, Japanese, Chinese and Korean.
_ALPHABETS = (
    *"09 AZ az ÀÖ ØÞ ßö øÿ Āž ΑΡ ΣΩ άώ ЀЯ аџ ԱՖ աֆ".split(),
    *("\u05d0\u05ea", "\u0621\u063a", "\u0641\u064a"),
    *"अह กฮ აჰ Ạỹ ぁん ァン 一龥 가힣".split(),
)
_permute_any_script = _make_char_permuter(
    f"[{''.join(map('-'.join, _ALPHABETS))}]", *_ALPHABETS
)


def _preserve_affixes(
    head: str, inner: Callable[[Column, Cipher], Column], tail: str = ""
) -> Callable[[Column, Cipher], Column]:
    """Applies `inner` to what lies between a head and a tail, which show the kind of value."""
    layout = f"(?s)^({head})(.*?)({tail})$"

    def replace(value: Column, cipher: Cipher) -> Column:
        before, middle, after = (
            regexp_extract(value, layout, group) for group in (1, 2, 3)
        )
        return concat(before, let(middle, lambda text: inner(text, cipher)), after)

    return replace


def _luhn_sum(value: Column) -> Column:
    def weighted(digit: Column, place: Column) -> Column:
        product = digit.cast("int") * (place % 2 + 1)
        return product - when(product > 9, 9).otherwise(0)

    terms = transform(reverse(_parts(value, "[0-9]")), weighted)
    return aggregate(terms, lit(0), lambda total, term: total + term)


def _pseudonymize_card(value: Column, cipher: Cipher) -> Column:
    """The first digit, which names the network, stays, and the check digit is made anew."""
    body = _preserve_affixes("[0-9]", _permute_digits)(
        left(value, F.length(value) - 1), cipher
    )

    def with_check_digit(digits: Column) -> Column:
        return concat(
            digits, pmod(-_luhn_sum(concat(digits, lit("0"))), 10).cast("string")
        )

    return when(_luhn_sum(value) % 10 == 0, let(body, with_check_digit))


def _card_candidate_spans(match: Column) -> Column:
    """In a run of four-digit groups: every four that start like a card, then every further four."""
    starts = sequence(lit(1), F.length(match) - 18, lit(5))
    likely = F.filter(
        starts, lambda start: substr(match, start, lit(1)).between("3", "6")
    )
    aligned = F.filter(starts, lambda start: start % 20 == 1)
    return transform(array_union(likely, aligned), lambda start: array(start, lit(19)))


def _iban_remainder(value: Column) -> Column:
    def append(rest: Column, character: Column) -> Column:
        return concat(rest.cast("string"), conv(character, 36, 10)).cast("int") % 97

    rotated = concat(substr(value, lit(5)), left(value, lit(4)))
    return aggregate(_parts(rotated, "[0-9A-Z]"), lit(0), append)


def _pseudonymize_iban(value: Column, cipher: Cipher) -> Column:
    country = left(value, lit(2))

    def with_check_digits(account: Column) -> Column:
        check = 98 - _iban_remainder(concat(country, lit("00"), account))
        return concat(country, format_string("%02d", check), account)

    account = substr(value, lit(5))
    pseudonym = let(_permute_alphanumerics(account, cipher), with_check_digits)
    return when(with_check_digits(account) == value, pseudonym)


def _pseudonymize_ip_address(value: Column, cipher: Cipher) -> Column:
    """Each of the four numbers keeps its width and stays below 256."""
    widths = _make_range_lookup(range(10), range(10, 100), range(100, 256))
    numbers = _permute_within_ranges(
        split(value, r"\.").cast("array<long>"), widths, cipher
    )
    return array_join(numbers.cast("array<string>"), ".")


def _pseudonymize_ssn(value: Column, cipher: Cipher) -> Column:
    """Areas run from 001 to 899 without 666, groups from 01 and serials from 0001."""
    area, group, serial = (split(value, "-")[index].cast("long") for index in range(3))
    symbols = array(area - when(area > 666, 2).otherwise(1), group - 1, serial - 1)

    def written(moved: Column) -> Column:
        new_area = moved[0] + when(moved[0] >= 665, 2).otherwise(1)
        return format_string("%03d-%02d-%04d", new_area, moved[1] + 1, moved[2] + 1)

    return let(cipher(symbols, lit([898, 99, 9999])), written)


# The days from 1900 to 2099 are 17 times 4297, so a day is exactly two symbols.
_MIN_DATE = "1900-01-01"
_DAY_RADICES = (17, 4297)
# Each step of a walk ends it with a chance of at least 39 in 100.
_MAX_CYCLE_WALK_STEPS = 100
_MONTH_NAMES = (
    "January February March April May June July August September October November December"
).split()


def _pseudonymize_day(
    day: Column, cipher: Cipher, written: Callable[[Column], Column]
) -> Column:
    """The day itself is permuted, so one day stays linked however it is written.

    A day that could be taken for a month becomes another such day, and any other day does not, so
    a date shows its order exactly if it did before. The cipher is repeated until that holds.
    """
    epoch = lit(_MIN_DATE).cast("date")
    base = _DAY_RADICES[1]

    def is_early(number: Column) -> Column:
        return dayofmonth(date_add(epoch, number)) <= len(_MONTH_NAMES)

    def moved(number: Column) -> Column:
        def step(now: Column, count: Column) -> Column:
            symbols = cipher(
                array(floor(now / base), now % base), lit(list(_DAY_RADICES))
            )
            onward = let(symbols, lambda new: new[0] * base + new[1]).cast("int")
            return when(
                (count == 1) | (is_early(now) != is_early(number)), onward
            ).otherwise(now)

        new_number = aggregate(
            sequence(lit(1), lit(_MAX_CYCLE_WALK_STEPS)), number, step
        )
        return when(number.isNotNull(), let(date_add(epoch, new_number), written))

    return let(datediff(day, epoch), moved)


def _parse_date_parts(*year_month_day: Column) -> Column:
    return concat_ws("-", *year_month_day).try_cast("date")


def _pseudonymize_numeric_date(value: Column, cipher: Cipher) -> Column:
    """The orders are year-month-day, day.month.year and month/day/year.

    A date such as 31/12/1980, which can only be day/month/year, is read and written that way.
    """
    first, middle, last = (split(value, "[-./]")[index] for index in range(3))
    mark = regexp_substr(value, lit("[-./]"))
    year_first = F.length(first) == 4
    day_first = (mark == ".") | (first.cast("int") > len(_MONTH_NAMES))
    day = (
        when(year_first, _parse_date_parts(first, middle, last))
        .when(day_first, _parse_date_parts(last, middle, first))
        .otherwise(_parse_date_parts(last, first, middle))
    )

    def written(new_day: Column) -> Column:
        text = (
            when(year_first, date_format(new_day, "yyyy MM dd"))
            .when(day_first, date_format(new_day, "dd MM yyyy"))
            .otherwise(date_format(new_day, "MM dd yyyy"))
        )
        return F.replace(text, lit(" "), mark)

    return _pseudonymize_day(day, cipher, written)


def _pseudonymize_textual_date(value: Column, cipher: Cipher) -> Column:
    """5 March 1980 or March 5, 1980, each of which keeps its order."""
    month = array_position(lit(_MONTH_NAMES), regexp_substr(value, lit("[A-Za-z]+")))
    numbers = _parts(value, "[0-9]+")

    def written(new_day: Column) -> Column:
        day_first = when(value.rlike("^[0-9]"), date_format(new_day, "d MMMM yyyy"))
        return day_first.otherwise(date_format(new_day, "MMMM d, yyyy"))

    return _pseudonymize_day(
        _parse_date_parts(numbers[1], month.cast("string"), numbers[0]), cipher, written
    )


_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_YEAR = r"(?:19|20)\d\d"
_MONTH = f"(?:{'|'.join(_MONTH_NAMES)})"
_HEX_GROUP = r"(?::\p{XDigit}{1,4})"
_KEY_PREFIX = r"AKIA|ASIA|gh[opsu]_|xox[abp]-|sk_live_"
_ASSIGNMENT = r"""["']? {0,3}[:=] {0,3}["']?"""
_UNSPACED_SCRIPTS = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}"
_EMAIL_LOCAL_CHAR = rf"[\p{{L}}\p{{M}}\w.%+\-&&[^{_UNSPACED_SCRIPTS}]]"
# A whole run of such characters. In a script without spaces, a change of script starts it.
_EMAIL_LOCAL_PART = rf"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}++|(?<![{_UNSPACED_SCRIPTS}])[{_UNSPACED_SCRIPTS}]++[\d._-]*+"

# The countries whose account numbers have so many characters.
_IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
_IBAN_BY_COUNTRY = "|".join(
    rf"(?:{countries.replace(' ', '|')})\d\d(?: ?[A-Z\d]){{{length - 4}}}"
    for length, countries in _IBAN_LENGTHS.items()
)

PII_FORMATS = (
    PiiFormat(
        "email",
        rf"(?:{_EMAIL_LOCAL_PART})@(?:[\p{{L}}\d.-](?<![.@]\.))+(?<!\.)\.[A-Za-z]{{2,}}+",
        _preserve_affixes("", _permute_any_script, r"\.[A-Za-z]+"),
    ),
    PiiFormat(
        "iban",
        rf"(?=[A-Z]{{2}}\d\d)(?:{_IBAN_BY_COUNTRY}"
        r"|.{4}(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){3,7}(?: \d{1,3})?))",
        _pseudonymize_iban,
    ),
    PiiFormat("card", r"\d{13,19}|\d{4}[ -]\d{6}[ -]\d{5}", _pseudonymize_card),
    PiiFormat(
        "card",
        r"\d{4}(?:(?: \d{4}){3}(?: \d{4}(?![A-Za-z\d]|[-/]\d))*+"
        r"|(?:-\d{4}){3}(?:-\d{4}(?![A-Za-z\d]))*+)",
        _pseudonymize_card,
        _card_candidate_spans,
    ),
    PiiFormat(
        "phone",
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}"
        r"|\+\d{1,3}[ -]\d{1,4}[ -]\d{3,4}[ -]?\d{3,4}|\+[1-9]\d{9,14}",
        _preserve_affixes(r"\+\d{1,3}(?=\D)|\+\d|", _permute_digits),
    ),
    PiiFormat(
        "social_security_number",
        r"(?!000|666)[0-8]\d\d-(?!00)\d\d-(?!0000)\d{4}",
        _pseudonymize_ssn,
    ),
    PiiFormat(
        "ip_address",
        rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
        _pseudonymize_ip_address,
    ),
    # Public and link-local addresses. The first group, which says so, stays.
    PiiFormat(
        "ipv6_address",
        r"(?:[23]\p{XDigit}{3}|(?i:fe80))"
        rf"(?:{_HEX_GROUP}{{7}}|{_HEX_GROUP}{{0,5}}:{_HEX_GROUP}{{1,6}})",
        _preserve_affixes(".{4}", _permute_hex_digits),
    ),
    PiiFormat(
        "mac_address", r"\p{XDigit}{2}(?::\p{XDigit}{2}){5}", _permute_hex_digits
    ),
    PiiFormat(
        "date",
        rf"{_YEAR}(?:-\d\d-|/\d\d/)\d\d|\d\d?(?:\.\d\d?\.|/\d\d?/|-\d\d-){_YEAR}",
        _pseudonymize_numeric_date,
    ),
    PiiFormat(
        "date",
        rf"(?:\d\d? {_MONTH}|{_MONTH} \d\d?,) {_YEAR}",
        _pseudonymize_textual_date,
    ),
    PiiFormat(
        "access_key",
        rf"(?:{_KEY_PREFIX})[A-Za-z\d][A-Za-z\d-]{{15,}}+",
        _preserve_affixes(_KEY_PREFIX, _permute_alphanumerics),
    ),
    PiiFormat(
        "password",
        rf"(?i:passw(?:or)?d|secret|token|api[_-]?key){_ASSIGNMENT}(?=[\w+/-]*\d)[\w+/-]{{8,}}+",
        _preserve_affixes(rf"[\w-]+{_ASSIGNMENT}", _permute_alphanumerics),
    ),
)

# Every format needs one of these, so most texts are passed on after one cheap scan.
_PREFILTER_PATTERN = rf"[\d@]|{_KEY_PREFIX}|:\p{{XDigit}}{{2}}:"


def pseudonymize(
    documents: DataFrame,
    secret: str,
    formats: Sequence[PiiFormat] = PII_FORMATS,
    *,
    inverse: bool = False,
    text: str = "text",
) -> DataFrame:
    """Replace the personal data in `text`, and add `n_replaced` and the sorted `kinds` found.

    `inverse` with the same secret gives the original values back, unless a card's pseudonym happens
    to form another valid card with the number before it. Look-alikes that fail their validation
    stay, as does all other text, and only values that changed are counted. Only a date with a
    month's name or a single digit changes its length. The key is part of the query plan, so guard
    plans and event logs like it.

    A null text stays null and an empty one empty, both with nothing found. Long texts are
    searched whole. Every row is handled on its own, so repeated rows stay repeated, and an empty
    table stays empty. Other columns pass through, unless a new column replaces them.
    """
    if not secret:
        raise ValueError("pseudonyms need a secret")
    choices = "|".join(f"(?:{one.pattern})" for one in formats)
    anywhere = rf"(?<![A-Za-z\d])(?:{choices})(?![A-SU-Za-z\d]|T(?!\d\d:))"

    def replacement(match: Column) -> Column:
        def by_format(one: PiiFormat) -> Column:
            key = lit(hashlib.sha256(f"{one.name}:{secret}".encode()).hexdigest())
            found = _pseudonymize_match(
                match, one, lambda *number: permute(*number, key, inverse=inverse)
            )
            return when(match.rlike(f"^(?:{one.pattern})$"), found)

        return coalesce(*map(by_format, formats))

    original = col(text).cast("string")

    def rewritten(found: Column) -> Column:
        by_match = transform(
            found, lambda one: array_repeat(one["kind"], size(one["spans"]))
        )
        kinds = flatten(by_match)
        new_text = when(
            size(found) > 0, _replace_matches(original, anywhere, found["text"])
        )
        return struct(
            new_text.otherwise(original).alias(text),
            size(kinds).cast("long").alias("n_replaced"),
            sort_array(array_distinct(kinds)).alias("kinds"),
        )

    searched = when(original.rlike(_PREFILTER_PATTERN), original).otherwise("")
    matches = transform(_parts(searched, anywhere), replacement)
    return with_struct_fields(documents, let(matches, rewritten))


def _pseudonymize_match(match: Column, kind: PiiFormat, cipher: Cipher) -> Column:
    """The `kind`, the `text` of a match with its valid values replaced, and their `spans`."""

    def result(text: Column, spans: Column) -> Column:
        return struct(
            lit(kind.name).alias("kind"), text.alias("text"), spans.alias("spans")
        )

    def attempt(state: Column, span: Column) -> Column:
        start, length = span[0], span[1]
        old = substr(match, start, length)
        is_taken = exists(state["spans"], lambda done: F.abs(done[0] - start) < length)

        def put(new: Column) -> Column:
            text = overlay(state["text"], new, start, length)
            changed = result(text, array_append(state["spans"], span))
            return when(new != old, changed).otherwise(state)

        return let(
            when(~is_taken, let(old, lambda value: kind.replace(value, cipher))), put
        )

    untouched = result(match, array().cast("array<array<int>>"))
    return aggregate(kind.spans(match), untouched, attempt)

"""Replace PII with format-preserving pseudonyms, using only DataFrame functions and no shuffle.

Each value is validated, normalised, encrypted with a keyed permutation and rendered in its original format. Equal
values map to equal pseudonyms across documents and formats, distinct values never collide, and every pseudonym is valid.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_join,
    array_position,
    array_prepend,
    array_repeat,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    dayofmonth,
    element_at,
    exists,
    flatten,
    format_string,
    get,
    greatest,
    last_day,
    left,
    lit,
    lower,
    lpad,
    make_date,
    overlay,
    pmod,
    position,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    sequence,
    size,
    split,
    struct,
    substr,
    substring,
    substring_index,
    translate,
    when,
    zip_with,
)

from hazegrid.llm.columns import bind, interleave, part_spans, sanitized_text
from hazegrid.llm.feistel import Feistel

# Supported date formats, keyed by field order. Slash-separated dates are day-first only if the day is greater than 12.
_MONTHS = "January February March April May June July August September October November December".split()
_MONTH_PATTERN = "(?:{})".format("|".join([*_MONTHS, *(name[:3] for name in _MONTHS)]))
_FIRST_YEAR = 1900
_N_YEARS = 200
_YEAR = r"(?:19|20)\d\d"
_DATE_PATTERNS = {
    "ymd": rf"{_YEAR}(?:-\d\d?-|/\d\d?/)\d\d?",
    "dmy": rf"(?:\d\d?\.\d\d?\.|(?:1[3-9]|[23]\d)/\d\d?/|\d\d? {_MONTH_PATTERN} |\d\d?-{_MONTH_PATTERN}-){_YEAR}",
    "mdy": rf"(?:(?:0?\d|1[0-2])/\d\d?/|{_MONTH_PATTERN}\.? \d\d?, ){_YEAR}",
}
# Classes of days and months that are interchangeable in every format. May is separate: it is its own abbreviation.
_DAY_CLASSES = [[*range(1, 10)], [10, 11, 12], [*range(13, 32)]]
_MONTH_CLASSES = [[1, 2, 3, 4, 6, 7, 8, 9], [5], [10, 11, 12]]
_MAX_CYCLE_WALK_STEPS = (
    64  # Fewer than one key in 10^20 has a value that needs more steps
)
_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_MAILBOX = r"[\p{L}\p{M}\d._%+-]"
_DOMAIN_PART = r"[\p{L}\p{M}\d-]++"
_GROUPED_CARD_CHARS = 19  # Also the maximum length of any card format
_GROUP_CHARS = 5  # Four digits and a separator
_EXTRA_CARD_GROUP_PATTERN = rf"[ -]\d{{4}}(?!\w|\.\d|[-/]\d\d[-/]|{_MAILBOX}{{0,60}}@)"  # Must not start a date or an email
_CARD_PATTERN = rf"[2-6]\d{{3}}(?:\d{{9,15}}|(?:[ -]\d{{4}}){{3}}(?:{_EXTRA_CARD_GROUP_PATTERN})*+|[ -]\d{{6}}[ -]\d{{4,5}})"

# IBAN registry (ISO 13616) country codes by IBAN length. Only the length separates an IBAN from a trailing number.
_IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FK|FO|GL|NL|SD",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ|OM|SO|TL",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "LY|PT|ST",
    26: "IS|TR",
    27: "BI|DJ|FR|GR|IT|MC|MR|SM",
    28: "AL|AZ|BY|CY|DO|GT|HU|LB|NI|PL|SV",
    29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU|YE",
    31: "MT|SC",
    32: "LC",
    33: "RU",
}


def _grouped_iban_pattern(length: int, countries: str) -> str:
    n_groups, remainder = divmod(length - 4, 4)
    return rf"(?:{countries})\d\d(?: [A-Z\d]{{4}}){{{n_groups}}}" + (
        rf" [A-Z\d]{{{remainder}}}" if remainder else ""
    )


# Any other two-letter prefix may also start an IBAN, unless a grouped card number follows.
_FALLBACK_IBAN_PATTERN = r"[A-Z]{2}\d\d(?! [2-6]\d{3}(?: \d{4}){3})(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: \d{1,3})?)"
_IBAN_PATTERN = rf"(?=[A-Z]{{2}}\d\d)(?:{'|'.join(starmap(_grouped_iban_pattern, _IBAN_LENGTHS.items()))}|{_FALLBACK_IBAN_PATTERN})"

# Calling codes whose standard numbers have a fixed digit count, including the code. All others allow 8 to 15 digits.
_PHONE_LENGTHS = {
    10: "45|47|65",
    11: "7|27|31|33|34|40|41|48|56|61|852",
    12: "30|44|52|57|90|91|351|380|420|421",
    13: "86",
}
_PHONE_DIGIT_PATTERN = r"\)?[ .-]?\(?\d"
_NON_PHONE_PATTERN = rf"""(?x:
    \d{{4}}(?:[\ -]\d{{4}}){{3}} | \d{{4}}[\ -]\d{{6}}[\ -]\d{{4}} | \d++[./-]\d++[./-]\d | \(\d{{3}}\)
    | \d\d?[\ -]{_MONTH_PATTERN}[\ -]\d{{4}} | {_MAILBOX}{{1,64}}+@)"""
_INTERNATIONAL_PHONE_PATTERN = r"\+(?:{})".format(
    "|".join(
        rf"(?={codes})\d(?:{_PHONE_DIGIT_PATTERN}){{7}}(?:(?! {_NON_PHONE_PATTERN}){_PHONE_DIGIT_PATTERN}){{{extra_digits}}}"
        for extra_digits, codes in [
            *((length - 8, codes) for length, codes in _PHONE_LENGTHS.items()),
            ("0,7", "[2-9]"),
        ]
    )
)

# A number must not be part of a word or a longer dotted number, except that an ISO timestamp's time part may follow.
_BEFORE = r"(?=[\dA-Z+(])(?<!\w)(?<!\d\.)"
_AFTER = r"(?:(?=T\d)|(?!\w|\.\d))"


def _transform_digits(value: Column, transform: Callable[[Column], Column]) -> Column:
    """Apply `transform` to a value's digits, preserving all other characters. Return null if `transform` does."""
    transformed = bind(regexp_replace(value, r"\D", ""), transform)
    return bind(
        transformed,
        lambda digits: when(
            digits.isNotNull(), interleave(split(value, r"\d"), split(digits, ""))
        ),
    )


def _permute_after_prefix(
    prefix_length: Column, digits: Column, cipher: Feistel, tweak: Column
) -> Column:
    return concat(
        left(digits, prefix_length),
        cipher.digits(substr(digits, prefix_length + 1), tweak),
    )


def _append_luhn_digit(payload: Column) -> Column:
    def apply_weight(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    total = aggregate(
        F.transform(split(reverse(payload), ""), apply_weight),
        lit(0),
        lambda acc, x: acc + x,
    )
    return concat(payload, pmod(-total, lit(10)).cast("string"))


def _is_valid_card(value: Column) -> Column:
    def is_valid_number(digits: Column) -> Column:
        return digits.rlike("^[2-6]") & (
            _append_luhn_digit(left(digits, F.length(digits) - 1)) == digits
        )

    return bind(regexp_replace(value, r"\D", ""), is_valid_number)


def _split_card_candidates(candidate: Column) -> Column:
    """Split a run of five or more four-digit groups into segments in linear time. Other candidates are not split.

    Card numbers are the leftmost non-overlapping valid windows of four groups. Each ends a segment, which also includes
    up to three preceding groups. Every remaining group and separator is a separate segment.
    """

    def mark_card_starts(groups: Column) -> Column:
        def mark_group(group: Column, index: Column) -> Column:
            window = concat(*(get(groups, index + offset) for offset in range(4)))
            return concat_ws("", when(_is_valid_card(window), "!"), group)

        return array_join(F.transform(groups, mark_group), "")

    pattern = lit(r"(?:\d{4}[ -]){0,3}!\d{4}(?:[ -]!?\d{4}){3}|\d{4}|[ -]")
    segments = regexp_extract_all(
        bind(regexp_extract_all(candidate, lit(r"\d{4}[ -]?"), 0), mark_card_starts),
        pattern,
        0,
    )
    needs_split = candidate.rlike(r"^\d{4}(?:[ -]\d{4}){4,}+$")
    return when(
        needs_split, F.transform(segments, lambda segment: replace(segment, lit("!")))
    ).otherwise(array(candidate))


def _pseudonymise_card(value: Column, cipher: Feistel) -> Column:
    """Pseudonymise a card number, preserving the first digit (the card network) and recomputing the check digit.

    The card number is at the end of `value`. If other groups precede it, it is permuted again until none of them starts
    a valid card number (cycle walking), so that restoring detects the same four groups.
    """
    card_offset = greatest(F.length(value) - _GROUPED_CARD_CHARS, lit(0))

    def extract_card(groups: Column) -> Column:
        return substr(groups, card_offset + 1)

    def has_earlier_card(groups: Column) -> Column:
        def is_card_start(offset: Column) -> Column:
            return (offset < card_offset) & _is_valid_card(
                substr(groups, offset + 1, lit(_GROUPED_CARD_CHARS))
            )

        return exists(lit([0, _GROUP_CHARS, 2 * _GROUP_CHARS]), is_card_start)

    def permute_digits(digits: Column) -> Column:
        payload = left(digits, F.length(digits) - 1)
        tweak = concat(lit("card"), left(digits, lit(1)))
        return bind(
            _permute_after_prefix(lit(1), payload, cipher, tweak), _append_luhn_digit
        )

    def cycle_walk_step(groups: Column, iteration: Column) -> Column:
        permuted = overlay(
            groups,
            _transform_digits(extract_card(groups), permute_digits),
            card_offset + 1,
        )
        return when((iteration == 0) | has_earlier_card(groups), permuted).otherwise(
            groups
        )

    steps = sequence(lit(0), when(card_offset > 0, _MAX_CYCLE_WALK_STEPS).otherwise(0))
    return when(
        _is_valid_card(extract_card(value)), aggregate(steps, value, cycle_walk_step)
    )


def _iban_check_digits(iban: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            concat(remainder.cast("string"), conv(character, 36, 10)).cast("int") % 97
        )

    rearranged = concat(
        replace(substr(iban, lit(5)), lit(" ")), left(iban, lit(2)), lit("00")
    )
    return format_string(
        "%02d", 98 - aggregate(split(rearranged, ""), lit(0), update_remainder)
    )


def _pseudonymise_iban(value: Column, cipher: Feistel) -> Column:
    """Pseudonymise an IBAN, preserving the country code and any other letters and recomputing the check digits."""
    tweak = concat(lit("iban"), regexp_replace(value, "[^A-Z]", ""))

    def permute_digits(digits: Column) -> Column:
        return when(
            F.length(digits) > 6, _permute_after_prefix(lit(2), digits, cipher, tweak)
        )

    pseudonym = bind(
        _transform_digits(value, permute_digits),
        lambda iban: overlay(iban, _iban_check_digits(iban), 3),
    )
    return when(_iban_check_digits(value) == substring(value, 3, 2), pseudonym)


def _pseudonymise_ssn(value: Column, cipher: Feistel) -> Column:
    """Pseudonymise an SSN. Valid areas are 001 to 899 except 666, and the group and serial must be non-zero."""
    area, group, serial = (split(value, "-")[i].cast("int") for i in range(3))
    ranks = array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)

    def format_ssn(parts: Column) -> Column:
        return format_string(
            "%03d-%02d-%04d",
            parts[0] + 1 + (parts[0] >= 665).cast("int"),
            parts[1] + 1,
            parts[2] + 1,
        )

    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return when(
        is_valid,
        bind(cipher.symbols(ranks, lit([898, 99, 9999]), lit("ssn")), format_ssn),
    )


def _pseudonymise_phone(value: Column, cipher: Feistel) -> Column:
    """Permute all ten digits of a North American number. Others keep the first three, which include the country code."""
    is_international = value.rlike(r"^\+[2-9]")

    def permute_digits(digits: Column) -> Column:
        prefix_length = when(is_international, 3).otherwise(F.length(digits) - 10)
        return _permute_after_prefix(
            prefix_length,
            digits,
            cipher,
            concat_ws(
                "", lit("phone"), when(is_international, left(digits, prefix_length))
            ),
        )

    return _transform_digits(value, permute_digits)


def _pseudonymise_ip_address(value: Column, cipher: Feistel) -> Column:
    octets = cipher.symbols(split(value, r"\."), lit([256] * 4), lit("ipv4"))
    return array_join(octets.cast("array<string>"), ".")


def _pseudonymise_date(value: Column, cipher: Feistel) -> Column:
    """Pseudonymise a date, keeping month and day in their classes so that it round-trips in the original format.

    If the result is not a valid calendar date, it is permuted again (cycle walking).
    """
    field_order = coalesce(
        *(
            when(value.rlike(f"^(?:{pattern})$"), order)
            for order, pattern in _DATE_PATTERNS.items()
        )
    )
    tokens = regexp_extract_all(value, lit(r"\w+"), 0)

    def parse_token(token: Column) -> Column:
        month_number = array_position(
            lit([name[:3] for name in _MONTHS]), substring(token, 1, 3)
        )
        return (
            when(month_number > 0, month_number)
            .otherwise(token.try_cast("int"))
            .cast("int")
        )

    def is_valid_date(date: Column) -> Column:
        month_start = make_date(date[0], date[1], lit(1))
        return when(
            date[1].between(1, 12),
            date[2].between(1, dayofmonth(last_day(month_start))),
        ).otherwise(False)

    def permute_date(date: Column) -> Column:
        def permute_within_classes(classes: Column) -> Column:
            ranks = zip_with(
                classes, date, lambda members, part: array_position(members, part) - 1
            )
            tweak = concat_ws("|", lit("date"), classes[1][0], classes[2][0])
            permuted_ranks = cipher.symbols(ranks, F.transform(classes, size), tweak)
            return zip_with(
                classes, permuted_ranks, lambda members, rank: get(members, rank)
            )

        years = sequence(lit(_FIRST_YEAR), lit(_FIRST_YEAR + _N_YEARS - 1))
        all_classes = array(array(years), lit(_MONTH_CLASSES), lit(_DAY_CLASSES))
        date_classes = zip_with(
            all_classes,
            date,
            lambda classes, part: F.filter(
                classes, lambda members: array_contains(members, part)
            )[0],
        )
        return bind(date_classes, permute_within_classes)

    def cycle_walk_step(date: Column, iteration: Column) -> Column:
        return when(
            (iteration == 0) | ~is_valid_date(date), permute_date(date)
        ).otherwise(date)

    def format_date(date: Column) -> Column:
        def format_field(token: Column, field: Column) -> Column:
            number = element_at(date, position(field, lit("ymd")))
            month_name = left(
                get(lit(_MONTHS), number - 1),
                when(F.length(token) == 3, 3).otherwise(9),
            )
            return when(
                token.rlike(r"\d"), lpad(number.cast("string"), F.length(token), "0")
            ).otherwise(month_name)

        return interleave(
            split(value, r"\w+"), zip_with(tokens, split(field_order, ""), format_field)
        )

    def cycle_walk(date: Column) -> Column:
        steps = sequence(lit(0), lit(_MAX_CYCLE_WALK_STEPS))
        return when(
            is_valid_date(date),
            bind(aggregate(steps, date, cycle_walk_step), format_date),
        )

    ymd_tokens = F.transform(
        lit(list("ymd")), lambda field: element_at(tokens, position(field, field_order))
    )
    return bind(F.transform(ymd_tokens, parse_token), cycle_walk)


def _pseudonymise_email(value: Column, cipher: Feistel) -> Column:
    """Pseudonymise the local part of an email address, preserving the domain."""
    local_part = substring_index(value, "@", 1)
    domain = substring_index(value, "@", -1)
    return concat_ws(
        "@", cipher.characters(local_part, concat(lit("email"), lower(domain))), domain
    )


@dataclass(frozen=True)
class _PiiFormat:
    pattern: str
    pseudonym: Callable[
        [Column, Feistel], Column
    ]  # Returns null for a value that fails validation
    is_number: bool = True
    lead: str = ""  # Regex for an optional prefix before the value in its segment


# In priority order: if several formats match at the same position, the first takes precedence.
_PII_FORMATS = {
    "email": _PiiFormat(
        rf"(?<!{_MAILBOX}){_MAILBOX}{{1,64}}+@{_DOMAIN_PART}(?:\.{_DOMAIN_PART})++",
        _pseudonymise_email,
        False,
    ),
    "iban": _PiiFormat(_IBAN_PATTERN, _pseudonymise_iban),
    "card": _PiiFormat(_CARD_PATTERN, _pseudonymise_card, lead=r"(?:\d{4}[ -]){0,3}"),
    "ssn": _PiiFormat(r"\d{3}-\d\d-\d{4}", _pseudonymise_ssn),
    "ipv4": _PiiFormat(
        rf"{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}", _pseudonymise_ip_address
    ),
    "date": _PiiFormat("|".join(_DATE_PATTERNS.values()), _pseudonymise_date),
    "phone": _PiiFormat(
        r"\+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}"
        r"|(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}"
        f"|{_INTERNATIONAL_PHONE_PATTERN}",
        _pseudonymise_phone,
    ),
}
PII_KINDS = tuple(_PII_FORMATS)


def _replace_pii(text: Column, cipher: Feistel, kinds: Collection[str]) -> Column:
    """Return a struct of the pseudonymised `text` and the `spans` replaced, or null if there are no PII candidates."""
    formats = {kind: fmt for kind, fmt in _PII_FORMATS.items() if kind in kinds}
    patterns = [fmt.pattern for fmt in formats.values() if not fmt.is_number]
    if numeric_pattern := "|".join(
        fmt.pattern for fmt in formats.values() if fmt.is_number
    ):
        patterns.append(f"{_BEFORE}(?:{numeric_pattern}){_AFTER}")
    candidate_pattern = "|".join(patterns)

    def pseudonymise_segment(value: Column) -> Column:
        def match_format(kind: str, fmt: _PiiFormat) -> Column:
            detection = struct(
                lit(kind).alias("kind"), fmt.pseudonym(value, cipher).alias("pseudonym")
            )
            return when(value.rlike(f"^{fmt.lead}(?:{fmt.pattern})$"), detection)

        def build_replacement(detection: Column) -> Column:
            kind = when(detection["pseudonym"] != value, detection["kind"])
            return struct(
                kind.alias("kind"),
                coalesce(detection["pseudonym"], value).alias("value"),
            )

        return bind(
            coalesce(*(match_format(kind, fmt) for kind, fmt in formats.items())),
            build_replacement,
        )

    def rebuild_text(replacements: Column, gaps: Column) -> Column:
        def label_span(kind: Column, span: Column) -> Column:
            start = greatest(
                span["start"], when(kind == "card", span["end"] - _GROUPED_CARD_CHARS)
            )
            fields = struct(
                kind.alias("kind"), start.alias("start"), span["end"].alias("end")
            )
            return when(kind.isNotNull(), fields)

        spans = zip_with(
            replacements["kind"], part_spans(gaps, replacements["value"]), label_span
        )
        return struct(
            interleave(gaps, replacements["value"]).alias("text"),
            array_compact(spans).alias("spans"),
        )

    def build_segment_gaps(gap: Column, segments: Column) -> Column:
        return array_prepend(
            array_repeat(lit(""), coalesce(array_size(segments), lit(1)) - 1), gap
        )

    def replace_candidates(candidates: Column) -> Column:
        replacements = F.transform(flatten(candidates), pseudonymise_segment)
        gaps = flatten(
            zip_with(split(text, candidate_pattern), candidates, build_segment_gaps)
        )
        return when(
            size(candidates) > 0,
            bind(replacements, lambda r: bind(gaps, lambda g: rebuild_text(r, g))),
        )

    matches = regexp_extract_all(text, lit(candidate_pattern), 0)
    return when(
        text.rlike(r"[\d@]"),
        bind(F.transform(matches, _split_card_candidates), replace_candidates),
    )


def pseudonymise(
    docs: DataFrame, key: str, kinds: Collection[str] = PII_KINDS, restore: bool = False
) -> DataFrame:
    """Return each row's `doc_id`, pseudonymised `text`, and the `spans` (`kind`, `start`, `end`) of its pseudonyms.

    Card numbers must pass the Luhn check, IBANs the mod-97 check, and dates must be valid and within 1900 to 2099.
    Matches that fail validation are left unchanged. A pseudonym never equals its original value. Dates retain the
    properties that affect their format: whether the day is below 10 or above 12, and whether the month is May or has
    two digits. For countries without a fixed phone number length, a match also consumes trailing plain numbers, but
    never another PII value.

    Null text stays null and has no spans. With `restore`, the same key recovers the original text. A digest of the key
    appears in the query plan, so protect query plans and event logs as you would the key.
    """
    if not kinds or not set(kinds) <= set(PII_KINDS):
        raise ValueError(f"kinds must be some of {PII_KINDS}.")
    replaced = _replace_pii(col("whole"), Feistel(key, restore), kinds)
    texts = docs.select("doc_id", "text", sanitized_text().alias("whole"))
    return texts.select("doc_id", "text", replaced.alias("new")).select(
        "doc_id",
        coalesce("new.text", "text").alias("text"),
        coalesce("new.spans", array()).alias("spans"),
    )

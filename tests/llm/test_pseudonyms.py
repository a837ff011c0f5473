"""Test PII pseudonymisation. All personal data is synthetic."""

import datetime
import ipaddress
import random
import re
from collections import Counter
from hashlib import sha256

import pytest

from hazegrid.llm import queries
from hazegrid.llm.pseudonyms import PII_KINDS, pseudonymise
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_native_plan,
    make_documents,
    collect_row_counts,
)

FORMAT_VARIANTS = {
    "card": ["4111111111111111", "4111 1111 1111 1111", "4111-1111-1111-1111"],
    "iban": ["GB82WEST12345698765432", "GB82 WEST 1234 5698 7654 32"],
    "ssn": ["219-09-9999"],
    "phone": ["+1 (202) 555-0143", "202-555-0143", "+12025550143"],
    "ipv4": ["192.0.2.17"],
    "date": [
        "1984-02-29",
        "29.02.1984",
        "02/29/1984",
        "29 February 1984",
        "February 29, 1984",
    ],
    "email": ["zoé.b-77@example.com", "ZOÉ.B-77@example.com"],
}
NEAR_MISSES = (
    "4111111111111112, GB83WEST12345698765432, 666-12-3456, 123-00-4567, 256.1.1.1, 1.2.3.4.5, 2023-02-29, "
    "31 June 2001, 0.4111111111111111, x4111111111111111, version 2.0, @home"
)


def collect_replacements(spark, texts, key="k", **options):
    rows = (
        pseudonymise(make_documents(spark, list(enumerate(texts))), key, **options)
        .orderBy("doc_id")
        .collect()
    )
    return [
        [(span.kind, row.text[span.start : span.end]) for span in row.spans]
        for row in rows
    ]


def passes_luhn(number):
    return (
        sum(
            sum(divmod(int(digit) * (1 + pos % 2), 10))
            for pos, digit in enumerate(number[::-1])
        )
        % 10
        == 0
    )


def test_pseudonyms_are_valid_and_consistent_across_formats(spark):
    texts = [f"😀 {' or '.join(FORMAT_VARIANTS[kind])}." for kind in PII_KINDS]
    replacements = dict(zip(PII_KINDS, collect_replacements(spark, texts)))
    assert all(
        [span_kind for span_kind, _ in replacements[kind]]
        == [kind] * len(FORMAT_VARIANTS[kind])
        for kind in PII_KINDS
    )
    pseudonyms = {
        kind: [value for _, value in replacements[kind]] for kind in PII_KINDS
    }
    assert not any(
        set(pseudonyms[kind]) & set(FORMAT_VARIANTS[kind]) for kind in PII_KINDS
    )

    for kind in ("card", "iban", "ssn", "phone"):
        assert re.sub(r"\d", "0", ";".join(pseudonyms[kind])) == re.sub(
            r"\d", "0", ";".join(FORMAT_VARIANTS[kind])
        )
        assert len({re.sub(r"^\+1|\D", "", value) for value in pseudonyms[kind]}) == 1
    assert passes_luhn(pseudonyms["card"][0]) and pseudonyms["card"][0].startswith("4")
    assert (
        int(
            "".join(
                str(int(char, 36))
                for char in pseudonyms["iban"][0][4:] + pseudonyms["iban"][0][:4]
            )
        )
        % 97
        == 1
    )
    assert ipaddress.ip_address(pseudonyms["ipv4"][0]).version == 4
    date_formats = ["%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y", "%d %B %Y", "%B %d, %Y"]
    assert (
        len(set(map(datetime.datetime.strptime, pseudonyms["date"], date_formats))) == 1
    )
    assert re.fullmatch(
        r"[a-z]{2}[à-þ]\.[a-z]-\d\d@example\.com", pseudonyms["email"][0]
    )
    assert (
        pseudonyms["email"][1].lower()
        == pseudonyms["email"][0]
        != pseudonyms["email"][1]
    )

    assert all(
        a != b
        for a, b in zip(
            replacements.values(), collect_replacements(spark, texts, "other key")
        )
    )


def test_dates_are_permuted(spark):
    days = [
        str(datetime.date(1900, 1, 1) + datetime.timedelta(offset))
        for offset in range(73_049)
    ]
    replacements = collect_replacements(
        spark, [" ".join(days[part::9]) for part in range(9)], kinds=["date"]
    )
    assert (
        days[-1] == "2099-12-31"
        and sorted(value for row in replacements for _, value in row) == days
    )


def test_edge_case_rows_round_trip_and_near_misses_are_unchanged(spark):
    all_variants = " ; ".join(
        value for values in FORMAT_VARIANTS.values() for value in values
    )
    unchanged = [
        *EDGE_CASE_ROWS,
        (1, NEAR_MISSES),
        (2, "1" * 200_000),
        (3, "a." * 100_000 + "@"),
    ]
    changed = [
        (None, all_variants),
        (4, f"{LONG_TEXT} {all_variants}"),
        (5, "+44 20 7946 0018, İß😀ñ@example.org"),
    ]
    changed += [
        (6, " ".join(f"{area:03}-01-0001" for area in range(1, 900))),
        (7, "at 2024-01-31T10:00:00Z"),
    ]
    result = pseudonymise(make_documents(spark, unchanged + changed), "k")
    assert_native_plan(result)
    masked = result.collect()
    assert Counter(
        (row.doc_id, row.text) for row in masked if not row.spans
    ) == Counter(unchanged)
    assert not {row.text for row in masked} & {text for _, text in changed}
    restored = pseudonymise(
        make_documents(spark, [(row.doc_id, row.text) for row in masked]),
        "k",
        restore=True,
    )
    assert collect_row_counts(restored, "doc_id", "text") == Counter(
        unchanged + changed
    )


def test_accepts_empty_input_and_rejects_invalid_arguments(spark):
    docs = make_documents(spark, [])
    assert pseudonymise(docs, "k", ["ssn"]).isEmpty()
    with pytest.raises(ValueError, match="key"):
        pseudonymise(docs, "")
    with pytest.raises(ValueError, match="kinds"):
        pseudonymise(docs, "k", ["shoe size"])


def test_all_pii_in_corpus_is_replaced(spark, medium_dir):
    with pytest.warns(UserWarning, match="anyone can undo"):
        masked = {
            row.doc_id: row
            for row in queries.pseudonymised_documents(spark, medium_dir).collect()
        }
    n_values = 0
    for doc_id, text in (
        spark.read.parquet(f"{medium_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    ):
        values = re.findall(
            r"(?<![\w.])[\w.]+@\w+\.\w+|\(\d{3}\) \d{3}-\d{4}|\b\d+\.\d+\.\d+\.\d+",
            text,
        )
        values += filter(passes_luhn, re.findall(r"\b[2-6]\d{15}\b", text))
        assert masked[doc_id].n_replaced == len(values) and not any(
            value in masked[doc_id].text for value in values
        )
        assert values or masked[doc_id].text == text
        n_values += len(values)
    assert n_values > 20


def test_day_first_dates_map_to_day_first_dates(spark):
    days = (
        datetime.date(2019, 1, 1) + datetime.timedelta(offset) for offset in range(731)
    )
    dates = [f"{day:%d/%m/%Y}" for day in days if day.day > 12]
    masked = [
        value
        for _, value in collect_replacements(spark, [" ".join(dates)], kinds=["date"])[
            0
        ]
    ]
    assert (
        len(set(masked)) == len(dates)
        and sum(old == new for old, new in zip(dates, masked)) <= 1
    )
    assert all(
        datetime.datetime.strptime(value, "%d/%m/%Y").day > 12 for value in masked
    )
    assert [
        value
        for _, value in collect_replacements(
            spark, [" ".join(masked)], kinds=["date"], restore=True
        )[0]
    ] == dates


def test_pii_is_detected_regardless_of_format_or_adjacent_text(spark):
    iban = "BE68 5390 0754 7034"
    texts = [
        iban,
        f"{iban} 100 EUR",
        f"{iban} 2024",
        f"{iban} BANK",
        "2020-12-25",
        "2020/12/25",
        "31/02/2020",
    ]
    masked = pseudonymise(make_documents(spark, list(enumerate(texts))), "a key")
    masked_iban, *suffixed, dash_date, slash_date, invalid_date = (
        row.text for row in sorted(masked.collect())
    )
    assert masked_iban != iban and suffixed == [
        f"{masked_iban} 100 EUR",
        f"{masked_iban} 2024",
        f"{masked_iban} BANK",
    ]
    assert (
        dash_date == slash_date.replace("/", "-") != "2020-12-25"
        and invalid_date == "31/02/2020"
    )


def test_card_is_detected_within_five_digit_groups(spark):
    card = "4539 1488 0343 6467"
    suffixes = ["2024", "2024-01-31", "2024@example.com", card]
    texts = [card, *suffixes, *(f"{card} {suffix}" for suffix in suffixes)]
    texts += [f"{prefix} {card} 12/29" for prefix in range(2000, 2100)]
    masked = [
        row.text
        for row in sorted(
            pseudonymise(make_documents(spark, list(enumerate(texts))), "k").collect()
        )
    ]
    assert not any(card in text for text in masked)
    assert masked[5:9] == [f"{masked[0]} {suffix}" for suffix in masked[1:5]]
    # One prefix in ten passes the Luhn check with the card's leading groups, and one in ten with its pseudonym's.
    assert (
        sum(
            text == original.replace(card, masked[0])
            for original, text in zip(texts[9:], masked[9:])
        )
        >= 80
    )
    restored = pseudonymise(
        make_documents(spark, list(enumerate(masked))), "k", restore=True
    )
    assert [row.text for row in sorted(restored.collect())] == texts


def find_card_positions(groups):
    """Return the start indices of the leftmost non-overlapping four-group windows that are valid card numbers."""
    positions = []
    for pos in range(len(groups) - 3):
        number = "".join(groups[pos : pos + 4])
        if (
            number[0] in "23456"
            and passes_luhn(number)
            and (not positions or pos >= positions[-1] + 4)
        ):
            positions.append(pos)
    return positions


def test_card_detection_matches_brute_force_for_any_run_length(spark):
    rng = random.Random(0)
    card = ["4539", "1488", "0343", "6467"]

    def make_digit_groups(count):
        return [str(rng.randrange(2000, 7000)) for _ in range(count)]

    runs = [
        make_digit_groups(before) + card + make_digit_groups(after)
        for before in range(12)
        for after in range(6)
    ]
    runs += [card * 3, make_digit_groups(20_000) + card]
    texts = [rng.choice(" -").join(run) for run in runs]
    masked = sorted(
        pseudonymise(make_documents(spark, list(enumerate(texts))), "k").collect()
    )
    for run, row in zip(runs, masked, strict=True):
        assert "".join(card) not in re.sub(r"\D", "", row.text)
        assert row.spans == [
            ("card", 5 * pos, 5 * pos + 19) for pos in find_card_positions(run)
        ]
    restored = pseudonymise(
        make_documents(spark, [(row.doc_id, row.text) for row in masked]),
        "k",
        restore=True,
    )
    assert [row.text for row in sorted(restored.collect())] == texts


def test_iban_matches_use_country_length_and_do_not_shadow_cards(spark):
    card = "4539 1488 0343 6467"
    ibans = [
        "DE89 3704 0044 0532 0130 00",
        "MT84 MALT 0110 0001 2345 MTLC AST0 01S",
        "NO93 8601 1117 947",
    ]
    texts = [
        card,
        f"FY24 {card}",
        f"PO17 {card} 123",
        *ibans,
        *(iban.replace(" ", "") for iban in ibans),
    ]
    replacements = collect_replacements(spark, texts)
    assert replacements[0] == replacements[1] == replacements[2] != []
    assert [
        [(kind, value.replace(" ", "")) for kind, value in row]
        for row in replacements[3:6]
    ] == replacements[6:]
    assert [kind for row in replacements[6:] for kind, _ in row] == ["iban"] * 3


def pseudonymise_and_restore(spark, texts):
    masked = [
        row.text
        for row in sorted(
            pseudonymise(make_documents(spark, list(enumerate(texts))), "k").collect()
        )
    ]
    restored = pseudonymise(
        make_documents(spark, list(enumerate(masked))), "k", restore=True
    )
    assert [row.text for row in sorted(restored.collect())] == texts
    return masked


def test_email_local_parts_are_pseudonymised_across_unicode_scripts(spark):
    names = [
        "张伟",
        "राम",
        "محمد",
        "김",
        "さくら",
        "𠮷",
        "Łukasz",
        "łUKASZ",
        "ǅß",
        "İı",
        "Ωμέγας",
        "a",
        "7",
    ]
    masked = pseudonymise_and_restore(
        spark, [f"to {name}@example.in" for name in names]
    )
    pseudonyms = [
        text.removeprefix("to ").removesuffix("@example.in") for text in masked
    ]
    assert all(
        old != new and len(old) == len(new) for old, new in zip(names, pseudonyms)
    )
    assert all(
        ord(a) // 128 == ord(b) // 128
        for a, b in zip("".join(names[:6]), "".join(pseudonyms[:6]))
    )
    assert pseudonyms[6].swapcase() == pseudonyms[7]


def reference_permutation(values, radices, tweak):
    def apply_feistel_rounds(rounds, sign):
        for round_num in rounds:
            parts = (
                sha256(b"k").hexdigest(),
                tweak,
                len(state),
                round_num,
                *state[1 - round_num % 2 :: 2],
            )
            seed = sha256("|".join(map(str, parts)).encode()).hexdigest()
            for i in range(round_num % 2, len(state), 2):
                state[i] = (
                    state[i]
                    + sign * int(sha256(f"{seed}|{i}".encode()).hexdigest()[:15], 16)
                ) % radices[i]

    state = list(values)
    apply_feistel_rounds(range(1, 11), 1)
    for i, radix in enumerate(radices):
        state[i] = (state[i] + 1) % radix
        if state[i]:
            break
    apply_feistel_rounds(range(10, 0, -1), -1)
    return state


def reference_digits(value, prefix_len, tweak, has_check_digit=False):
    digits = re.sub(r"\D", "", value)[: -1 if has_check_digit else None]
    permuted = reference_permutation(
        map(int, digits[prefix_len:]),
        [10] * (len(digits) - prefix_len),
        tweak + digits[:prefix_len],
    )
    digits = digits[:prefix_len] + "".join(map(str, permuted))
    new_digits = iter(
        next(filter(passes_luhn, (digits + digit for digit in "0123456789")))
        if has_check_digit
        else digits
    )
    return re.sub(r"\d", lambda _: next(new_digits), value)


def reference_date(date_format):
    months = [1, 2, 3, 4, 6, 7, 8, 9]
    ranks = reference_permutation([84, 2, 6], [200, 8, 9], "date|1|1")
    return datetime.date(1900 + ranks[0], months[ranks[1]], ranks[2] + 1).strftime(
        date_format
    )


def test_adjacent_mixed_values_match_reference_cipher(spark):
    area, group, serial = reference_permutation([218, 8, 9998], [898, 99, 9999], "ssn")
    letter, digit = reference_permutation([7, 1], [10, 26], "emailexample.com")[::-1]
    date_formats = [
        "%-m/%-d/%Y",
        "%-d.%-m.%Y",
        "%d %B %Y",
        "%-d %b %Y",
        "%B %d, %Y",
        "%b %-d, %Y",
        "%d-%b-%Y",
        "%Y-%m-%d",
    ]
    pseudonyms = {
        **{
            card: reference_digits(card, 1, "card", True)
            for card in ("4111111111111111", "3782 822463 10005")
        },
        "4539 1488 0343 6467;": reference_digits(
            "4539 1488 0343 6467;", 1, "card", True
        ),
        **{
            phone: reference_digits(phone, 3, "phone")
            for phone in ("+49 30 901820", "+33 1 23 45 67 89", "+352 47 11 22")
        },
        "+44 20 7946 0018 24 hours": reference_digits("+44 20 7946 0018", 3, "phone")
        + " 24 hours",
        **{
            phone: reference_digits(phone, 0, "phone")
            for phone in ("(202) 555-0143", "202.555.0143")
        },
        "219-09-9999": f"{area + 1 + (area >= 665):03}-{group + 1:02}-{serial + 1:04}",
        "192.0.2.17": ".".join(
            map(str, reference_permutation([192, 0, 2, 17], [256] * 4, "ipv4"))
        ),
        "7B@example.com": f"{digit}{chr(65 + letter)}@example.com",
        **{
            datetime.date(1984, 3, 7).strftime(fmt): reference_date(fmt)
            for fmt in date_formats
        },
        "and": "and",
    }
    samples = [
        random.Random(seed).choices(list(pseudonyms), k=12) for seed in range(250)
    ]
    assert pseudonymise_and_restore(
        spark, [" ".join(values) for values in samples]
    ) == [" ".join(map(pseudonyms.get, values)) for values in samples]

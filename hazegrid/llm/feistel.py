"""Keyed permutations of small domains as column expressions, using a Feistel network (Black and Rogaway, 2002)."""

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_min,
    array_repeat,
    coalesce,
    concat_ws,
    conv,
    decode,
    get,
    length,
    lit,
    lpad,
    pmod,
    position,
    sequence,
    sha2,
    signum,
    size,
    split,
    substr,
    substring,
    transform,
    unhex,
    upper,
    when,
    zip_with,
)

from hazegrid.llm.columns import bind

_N_ROUNDS = 10

# Each character is replaced by one from the same alphabet, preserving case.
_ALPHABETS = (
    "0123456789",
    "abcdefghijklmnopqrstuvwxyz",
    "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ",
    "αβγδεζηθικλμνξοπρστυφχψω",
    "абвгдежзийклмнопрстуфхцчшщъыьэюя",
)
_BLOCK_SIZE = 128  # code points per block; other letters and marks are replaced within their block and category


def _fold_case(character: Column) -> Column:
    """Lowercase a character if the conversion round-trips; otherwise return it unchanged."""
    lower = F.lower(character)
    return when((upper(lower) == character) & (length(lower) == 1), lower).otherwise(
        character
    )


def _character_category(character: Column) -> Column:
    has_uppercase = (upper(character) != character) & (
        _fold_case(upper(character)) == character
    )
    return when(
        (_fold_case(character) == character)
        & ~lit("".join(_ALPHABETS)).contains(character),
        when(character.rlike(r"\p{M}"), 0).when(
            character.rlike(r"\p{L}"), 1 + has_uppercase.cast("int")
        ),
    )


def _get_alphabet(character: Column) -> Column:
    """Return a case-folded character's alphabet, or just the character if it is not a letter, mark or digit."""

    def build_block_alphabet(category: Column) -> Column:
        block_start = F.ascii(character).bitwiseAND(-_BLOCK_SIZE)
        code_points = sequence(block_start, block_start + _BLOCK_SIZE - 1)
        block = transform(
            code_points, lambda code: decode(unhex(lpad(F.hex(code), 8, "0")), "UTF-32")
        )
        return when(
            category.isNotNull(),
            array_join(
                F.filter(block, lambda c: _character_category(c) == category), ""
            ),
        )

    predefined_alphabet = get(
        F.filter(lit(list(_ALPHABETS)), lambda alphabet: alphabet.contains(character)),
        0,
    )
    return coalesce(
        predefined_alphabet,
        bind(_character_category(character), build_block_alphabet),
        character,
    )


class Feistel:
    """Permutations, or their inverses, derived from a secret `key`. Each `tweak` selects an independent permutation."""

    def __init__(self, key: str, inverse: bool = False):
        if not key:
            raise ValueError("The key must not be empty.")
        self._key = hashlib.sha256(key.encode()).hexdigest()
        self._step = -1 if inverse else 1

    def symbols(self, values: Column, radices: Column, tweak: Column) -> Column:
        """Permute arrays of mixed-radix digits. There are no fixed points unless the domain has only one element.

        The Feistel halves are the even and odd positions. Each round adds offsets to one half, derived with SHA-256
        from the key and the other half, so the round can be inverted by subtracting them. An array goes through all
        rounds, is incremented by one, and then goes through the inverse rounds in reverse order.
        """

        def apply_round(state: Column, round_num: Column) -> Column:
            def is_active(pos: Column) -> Column:
                return pos % 2 == F.abs(round_num) % 2

            def shift_digit(seed: Column, value: Column, pos: Column) -> Column:
                offset = conv(
                    substring(sha2(concat_ws("|", seed, pos), 256), 1, 15), 16, 10
                ).cast("long")
                shifted = pmod(
                    value + signum(round_num).cast("int") * offset, get(radices, pos)
                )
                return when(is_active(pos), shifted.cast("int")).otherwise(value)

            other_half = F.filter(state, lambda _, pos: ~is_active(pos)).cast(
                "array<string>"
            )
            seed = sha2(
                concat_ws(
                    "|",
                    lit(self._key),
                    tweak,
                    size(state),
                    F.abs(round_num),
                    other_half,
                ),
                256,
            )
            return bind(
                seed,
                lambda bound_seed: transform(
                    state, lambda x, pos: shift_digit(bound_seed, x, pos)
                ),
            )

        def increment(state: Column) -> Column:
            def step_digit(value: Column, pos: Column) -> Column:
                return pmod(value + self._step, get(radices, pos)).cast("int")

            def propagate_carry(last_pos: Column) -> Column:
                return transform(
                    state,
                    lambda x, pos: when(pos > last_pos, x).otherwise(
                        step_digit(x, pos)
                    ),
                )

            no_carry_positions = transform(
                state, lambda x, pos: when(step_digit(x, pos) == x + self._step, pos)
            )
            return bind(array_min(no_carry_positions), propagate_carry)

        def update_state(state: Column, round_num: Column) -> Column:
            return when(round_num == 0, increment(state)).otherwise(
                apply_round(state, round_num)
            )

        round_schedule = lit([*range(1, _N_ROUNDS + 1), 0, *range(-_N_ROUNDS, 0)])
        return aggregate(round_schedule, values.cast("array<int>"), update_state)

    def digits(self, number: Column, tweak: Column) -> Column:
        """Apply the permutation to a string of decimal digits, preserving its length."""
        radices = array_repeat(lit(10), length(number))
        return array_join(
            self.symbols(split(number, ""), radices, tweak).cast("array<string>"), ""
        )

    def characters(self, word: Column, tweak: Column) -> Column:
        """Permute strings, preserving each position's alphabet. Case variants map to the same output, up to case."""
        characters = split(word, "")

        def permute(alphabets: Column) -> Column:
            indices = zip_with(
                alphabets,
                characters,
                lambda alphabet, character: position(_fold_case(character), alphabet)
                - 1,
            )
            permuted = bind(
                transform(alphabets, length),
                lambda radices: self.symbols(indices, radices, tweak),
            )
            return zip_with(
                alphabets,
                permuted,
                lambda alphabet, index: substr(alphabet, index + 1, lit(1)),
            )

        def restore_case(original: Column, replacement: Column) -> Column:
            return when(original == _fold_case(original), replacement).otherwise(
                upper(replacement)
            )

        replacements = bind(
            transform(transform(characters, _fold_case), _get_alphabet), permute
        )
        return array_join(zip_with(characters, replacements, restore_case), "")

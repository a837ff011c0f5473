"""Approximate search for a block of patterns in a batch of texts: a q-gram filter, then banded alignment.

By the q-gram lemma (Jokinen and Ukkonen, 1991), a window of n characters that aligns with at most k edits keeps at
least n + 1 - q(k + 1) of its q-grams, and these lie on k + 1 neighbouring diagonals. Bands of diagonals overlap by
half, so one of them contains the whole alignment (Rasmussen, Stoye and Myers, 2006). If a whole pattern aligns within
an error rate, so does at least one of its disjoint pieces. The filter therefore has no false negatives.
"""

import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

from hazegrid.llm.batches import (
    GOLDEN_RATIO,
    NormalizedTexts,
    fold,
    lengths_to_offsets,
    ranges,
    batch_slices,
)

_HITS_AT_ONCE = 1 << 20
_ALIGNMENT_BATCH_SIZE = 1 << 13
_PRUNE_INTERVAL_ROWS = 8
_MIN_SHARED_QGRAMS = 4
_SPACE = ord(" ")


@dataclass(frozen=True)
class MatchRule:
    """Thresholds for matching a pattern in a text. Lengths count letters, digits and one space between words.

    A pattern matches if any of the following holds:

    - The whole pattern aligns with at most `error_rate` edits per character.
    - One of its sliding windows (size `window`, step `stride`) aligns at that rate, with edits capped so that the
      lemma still guarantees four shared q-grams. A shorter pattern is a single window.
    - The text contains an exact substring of it, from any offset: `part_chars` characters, or `part_words` words
      spanning at least `min_chars`. Unrelated texts share shorter phrases by chance.

    Patterns under `min_chars` can occur within a sentence by chance, so they must match whole lines exactly. They may
    match exactly at any position if they reach `min_chars` when East Asian wide characters count twice.
    """

    window: int = 100
    stride: int = 25
    error_rate: float = 0.1
    q: int = 8
    min_chars: int = 30
    part_chars: int = 55
    part_words: int = 13

    def __post_init__(self):
        if not (0 < self.stride <= self.window and 0 <= self.error_rate <= 0.25):
            raise ValueError(
                "stride must be between 1 and window, and error_rate between 0 and 0.25."
            )
        if not (
            self.q > 0 and self.q + _MIN_SHARED_QGRAMS <= self.min_chars <= self.window
        ):
            raise ValueError(
                f"q must be positive, and min_chars between q + {_MIN_SHARED_QGRAMS} and window."
            )
        if not (self.part_chars > 0 and self.part_words > 0):
            raise ValueError("part_chars and part_words must be positive.")

    def full_budget(self, length: np.ndarray | int) -> np.ndarray:
        return np.floor(length * self.error_rate + 1e-9).astype(np.int64)

    def edit_budget(self, length: np.ndarray | int) -> np.ndarray:
        return np.minimum(
            self.full_budget(length), (length + 1 - _MIN_SHARED_QGRAMS) // self.q - 1
        )

    def shared_grams(self, length: np.ndarray) -> np.ndarray:
        return length + 1 - self.q * (self.edit_budget(length) + 1)


class _QGramTable:
    """Hash table of entries, keyed by the q-gram at each entry's position in `codes`."""

    def __init__(
        self, codes: np.ndarray, q: int, positions: np.ndarray, entries: np.ndarray
    ):
        self.q = q
        self.hash_bits = max(len(positions).bit_length() + 4, 16)
        hashes = self._hashes(codes)[positions]
        self.entries = entries[np.argsort(hashes)]
        self.hash_offsets = lengths_to_offsets(
            np.bincount(hashes, minlength=1 << self.hash_bits)
        ).astype(np.int32)
        self.occupied = np.diff(self.hash_offsets) > 0

    def _hashes(self, codes: np.ndarray) -> np.ndarray:
        """Hash every q-gram in `codes`. Collisions only add candidates to verify."""
        grams = codes * GOLDEN_RATIO
        length = 1
        factor = np.array([GOLDEN_RATIO])
        while step := min(length, self.q - length):
            extended = grams[:-step] * factor
            extended += grams[step:]
            grams = extended
            length = length + step
            factor = factor * factor
        grams >>= np.uint64(64 - self.hash_bits)
        return grams.view(np.int64)

    def hits(
        self, codes: np.ndarray, overlap: int = 0
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (positions in `codes`, entries) for all q-gram hits, in batches that share `overlap` positions."""
        hashes = self._hashes(codes)
        positions = np.flatnonzero(self.occupied[hashes])
        hashes = hashes[positions]
        bucket_starts = self.hash_offsets[hashes]
        counts = self.hash_offsets[hashes + 1] - bucket_starts
        for batch in batch_slices(counts, _HITS_AT_ONCE):
            batch = slice(batch.start, batch.stop + overlap)
            yield np.repeat(positions[batch], counts[batch]), self.entries[
                ranges(bucket_starts[batch], counts[batch])
            ]


class _PhraseIndex:
    """Exact-match index of substrings of `codes`, hashed on a prefix as long as the shortest substring."""

    def __init__(self, codes: np.ndarray, starts: np.ndarray, widths: np.ndarray):
        self.codes = codes
        self.starts = starts
        self.widths = widths
        self.grams = _QGramTable(
            codes,
            int(widths.min()) if len(widths) else 1,
            starts,
            np.arange(len(starts)),
        )

    def find(self, codes: np.ndarray) -> np.ndarray:
        """Return exact matches as rows of (phrase start, phrase width, position in `codes`)."""
        matches = [np.empty((0, 3), np.int64)]
        for positions, phrases in self.grams.hits(codes):
            for batch in batch_slices(self.widths[phrases], _HITS_AT_ONCE):
                starts = self.starts[phrases[batch]]
                widths = self.widths[phrases[batch]]
                equal = self.codes[ranges(starts, widths)] == codes.take(
                    ranges(positions[batch], widths), mode="clip"
                )
                is_match = np.logical_and.reduceat(
                    equal, lengths_to_offsets(widths)[:-1]
                )
                matches.append(
                    np.column_stack([starts, widths, positions[batch]])[is_match]
                )
        return np.concatenate(matches)


def _find_best_match_end(pattern: list[int], text: list[int]) -> tuple[int, int]:
    """Return the minimum edit distance to any substring of `text`, and the first best match's end (Myers, 1999)."""
    masks = {}
    for position, code in enumerate(pattern):
        masks[code] = masks.get(code, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    v_pos = full_mask
    v_neg = 0
    edits = len(pattern)
    best = (len(pattern), 0)
    for end, code in enumerate(text, 1):
        equal = masks.get(code, 0) | v_neg
        diag_zero = (((equal & v_pos) + v_pos) ^ v_pos | equal) & full_mask
        h_pos = v_neg | full_mask ^ (diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        edits += (h_pos >> last_bit) - (h_neg >> last_bit)
        best = min(best, (edits, end))
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & full_mask
        v_neg = h_pos << 1 & diag_zero
    return best


class PatternIndex:
    """Q-gram index over the patterns' sliding windows, disjoint pieces and exact-match substrings (parts)."""

    def __init__(self, patterns: list[str], rule: MatchRule, alphabet: np.ndarray):
        self.rule, self.alphabet = rule, alphabet
        self.half_band = 1 << int(rule.edit_budget(rule.window)).bit_length()
        self.padding = max(
            self.half_band, rule.q
        )  # Exceeds any edit budget, so no window spans two texts
        normalized = fold(patterns, alphabet, self.padding)
        self.codes = normalized.codes
        self.firsts = pattern_starts = normalized.offsets[:-1] + self.padding + 1
        self.lengths = lengths = normalized.offsets[1:] - 1 - pattern_starts
        is_long = lengths >= rule.min_chars

        widths = np.minimum(lengths, rule.window)
        self.n_windows = is_long * (1 - (widths - lengths) // rule.stride)
        self.pattern = np.repeat(np.arange(len(patterns)), self.n_windows)
        window_offsets = np.minimum(
            ranges(0, self.n_windows) * rule.stride, (lengths - widths)[self.pattern]
        )
        self.starts, self.widths = (
            pattern_starts[self.pattern] + window_offsets,
            widths[self.pattern],
        )

        n_grams = is_long * (lengths - rule.q + 1)
        positions = ranges(pattern_starts, n_grams)
        self.needed = np.zeros(len(self.codes), np.int32)
        self.needed[positions] = np.repeat(rule.shared_grams(widths), n_grams)
        self.place_bits = (len(self.codes) + rule.window).bit_length()
        self.grams = [_QGramTable(self.codes, rule.q, positions, positions)]
        self._index_pieces(pattern_starts[is_long], lengths[is_long])
        self._index_parts(pattern_starts[is_long], lengths[is_long])
        self._index_short(pattern_starts[~is_long], lengths[~is_long])

    def _index_pieces(self, pattern_starts: np.ndarray, lengths: np.ndarray) -> None:
        """Split patterns evenly into pieces shorter than two windows. Reduce q where edits could alter every q-gram."""
        counts = np.maximum(lengths // self.rule.window, 1)
        piece_idx, (base, length, count) = ranges(0, counts), np.repeat(
            [pattern_starts, lengths, counts], counts, axis=1
        )
        self.piece_starts = starts = base + piece_idx * length // count
        self.piece_widths = widths = base + (piece_idx + 1) * length // count - starts
        self.piece_budgets = budgets = self.rule.full_budget(widths)
        gram_sizes = np.minimum(widths // (budgets + 1), self.rule.q)
        self.piece_needed = widths + 1 - gram_sizes * (budgets + 1)
        self.piece_at = np.searchsorted(starts, np.arange(len(self.codes)), "right") - 1
        for q in np.unique(gram_sizes[gram_sizes < self.rule.q]).tolist():
            positions = ranges(starts[gram_sizes == q], widths[gram_sizes == q] - q + 1)
            self.grams.append(_QGramTable(self.codes, q, positions, positions))

    def _index_parts(self, pattern_starts: np.ndarray, lengths: np.ndarray) -> None:
        """Index the shortest substring that qualifies as a match at each pattern position."""
        starts = ranges(pattern_starts, lengths)
        spaces = np.append(np.flatnonzero(self.codes == _SPACE), len(self.codes))
        phrase_widths = (
            spaces.take(
                np.searchsorted(spaces, starts) + self.rule.part_words - 1, mode="clip"
            )
            - starts
        )
        phrase_widths = np.minimum(
            np.maximum(phrase_widths, self.rule.min_chars), self.rule.part_chars
        )
        widths = np.where(
            self.codes[starts - 1] == _SPACE, phrase_widths, self.rule.part_chars
        )
        in_bounds = starts + widths <= np.repeat(pattern_starts + lengths, lengths)
        self.parts = _PhraseIndex(self.codes, starts[in_bounds], widths[in_bounds])

    def _index_short(self, pattern_starts: np.ndarray, lengths: np.ndarray) -> None:
        """Index short patterns for exact matching.

        Whole-line patterns include their surrounding spaces. They are bucketed by length so that one very short
        pattern doesn't shorten the hashed prefix for all of them.
        """
        wide_cumsum = lengths_to_offsets(
            [
                unicodedata.east_asian_width(chr(c)) == "W"
                for c in self.codes[ranges(pattern_starts, lengths)]
            ]
        )
        is_distinctive = (
            lengths + np.diff(wide_cumsum[lengths_to_offsets(lengths)])
            >= self.rule.min_chars
        )
        self.short_anywhere = (
            [
                _PhraseIndex(
                    self.codes, pattern_starts[is_distinctive], lengths[is_distinctive]
                )
            ]
            if is_distinctive.any()
            else []
        )
        is_line_only = ~is_distinctive & (lengths > 0)
        starts = pattern_starts[is_line_only] - 1
        widths = lengths[is_line_only] + 2
        buckets = np.log2(widths).astype(np.int64)
        self.short_lines = [
            _PhraseIndex(self.codes, starts[buckets == n], widths[buckets == n])
            for n in np.unique(buckets)
        ]

    def _pattern_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.firsts, positions, "right") - 1

    def _regions(
        self, diagonals: np.ndarray, pattern_positions: np.ndarray, phase: int
    ) -> np.ndarray:
        """Return rows of (window, band's first diagonal) that meet the lemma's bound, for the bands of one phase."""
        pos_mask = (1 << self.place_bits) - 1
        bands = ((diagonals - phase) & -(2 * self.half_band)) + phase
        hits = np.sort(bands << self.place_bits | pattern_positions)
        last_required = hits.take(
            np.arange(len(hits)) + self.needed[hits & pos_mask] - 1, mode="clip"
        )
        seeds = hits[last_required - hits <= self.rule.window - self.rule.q]

        first_window = np.searchsorted(
            self.starts + self.widths, (seeds & pos_mask) + self.rule.q
        )
        n_windows = (
            np.searchsorted(self.starts, seeds & pos_mask, "right") - first_window
        )
        min_keys = np.unique(
            np.repeat(seeds & ~pos_mask, n_windows)
            | self.starts[ranges(first_window, n_windows)]
        )
        windows = np.searchsorted(self.starts, min_keys & pos_mask)
        max_keys = min_keys + self.widths[windows] - self.rule.q
        n_shared = np.searchsorted(hits, max_keys, "right") - np.searchsorted(
            hits, min_keys
        )
        return np.column_stack([windows, min_keys >> self.place_bits])[
            n_shared >= self.needed[min_keys & pos_mask]
        ]

    def _piece_regions(
        self, diagonals: np.ndarray, pattern_positions: np.ndarray
    ) -> np.ndarray:
        """Return rows of (piece, band's first diagonal) that meet the lemma's bound. Bands span twice the budget."""
        diagonal_bits = (int(diagonals.max()) + 2 * len(self.codes)).bit_length()
        hits = np.sort(
            self.piece_at[pattern_positions] << diagonal_bits
            | diagonals + len(self.codes)
        )
        pieces = hits >> diagonal_bits
        padded_hits = np.append(hits, np.iinfo(np.int64).max)
        last_required = padded_hits.take(
            np.arange(-1, len(hits) - 1) + self.piece_needed[pieces], mode="clip"
        )
        seeds = np.unique(hits[last_required - hits <= self.piece_budgets[pieces]])
        pieces, shifted_diagonals = np.divmod(seeds, 1 << diagonal_bits)
        return np.column_stack(
            [pieces, shifted_diagonals - len(self.codes) - self.piece_budgets[pieces]]
        )

    def _align(
        self, codes: np.ndarray, regions: np.ndarray, segments: tuple, band_width: int
    ) -> Iterator[np.ndarray]:
        """Yield rows of (segment, edits, start, end) for regions whose best banded alignment is within budget.

        `segments` holds the starts, widths and edit budgets of the windows or pieces. Regions are aligned in batches,
        one pattern character at a time, and pruned once over budget. Each dynamic programming cell stores
        `edits * band_width` plus the diagonal on which its path started.
        """
        lanes = np.arange(band_width, dtype=np.int32)[:, None]
        for batch_start in range(0, len(regions), _ALIGNMENT_BATCH_SIZE):
            batch = regions[batch_start : batch_start + _ALIGNMENT_BATCH_SIZE]
            cells = np.repeat(lanes, len(batch), axis=1)
            row_offset = 0
            while len(batch):
                starts, widths, budgets = (column[batch[:, 0]] for column in segments)
                origin = starts + batch[:, 1]
                rows = (
                    row_offset + np.arange(_PRUNE_INTERVAL_ROWS + band_width)[:, None]
                )
                text = codes.take(origin + rows, mode="clip")
                for row, pattern_codes in enumerate(
                    self.codes.take(starts + rows[:_PRUNE_INTERVAL_ROWS], mode="clip")
                ):
                    next_cells = cells + np.int32(band_width) * (
                        text[row : row + band_width] != pattern_codes
                    )
                    np.minimum(
                        next_cells[:-1], cells[1:] + band_width, out=next_cells[:-1]
                    )
                    next_cells = (
                        np.minimum.accumulate(next_cells - lanes * band_width)
                        + lanes * band_width
                    )
                    cells = np.where(row_offset + row < widths, next_cells, cells)
                row_offset += _PRUNE_INTERVAL_ROWS
                edits, start_lane = np.divmod(cells.min(axis=0), band_width)
                matched = (edits <= budgets) & (widths <= row_offset)
                active = (edits <= budgets) & (widths > row_offset)
                ends = (origin + widths)[matched] + cells[:, matched].argmin(axis=0)
                yield np.column_stack(
                    [
                        batch[matched, 0],
                        edits[matched],
                        (origin + start_lane)[matched],
                        ends,
                    ]
                )
                batch, cells = batch[active], cells.compress(active, axis=1)

    def _alignments(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the `_align` results for all windows and for all pieces."""
        windows = self.starts, self.widths, self.rule.edit_budget(self.widths)
        pieces = self.piece_starts, self.piece_widths, self.piece_budgets
        piece_band = 2 * int(self.piece_budgets.max(initial=0)) + 1
        window_rows = [np.empty((0, 4), np.int64)]
        piece_rows = [np.empty((0, 4), np.int64)]
        for table in self.grams:
            for text_positions, pattern_positions in table.hits(
                codes, 2 * self.rule.window + piece_band
            ):
                diagonals = text_positions - pattern_positions
                if table.q == self.rule.q:
                    regions = np.concatenate(
                        [
                            self._regions(diagonals, pattern_positions, phase)
                            for phase in (0, self.half_band)
                        ]
                    )
                    window_rows.extend(
                        self._align(codes, regions, windows, 2 * self.half_band)
                    )
                piece_rows.extend(
                    self._align(
                        codes,
                        self._piece_regions(diagonals, pattern_positions),
                        pieces,
                        piece_band,
                    )
                )
        return np.concatenate(window_rows), np.concatenate(piece_rows)

    def _by_windows(self, normalized: NormalizedTexts, alignments: np.ndarray) -> dict:
        windows, edits, starts, ends = alignments.T
        matches = {}
        for pair, idx in _group_matches_by_pair(
            normalized, (starts + ends) // 2, self.pattern[windows]
        ):
            coverage = len(np.unique(windows[idx])) / self.n_windows[pair[1]]
            matches[pair] = (
                coverage,
                edits[idx].min(),
                starts[idx].min(),
                ends[idx].max(),
            )
        return matches

    def _as_wholes(
        self, normalized: NormalizedTexts, alignments: np.ndarray, known_matches: dict
    ) -> dict:
        """Extend piece alignments to whole patterns, skipping pairs already in `known_matches`."""
        pieces, _, starts, ends = alignments.T
        patterns = self._pattern_at(self.piece_starts[pieces])
        origins = starts - (self.piece_starts[pieces] - self.firsts[patterns])
        matches = {}
        for (text, pattern), idx in _group_matches_by_pair(
            normalized, (starts + ends) // 2, patterns
        ):
            if (text, pattern) in known_matches:
                continue
            start = self.firsts[pattern]
            length = self.lengths[pattern]
            pattern_codes = self.codes[start : start + length].tolist()
            budget = self.rule.full_budget(length)
            margin = (
                budget + 2 * self.piece_budgets.max()
            )  # A piece's best alignment may lie anywhere in its band
            candidate_starts = np.unique(origins[idx])
            for cluster in np.split(
                candidate_starts, np.flatnonzero(np.diff(candidate_starts) > length) + 1
            ):
                low = max(cluster[0] - margin, normalized.offsets[text] + self.padding)
                text_codes = normalized.codes[
                    low : min(
                        cluster[-1] + length + margin, normalized.offsets[text + 1]
                    )
                ].tolist()
                edits, end = _find_best_match_end(pattern_codes, text_codes)
                if edits <= budget:
                    _, width = _find_best_match_end(
                        pattern_codes[::-1], text_codes[:end][::-1]
                    )
                    matches[text, pattern], budget = (
                        1.0,
                        edits,
                        low + end - width,
                        low + end,
                    ), edits - 1
        return matches

    def _by_parts(self, normalized: NormalizedTexts) -> dict:
        pattern_positions, widths, starts = self.parts.find(normalized.codes).T
        matches = {}
        for pair, idx in _group_matches_by_pair(
            normalized, starts, self._pattern_at(pattern_positions)
        ):
            idx = idx[np.argsort(pattern_positions[idx])]
            running_max_end = np.maximum.accumulate(
                pattern_positions[idx] + widths[idx]
            )
            n_covered = np.minimum(
                np.diff(running_max_end, prepend=0), widths[idx]
            ).sum()
            matches[pair] = (
                n_covered / self.lengths[pair[1]],
                0,
                starts[idx].min(),
                (starts[idx] + widths[idx]).max(),
            )
        return matches

    def _short_lines(
        self, normalized: NormalizedTexts, texts: list[str]
    ) -> Iterator[np.ndarray]:
        is_boundary = (
            _line_boundary_mask(normalized, texts) if self.short_lines else None
        )
        for rows in (index.find(normalized.codes) for index in self.short_lines):
            pattern_positions, widths, starts = rows.T
            trimmed = np.column_stack([pattern_positions + 1, widths - 2, starts + 1])
            yield trimmed[is_boundary[starts] & is_boundary[starts + widths - 1]]

    def _verbatim(
        self, normalized: NormalizedTexts, matches: Iterable[np.ndarray]
    ) -> dict:
        pattern_positions, widths, starts = np.concatenate(
            [np.empty((0, 3), np.int64), *matches]
        ).T
        pairs = _group_matches_by_pair(
            normalized, starts, self._pattern_at(pattern_positions)
        )
        return {
            pair: (1.0, 0, starts[idx].min(), (starts[idx] + widths[idx]).max())
            for pair, idx in pairs
        }

    def search(self, texts: list[str]) -> dict[str, np.ndarray]:
        """Return each matching (`text`, `pattern`) pair with its `edits`, `coverage` and span in the raw text.

        Each pair reports its highest-priority match `kind`: `window`, `whole`, an exact `part`, then a short `line`.
        """
        normalized = fold(texts, self.alphabet, self.padding)
        window_rows, piece_rows = self._alignments(normalized.codes)
        window_matches = self._by_windows(normalized, window_rows)
        short_matches = self._verbatim(
            normalized, (index.find(normalized.codes) for index in self.short_anywhere)
        )
        by_kind = {
            "line": self._verbatim(normalized, self._short_lines(normalized, texts)),
            "part": self._by_parts(normalized) | short_matches,
            "whole": self._as_wholes(normalized, piece_rows, window_matches),
            "window": window_matches,
        }
        by_pair = {
            pair: (*match, kind)
            for kind, matches in by_kind.items()
            for pair, match in matches.items()
        }
        text, pattern = np.array(list(by_pair), np.int64).reshape(-1, 2).T
        edits, starts, ends = (
            np.array([match[1:4] for match in by_pair.values()], np.int64)
            .reshape(-1, 3)
            .T
        )
        origins = normalized.origins[text]
        lengths = np.array([len(raw) for raw in texts])[text]
        return {
            "text": text,
            "pattern": pattern,
            "edits": edits,
            "coverage": np.array([match[0] for match in by_pair.values()]),
            "start": np.maximum(
                normalized.sources.take(starts, mode="clip") - origins, 0
            ),
            "end": np.minimum(
                normalized.sources.take(ends - 1, mode="clip") + 1 - origins, lengths
            ),
            "kind": np.array([match[4] for match in by_pair.values()], str),
        }


def _line_boundary_mask(normalized: NormalizedTexts, texts: list[str]) -> np.ndarray:
    """Return a mask of the normalized spaces that represent a line break or the start or end of a text."""
    positions = []
    for origin, text in zip(normalized.origins, texts):
        positions += [
            origin
            - 1
            + lengths_to_offsets([len(line) for line in text.splitlines(True)]),
            [origin + len(text)],
        ]
    is_boundary = np.zeros(len(normalized.codes), bool)
    is_boundary[
        np.searchsorted(normalized.sources, np.concatenate(positions), "right") - 1
    ] = True
    return is_boundary


def _group_matches_by_pair(
    normalized: NormalizedTexts, positions: np.ndarray, patterns: np.ndarray
) -> Iterator[tuple[tuple, np.ndarray]]:
    """Yield each (text, pattern) pair with the indices of its matches. `positions` refer to the normalized texts."""
    texts = np.searchsorted(normalized.offsets, positions, "right") - 1
    order = np.lexsort([patterns, texts])
    group_starts = np.flatnonzero(
        np.diff(texts[order], prepend=-1) | np.diff(patterns[order], prepend=-1)
    )
    for idx in np.split(order, group_starts)[1:]:
        yield (int(texts[idx[0]]), int(patterns[idx[0]])), idx

"""Approximate substring search over passages: a lossless q-gram filter, then banded alignment.

By the q-gram lemma, a window of m characters that occurs with at most k edits leaves at least
m + 1 - q (k + 1) of its q-grams intact, all within k + 1 adjacent diagonals. A passage is
indexed once, and the bound is applied to each of its windows along such a band. See Rasmussen,
Stoye and Myers, "Efficient q-gram filters for finding all epsilon-matches over a given length".
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np

from firmlake.llm.arrays import lengths_to_offsets, concat_ranges, mark_run_starts

# Sentinel code point that never occurs in a passage.
GAP = 0

_MULTIPLIER = np.uint32(0x9E3779B1)
_MIN_HITS = 4
_HITS_AT_ONCE = 1 << 20
_WINDOW_BATCH_SIZE = 1 << 11
# Windows that start in the same block of this many characters are prefiltered together.
_NEIGHBOURHOOD = 32


def edit_budget(length: int, error_rate: float, q: int) -> int:
    """Return the maximum edits for a window, capped so that a few q-grams always stay intact."""
    return max(
        0, min(int(length * error_rate + 1e-9), (length + 1 - _MIN_HITS) // q - 1)
    )


def _full_passage_window(passage: np.ndarray) -> np.ndarray:
    return np.array([[0, len(passage)]])


def _slice_with_overlap(sizes: np.ndarray, overlap: int = 0) -> Iterator[slice]:
    """Return slices that batch items by total size, each extended by `overlap` items."""
    batch_starts = np.flatnonzero(
        mark_run_starts(lengths_to_offsets(sizes)[:-1] // _HITS_AT_ONCE)
    )
    return map(slice, batch_starts, np.append(batch_starts[1:], len(sizes)) + overlap)


class QGramIndex:
    """A q-gram index over one or more passages, each an array of at least `q` code points.

    `windows` returns a (start, length) row for each span of a passage that counts as a match on
    its own. No window may be shorter than `q`. By default the whole passage is the only window.
    """

    def __init__(
        self,
        passages: Sequence[np.ndarray],
        error_rate: float,
        q: int,
        windows: Callable[[np.ndarray], np.ndarray] = _full_passage_window,
    ) -> None:
        self._q = q
        self._letters = np.concatenate(passages)
        self._origins = lengths_to_offsets([len(passage) for passage in passages])
        qgram_counts = np.diff(self._origins) + 1 - q
        self._most_grams = int(qgram_counts.max())

        # Collect the windows of all passages, sorted by start offset in `_letters`.
        spans = list(map(windows, passages))
        window_counts = list(map(len, spans))
        starts, lengths = np.concatenate(spans, dtype=np.int32).T
        starts += np.repeat(self._origins[:-1].astype(np.int32), window_counts)
        by_start = np.argsort(starts, kind="stable")
        self._starts = starts[by_start]
        self._lengths = lengths[by_start]
        self._longest = int(lengths.max())
        # Edit budgets and minimum hit counts are both indexed by window length.
        self._budgets = np.array(
            [edit_budget(n, error_rate, q) for n in range(self._longest + 1)]
        )
        self._needed = np.arange(self._longest + 1) + 1 - q * (self._budgets + 1)
        self._least_needed = np.minimum.reduceat(
            self._needed[lengths], lengths_to_offsets(window_counts)[:-1]
        )
        self.most_edits = int(self._budgets.max())

        # Build a sparse hash table. Collisions only add hits, so no match is lost.
        self._bits = min(int(qgram_counts.sum()).bit_length() + 3, 32)
        passage_ids = np.repeat(np.arange(len(passages), dtype=np.int32), qgram_counts)
        offsets = concat_ranges(np.zeros_like(qgram_counts), qgram_counts).astype(
            np.int32
        )
        slots = self._slots(self._letters)[self._origins[passage_ids] + offsets]
        by_slot = np.argsort(slots)
        self._owners = passage_ids[by_slot]
        self._offsets = offsets[by_slot]
        slot_sizes = np.bincount(slots, minlength=1 << self._bits)
        self._filled = slot_sizes > 0
        self._firsts = lengths_to_offsets(slot_sizes).astype(np.int32)

    def search(self, text: np.ndarray) -> np.ndarray:
        """Return a (passage, start, end, edits) row for each band that has matching windows.

        A row spans all matching windows in its band and reports their minimum edit distance.
        Windows on opposite sides of a `GAP` are not merged. Bands overlap, so one occurrence may
        produce several rows.
        """
        matches = [np.empty((0, 4), np.int64)]
        gaps = np.flatnonzero(text == GAP)
        for passage_ids, diagonals, window_ids in self._promising_windows(text):
            lengths = self._lengths[window_ids]
            alignments = self._aligned(
                text, passage_ids, diagonals, self._starts[window_ids], lengths
            )
            rows = np.vstack([passage_ids, diagonals, alignments])
            passage, diagonal, start, end, edits = rows[
                :, rows[-1] <= self._budgets[lengths]
            ]
            segment = gaps.searchsorted((start + end) // 2)
            run_starts = np.flatnonzero(
                mark_run_starts(passage)
                | mark_run_starts(diagonal)
                | mark_run_starts(segment)
            )
            start = np.minimum.reduceat(start, run_starts)
            edits = np.minimum.reduceat(edits, run_starts)
            end = np.maximum.reduceat(end, run_starts)
            matches.append(np.stack([passage[run_starts], start, end, edits], axis=1))
        return np.concatenate(matches)

    def _slots(self, text: np.ndarray) -> np.ndarray:
        hashes = np.zeros(max(len(text) + 1 - self._q, 0), np.uint32)
        for offset in range(self._q):
            hashes += text[offset : offset + len(hashes)]
            hashes *= _MULTIPLIER
        return hashes >> np.uint32(32 - self._bits)

    def _promising_windows(self, text: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the passage ids, bands and window ids of candidates that meet the q-gram bound.

        A band is two strips of `most_edits + 1` diagonals and shares one with each adjacent band.
        It is identified by its first diagonal. A cell is a (passage, strip) pair, and each hit is
        an integer that encodes its cell and its offset in the passage.
        """
        slots = self._slots(text)
        positions = np.flatnonzero(self._filled.take(slots))
        slot_starts = self._firsts[slots[positions]]
        slot_sizes = self._firsts[slots[positions] + 1] - slot_starts
        strip_width = self.most_edits + 1
        strip_offset = self._most_grams // strip_width + 1
        num_strips = strip_offset + len(text) // strip_width + 2
        for batch in _slice_with_overlap(
            slot_sizes, overlap=self._longest + self.most_edits
        ):
            entries = concat_ranges(slot_starts[batch], slot_sizes[batch])
            offsets = self._offsets[entries]
            diagonals = np.repeat(positions[batch], slot_sizes[batch]) - offsets
            cells = (
                self._owners[entries] * np.int64(num_strips)
                + strip_offset
                + diagonals // strip_width
            )
            hits = np.sort(cells * self._most_grams + offsets)
            for bands, window_ids in self._nearby_windows(hits, num_strips):
                passage_ids, strip = np.divmod(bands, num_strips)
                diagonals = (strip - strip_offset) * strip_width
                candidates = np.flatnonzero(
                    self._may_align(text, passage_ids, diagonals, window_ids)
                )
                hit_counts = self._hits_inside(
                    hits,
                    bands[candidates],
                    passage_ids[candidates],
                    window_ids[candidates],
                )
                candidates = candidates[
                    hit_counts >= self._needed[self._lengths[window_ids[candidates]]]
                ]
                yield passage_ids[candidates], diagonals[candidates], window_ids[
                    candidates
                ]

    def _nearby_windows(
        self, hits: np.ndarray, num_strips: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each band's first cell with every window whose hit threshold the whole band meets.

        A window with no hit in that cell can be skipped because the next band covers it.
        """
        cells, offsets = np.divmod(hits, self._most_grams)
        cell_starts = np.flatnonzero(mark_run_starts(cells))
        cells = cells[cell_starts]
        cell_hits = np.diff(cell_starts, append=len(hits))
        band_hits = cell_hits + np.append(cell_hits[1:] * (np.diff(cells) == 1), 0)
        mask = band_hits >= self._least_needed[cells // num_strips]
        cells = cells[mask]
        cell_starts = cell_starts[mask]
        cell_hits = cell_hits[mask]
        band_hits = band_hits[mask]

        passage_starts = self._origins[cells // num_strips]
        min_starts = passage_starts + (
            offsets[cell_starts] + self._q - self._longest
        ).clip(0)
        max_starts = passage_starts + offsets[cell_starts + cell_hits - 1]
        lower, upper = self._starts.searchsorted(
            np.array([min_starts, max_starts + 1], np.int32)
        )
        counts = upper - lower
        for batch in _slice_with_overlap(counts):
            window_ids = concat_ranges(lower[batch], counts[batch])
            bands = cells[batch].repeat(counts[batch])
            mask = (
                band_hits[batch].repeat(counts[batch])
                >= self._needed[self._lengths[window_ids]]
            )
            yield bands[mask], window_ids[mask]

    def _hits_inside(
        self,
        hits: np.ndarray,
        bands: np.ndarray,
        passage_ids: np.ndarray,
        window_ids: np.ndarray,
    ) -> np.ndarray:
        """Count the hits within each window across both cells of its band."""
        start = (
            bands * self._most_grams
            + self._starts[window_ids]
            - self._origins[passage_ids]
        )
        qgram_counts = self._lengths[window_ids] + 1 - self._q
        return sum(
            hits.searchsorted(lower + qgram_counts) - hits.searchsorted(lower)
            for lower in (start, start + self._most_grams)
        )

    def _may_align(
        self,
        text: np.ndarray,
        passage_ids: np.ndarray,
        diagonals: np.ndarray,
        window_ids: np.ndarray,
    ) -> np.ndarray:
        """Check whether the span each window shares with its neighbours is within its edit budget.

        A common phrase makes every window around it a candidate, and this prunes them cheaply.
        """
        starts = self._starts[window_ids]
        lengths = self._lengths[window_ids]
        blocks = starts // _NEIGHBOURHOOD
        run_starts = np.flatnonzero(
            mark_run_starts(passage_ids)
            | mark_run_starts(diagonals)
            | mark_run_starts(blocks)
        )
        shared_starts = np.maximum.reduceat(starts, run_starts)
        shared_lengths = (
            np.minimum.reduceat(starts + lengths, run_starts) - shared_starts
        ).clip(0)
        edits = self._aligned(
            text,
            passage_ids[run_starts],
            diagonals[run_starts],
            shared_starts,
            shared_lengths,
        )[-1]
        return (
            edits.repeat(np.diff(run_starts, append=len(window_ids)))
            <= self._budgets[lengths]
        )

    def _aligned(
        self,
        text: np.ndarray,
        passage_ids: np.ndarray,
        diagonals: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> np.ndarray:
        """Return each span's best alignment within its band as three rows: start, end and edits."""
        text_starts = diagonals + starts - self._origins[passage_ids] - self.most_edits
        alignments = np.empty((3, len(starts)), np.int64)
        by_length = np.argsort(lengths, kind="stable")
        for batch_start in range(0, len(starts), _WINDOW_BATCH_SIZE):
            batch = by_length[batch_start : batch_start + _WINDOW_BATCH_SIZE]
            alignments[:, batch] = self._best_paths(
                text, text_starts[batch], starts[batch], lengths[batch]
            )
        return alignments

    def _best_paths(
        self,
        text: np.ndarray,
        text_starts: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> np.ndarray:
        """Align all spans to the text in one vectorised pass, each from its `text_starts` offset.

        Each dynamic programming cell stores `edits * width + starting diagonal`, so the start of
        the best path is recovered without a traceback.
        """
        width = 4 * self.most_edits + 2
        positions = text_starts + np.arange(lengths.max() + width)[:, None]
        text_chars = np.where(
            (positions >= 0) & (positions < len(text)),
            text.take(positions, mode="clip"),
            GAP,
        )
        cell_type = np.min_scalar_type(
            (self._longest + self.most_edits + 2) * width
        ).type
        cells = np.repeat(
            np.arange(width, dtype=cell_type)[:, None], len(starts), axis=1
        )
        edit_cost = cell_type(width)
        final_cells = cells.copy()
        for row in range(lengths.max()):
            passage_chars = self._letters.take(starts + row, mode="clip")
            prev_cells = cells
            cells = cells + (text_chars[row : row + width] != passage_chars) * edit_cost
            np.minimum(cells[:-1], prev_cells[1:] + edit_cost, out=cells[:-1])
            # Power-of-two steps combine to cover any run of insertions within the edit budget.
            for step in (1 << bit for bit in range(self.most_edits.bit_length())):
                np.minimum(
                    cells[step:],
                    cells[:-step] + cell_type(step * width),
                    out=cells[step:],
                )
            completed = np.flatnonzero(lengths == row + 1)
            final_cells[:, completed] = cells[:, completed]
        edits, start = np.divmod(final_cells.min(axis=0).astype(np.int64), width)
        end = (text_starts + lengths + final_cells.argmin(axis=0)).clip(max=len(text))
        return np.stack([(text_starts + start).clip(0), end, edits])

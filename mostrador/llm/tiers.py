"""Pack a pool of sequence pieces into windows of several sizes and group them into training steps.

Based on Yao et al., "Hierarchical balance packing" (2025). This module operates on lengths only.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence
from typing import NamedTuple


class Piece(NamedTuple):
    """A slice of `length` tokens from pool row `source`, starting at token offset `skipped`."""

    length: int
    source: int
    skipped: int = 0


class PackedWindow:
    def __init__(self, size: int):
        self.size = self.gap = size
        self.pieces: list[Piece] = []

    def add(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.gap -= piece.length

    def take(self, max_length: int) -> Piece:
        """Remove and return the last piece, or only its last `max_length` tokens if longer."""
        piece = self.pieces.pop()
        self.gap += piece.length
        remaining = max(piece.length - max_length, 0)
        if remaining:
            self.add(piece._replace(length=remaining))
        return Piece(piece.length - remaining, piece.source, piece.skipped + remaining)

    def attention_cost(self) -> int:
        """Return the sum of squared piece lengths, since tokens attend only within their piece."""
        return sum(piece.length**2 for piece in self.pieces)


def pack_tiers(
    lengths: Sequence[int], tiers: Sequence[int], max_padding: int
) -> list[PackedWindow]:
    """Pack all pieces into windows of the ascending sizes `tiers`; none may exceed the largest.

    Each piece is assigned to the smallest tier that fits it. From largest to smallest, each tier is
    packed, its gaps are filled with whole pieces from smaller tiers, and any remaining gaps are
    filled by splitting up its least full windows. All but one window end up exactly full, except
    that windows in the largest tier may have up to `max_padding` unused tokens.
    """
    pending = sorted(Piece(length, source) for source, length in enumerate(lengths))
    packed: list[PackedWindow] = []
    leftovers: list[Piece] = []
    for size, smaller_size in reversed(list(zip(tiers, [0, *tiers]))):
        tier_start = bisect_left(pending, (smaller_size + 1,))
        windows = _pack_best_fit_decreasing(pending[tier_start:], size)
        pending = pending[:tier_start]
        _fill_gaps(windows, pending)
        full, remaining = _consolidate_windows(
            windows, max_padding if size == tiers[-1] else 0
        )
        packed += full
        leftovers += remaining

    full, remaining = _consolidate_windows(
        _pack_best_fit_decreasing(sorted(leftovers), tiers[-1]), max_padding
    )
    last_size = tiers[bisect_left(tiers, sum(piece.length for piece in remaining))]
    return packed + full + _pack_best_fit_decreasing(sorted(remaining), last_size)


def _pack_best_fit_decreasing(
    sorted_pieces: Sequence[Piece], size: int
) -> list[PackedWindow]:
    """Place each piece, longest first, in the fullest window that has room for it.

    `sorted_pieces` must be in ascending order of length.
    """
    windows: list[PackedWindow] = []
    gaps: list[tuple[int, int]] = []
    for piece in reversed(sorted_pieces):
        best_fit = bisect_left(gaps, (piece.length,))
        if best_fit == len(gaps):
            gaps.append((size, len(windows)))
            windows.append(PackedWindow(size))
        _, index = gaps.pop(best_fit)
        windows[index].add(piece)
        insort(gaps, (windows[index].gap, index))
    return windows


def _fill_gaps(windows: list[PackedWindow], sorted_pieces: list[Piece]) -> None:
    for window in sorted(windows, key=lambda w: w.gap):
        while num_fitting := bisect_left(sorted_pieces, (window.gap + 1,)):
            window.add(sorted_pieces.pop(num_fitting - 1))


def _consolidate_windows(
    windows: list[PackedWindow], max_padding: int
) -> tuple[list[PackedWindow], list[Piece]]:
    """Fill gaps from the least full windows and return the full windows and leftover pieces."""
    full = [window for window in windows if window.gap <= max_padding]
    unfilled = sorted((w for w in windows if w.gap > max_padding), key=lambda w: w.gap)
    while len(unfilled) > 1:
        *_, receiver, donor = unfilled
        receiver.add(donor.take(receiver.gap))
        if receiver.gap <= max_padding:
            full.append(unfilled.pop(-2))
        if not donor.pieces:
            unfilled.pop()
    return full, [piece for window in unfilled for piece in window.pieces]


def group_into_steps(
    windows: Sequence[PackedWindow], num_devices: int, tokens_per_device: int
) -> Iterator[list[list[PackedWindow]]]:
    """Yield training steps, each containing one list of windows per device.

    A step uses a single window size and `tokens_per_device` tokens per device. Windows with similar
    attention cost share a step and are assigned in snake order to balance load across devices.
    The last step for each size may be incomplete.
    """
    for size in sorted({window.size for window in windows}):
        tier = sorted(
            (w for w in windows if w.size == size), key=PackedWindow.attention_cost
        )
        windows_per_step = num_devices * (tokens_per_device // size)
        for offset in range(0, len(tier), windows_per_step):
            step, stride = tier[offset : offset + windows_per_step], 2 * num_devices
            yield [
                step[rank::stride] + step[stride - 1 - rank :: stride]
                for rank in range(num_devices)
            ]

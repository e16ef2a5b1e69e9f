"""Token id compression using a range coder driven by an adaptive mixture of order-0, order-1 and order-2 models.

Ids are encoded in blocks. Each block starts from an empty model and has a checksum, so it can be decoded and verified
independently. This also lets numpy vectorize across blocks (*lanes*): each array operation advances all lanes by one id.

Block layout: the id count (2 bytes) and the CRC-32 of the ids (4 bytes), both little-endian, followed by the coder's
3-byte digits, most significant first. All arithmetic uses integers, so decoding is deterministic across platforms.
"""

import struct
import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from ratemill.llm.arrays import Ragged, run_start_mask, run_offsets

_POSITION_BITS = 12
BLOCK_IDS = 1 << _POSITION_BITS
MAX_VOCABULARY = 1 << 18
# Number of blocks coded in lockstep. Their models are updated in smaller batches that fit in the CPU cache.
LANES, _MODELLED_LANES = 1792, 32

_HEADER = "<HI"
_HEADER_BYTES = struct.calcsize(_HEADER)
# Positions where counts, predictions and weights are updated, most often early on while the model has little data.
_EPOCHS = (0, 16, 64, 256, 512, 1024, 2048, BLOCK_IDS)
_SLOTS = 4096
# Inner-loop constants are arrays because converting a Python scalar costs as much as a small array operation.
_SLOT_MIXER = np.array(1531, np.int32)
_SLOT_MASK = np.array(_SLOTS - 1, np.int32)
# These limits keep the total mass below 2 ** 24, so renormalization needs at most one digit per id.
_MAX_SEEN_MASS, _MAX_WEIGHT = 1 << 20, 7 << 20
_DIGIT_BITS = np.array(24)
_LOW_BITS = np.array(32)
_SIGN_BIT = np.array(63)
_DIGIT_MASK = int(1 << _DIGIT_BITS) - 1
_LEAST_WIDTH = np.array(1 << _LOW_BITS)
_WINDOW_BYTES = int(_DIGIT_BITS + _LOW_BITS) // 8


class DamagedBlockError(ValueError):
    """Raised when a block is malformed or its decoded ids fail checksum verification."""


def checksum(ids: np.ndarray) -> int:
    """Return the CRC-32 of the ids, serialized as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4"))


class _MixtureModel:
    """Per-lane weighted mixture of three next-id predictors, as a cumulative distribution of integer masses.

    Order 0 assigns each id seen in the block an interval (*cell*) proportional to its count, and each unseen id a small
    fixed-size cell. Orders 1 and 2 predict the id that most recently followed the previous one or two ids, and add
    their weight to its cell. The weights are the observed odds of a correct prediction, tracked separately for four
    mixing contexts: whether order 2 has seen the preceding ids, and whether the two predictions agree.

    A cell has four fields: id, start, size, and the start of the cell that order 1 predicts next.
    Arrays have one row per lane and one column per position being processed: a single position when decoding, and all
    positions up to the next model update when encoding.
    """

    def __init__(self, num_lanes: int, num_steps: int, vocabulary: int) -> None:
        self._vocabulary = vocabulary
        self._lanes = np.arange(num_lanes, dtype=np.int32)[:, None]
        self._unseen_bits = np.array(
            max(16 - (vocabulary - 1).bit_length(), 0), np.int32
        )
        self.unseen_mass = np.array(vocabulary << self._unseen_bits)
        # The table holds a default (unseen) cell for every id, followed by the cells of the ids seen in each lane.
        capacity = vocabulary + num_lanes * _epoch_ranges(num_steps)[-1][0]
        ids = np.arange(vocabulary, dtype=np.int32)
        self._cells = np.empty((capacity, 4), np.int32)
        self._cell_at = np.zeros(capacity, np.int32)
        self._set_cells(
            0, ids, ids << self._unseen_bits, 1 << self._unseen_bits, self.unseen_mass
        )
        self._cell_at[:vocabulary] = ids
        # Per-lane hash table from a pair of ids to the rank of its latest successor among the lane's sorted ids.
        self._followers, self._tables = (
            np.zeros(num_lanes * _SLOTS, np.int16),
            self._lanes * _SLOTS,
        )
        self._mass_per_id, self._zeros = np.ones_like(self._lanes), np.zeros_like(
            self._lanes
        )
        self._situations = self._lanes.astype(np.intp) * 4
        self._tallies = np.zeros(num_lanes * 16, np.int64)
        self._outcomes: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def learn(self, history: np.ndarray) -> None:
        """Update the model from `history`, which holds all ids so far, left-padded with two columns of zeros."""
        num_seen = history.shape[1] - 2
        self._first_ranks, self._cell_offsets = (
            self._vocabulary + self._lanes * num_seen,
            [self._vocabulary],
        )
        for lane_slice in _split_evenly(len(history), _MODELLED_LANES):
            self._count(lane_slice, np.ascontiguousarray(history[lane_slice]))
        self._cell_mass = self.unseen_mass + num_seen * self._mass_per_id
        self._weigh_predictions()

    def predict(
        self, prev2_ids: np.ndarray, prev_ids: np.ndarray, order1_start: np.ndarray
    ) -> np.ndarray:
        """Look up the order-2 prediction and the weights, given the order-1 prediction, and return the total mass."""
        rank = self._followers[_slots(self._tables, prev2_ids, prev_ids)].astype(
            np.int32
        )
        self._first, self._second = (
            order1_start,
            rank * self._mass_per_id + self.unseen_mass,
        )
        self._situation = _pack_two_bits(
            rank > self._zeros, order1_start == self._second
        )
        weight_indices = self._situations + self._situation.astype(np.intp)
        self._first_weight, self._second_weight = (
            self._weights[0][weight_indices],
            self._weights[1][weight_indices],
        )
        return self._cell_mass + self._first_weight + self._second_weight

    def cells_of(self, ids: np.ndarray) -> np.ndarray:
        """Return the cells for `ids`, using a shared lookup table that each lane populates and then resets."""
        id_to_cell = np.arange(self._vocabulary)
        cell_indices = ids.astype(np.intp)
        for row, (start, end) in zip(cell_indices, pairwise(self._cell_offsets)):
            seen_ids = self._cells[start:end, 0].astype(np.intp)
            id_to_cell[seen_ids] = np.arange(start, end)
            row[:] = id_to_cell[row]
            id_to_cell[seen_ids] = seen_ids
        return self._fields(cell_indices)

    def cells_at(self, point: np.ndarray) -> np.ndarray:
        """Return the cells at cumulative mass `point`, after subtracting the prediction weights below it."""
        order1_offset = (
            point - self._first - self._second_weight * (self._second < self._first)
        )
        point -= np.minimum(np.maximum(order1_offset, self._zeros), self._first_weight)
        point -= np.minimum(
            np.maximum(point - self._second, self._zeros), self._second_weight
        )
        seen_offset = point - self.unseen_mass
        rank = self._first_ranks + seen_offset // self._mass_per_id
        indices = np.where(seen_offset < self._zeros, point >> self._unseen_bits, rank)
        return self._fields(self._cell_at.take(indices, mode="clip"))

    def interval(
        self, start: np.ndarray, size: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of the given cells in the mixture, and record which predictions were correct."""
        order1_hit = self._first == start
        order2_hit = self._second == start
        self._outcomes.append((self._situation, order2_hit, order1_hit))
        size = size + self._first_weight * order1_hit + self._second_weight * order2_hit
        return (
            start
            + self._first_weight * (self._first < start)
            + self._second_weight * (self._second < start),
            size,
        )

    def _fields(self, cell_indices: np.ndarray) -> np.ndarray:
        return (
            self._cells.take(cell_indices, axis=0, mode="clip")
            .transpose(2, 0, 1)
            .copy()
        )

    def _set_cells(self, offset: int, *fields: np.ndarray) -> None:
        for column, values in enumerate(fields):
            self._cells[offset : offset + len(fields[0]), column] = values

    def _count(self, lane_slice: slice, history: np.ndarray) -> None:
        """Sort the given lanes' ids and build one cell per distinct id. An id's *rank* is the count of smaller ids."""
        num_lanes = len(history)
        num_seen = history.shape[1] - 2
        sorted_keys = np.sort(
            history[:, 2:] * BLOCK_IDS + np.arange(num_seen, dtype=np.int32)
        )
        ids = (sorted_keys >> _POSITION_BITS).ravel()
        is_run_start = run_start_mask(ids)
        is_run_start[:: max(num_seen, 1)] = True
        runs = Ragged(ids, run_offsets(is_run_start))
        counts = Ragged(
            runs.lengths,
            np.searchsorted(runs.starts, np.arange(num_lanes + 1) * num_seen),
        )
        run_indices = is_run_start.astype(np.intp).cumsum() - 1
        ranks = runs.starts - counts.owners() * num_seen

        positions = (
            (self._lanes[:num_lanes] * (num_seen + 1) + (sorted_keys & (BLOCK_IDS - 1)))
            .ravel()
            .astype(np.intp)
        )
        ranks_by_pos = np.zeros((num_lanes, num_seen + 1), np.int16)
        ranks_by_pos.ravel()[positions] = ranks.astype(np.int16)[run_indices]
        self._followers[
            _slots(self._tables[lane_slice], history[:, :-2], history[:, 1:-1])
        ] = ranks_by_pos[:, :-1].copy()
        successor_ranks = ranks_by_pos.ravel()[positions[runs.offsets[1:] - 1] + 1]

        # Good-Turing estimate: the probability of an unseen id is the fraction of ids seen exactly once.
        singletons = counts.where(counts.values == 1).lengths + 1
        seen_mass = np.minimum(
            self.unseen_mass * (num_seen + 2 - singletons) // singletons, _MAX_SEEN_MASS
        )
        self._mass_per_id[lane_slice, 0] = np.maximum(seen_mass // max(num_seen, 1), 1)
        mass_per_id = np.repeat(self._mass_per_id[lane_slice, 0], counts.lengths)
        first_cell = self._cell_offsets[-1]
        start, successor_start = (
            self.unseen_mass + rank * mass_per_id for rank in (ranks, successor_ranks)
        )
        self._set_cells(
            first_cell,
            ids[runs.starts],
            start,
            counts.values * mass_per_id,
            successor_start,
        )
        self._cell_at[self._vocabulary :][
            lane_slice.start * num_seen : lane_slice.stop * num_seen
        ] = (first_cell + run_indices)
        self._cell_offsets += (first_cell + counts.offsets[1:]).tolist()

    def _weigh_predictions(self) -> None:
        if self._outcomes:
            mixing_context, order2_hit, order1_hit = map(np.array, zip(*self._outcomes))
            outcome_bins = self._situations * 4 + (
                4 * mixing_context + _pack_two_bits(order2_hit, order1_hit)
            )
            self._tallies += np.bincount(
                outcome_bins.ravel(), minlength=len(self._tallies)
            )
            self._outcomes = []
        neither, order1_only, order2_only, both = self._tallies.reshape(
            -1, 4, 4
        ).transpose(2, 0, 1)
        weights = (
            self._cell_mass
            * np.stack([order1_only, order2_only + both])
            // (neither + 2)
        )
        self._weights = tuple(
            np.minimum(weights, _MAX_WEIGHT).astype(np.int32).reshape(2, -1)
        )


def _slots(
    table_offsets: np.ndarray, prev2_ids: np.ndarray, prev_ids: np.ndarray
) -> np.ndarray:
    return (table_offsets + ((prev2_ids * _SLOT_MIXER + prev_ids) & _SLOT_MASK)).astype(
        np.intp
    )


def _pack_two_bits(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    high = high.view(np.uint8)
    return high + high + low.view(np.uint8)


def encode_blocks(blocks: Ragged, vocabulary: int) -> list[bytes]:
    """Compress each row into a block. A row must hold 1 to `BLOCK_IDS` ids, all less than `vocabulary`."""
    if (
        not 0 < vocabulary <= MAX_VOCABULARY
        or not ((blocks.lengths > 0) & (blocks.lengths <= BLOCK_IDS)).all()
    ):
        raise ValueError(
            f"A block holds 1 to {BLOCK_IDS} ids of a vocabulary of at most {MAX_VOCABULARY}."
        )
    if blocks.values.min(initial=0) < 0 or blocks.values.max(initial=0) >= vocabulary:
        raise ValueError("An id lies outside the vocabulary.")
    batch_slices = _split_evenly(len(blocks), LANES)
    payloads = [
        payload
        for batch_slice in batch_slices
        for payload in _encode_lanes(blocks[batch_slice], vocabulary)
    ]
    return [
        struct.pack(_HEADER, len(ids), checksum(ids)) + payload
        for ids, payload in zip(blocks, payloads, strict=True)
    ]


def decode_blocks(blocks: list[bytes], vocabulary: int) -> Ragged:
    """Decode the ids of each block. Raises `DamagedBlockError` if any block is malformed or fails its checksum."""
    if any(len(block) < _HEADER_BYTES + 9 or len(block) % 3 for block in blocks):
        raise DamagedBlockError("A block is cut short.")
    headers = [struct.unpack_from(_HEADER, block) for block in blocks]
    lengths = np.array([length for length, _ in headers], np.int64)
    if not ((lengths > 0) & (lengths <= BLOCK_IDS)).all():
        raise DamagedBlockError("A block claims an impossible length.")

    decoded = Ragged.from_lengths(np.empty(lengths.sum(), np.int32), lengths)
    for batch_slice in _split_evenly(len(blocks), LANES):
        payloads = [block[_HEADER_BYTES:] for block in blocks[batch_slice]]
        ids = _decode_lanes(payloads, int(lengths[batch_slice].max()), vocabulary)
        for lane_slice in _split_evenly(len(ids), _MODELLED_LANES):
            for row, lane_ids in zip(
                decoded[batch_slice][lane_slice], ids[lane_slice].T.copy().T
            ):
                row[:] = lane_ids[: len(row)]
    if any(checksum(ids) != expected for ids, (_, expected) in zip(decoded, headers)):
        raise DamagedBlockError("A block does not match its checksum.")
    return decoded


def _split_evenly(num_blocks: int, max_size: int) -> list[slice]:
    bounds = (
        np.linspace(0, num_blocks, -(-num_blocks // max_size) + 1).round().astype(int)
    )
    return [slice(start, end) for start, end in pairwise(bounds.tolist())]


def _epoch_ranges(num_steps: int) -> list[tuple[int, int]]:
    return [
        (start, min(end, num_steps))
        for start, end in pairwise(_EPOCHS)
        if start < num_steps
    ]


def _compute_intervals(blocks: Ragged, vocabulary: int) -> np.ndarray:
    """Return the total mass, interval start and interval size for each position and lane.

    Lanes are padded to three positions past the longest lane with probability-1 events, which emit no digits.
    """
    num_steps = int(blocks.lengths.max())
    intervals = np.empty((num_steps + 3, 3, len(blocks)), np.int32)
    for lane_slice in _split_evenly(len(blocks), _MODELLED_LANES):
        ids = np.zeros((len(blocks[lane_slice]), num_steps + 2), np.int32)
        for row, lane_ids in zip(ids, blocks[lane_slice]):
            row[2 : 2 + len(lane_ids)] = lane_ids
        model = _MixtureModel(len(ids), num_steps, vocabulary)
        for epoch_start, epoch_end in _epoch_ranges(num_steps):
            model.learn(ids[:, : epoch_start + 2])
            _, cell_start, cell_size, successor_start = model.cells_of(
                ids[:, epoch_start + 2 : epoch_end + 2]
            )
            order1_start = np.hstack(
                [np.full((len(ids), 1), model.unseen_mass), successor_start[:, :-1]]
            )
            total, start, size = intervals[
                epoch_start:epoch_end, :, lane_slice
            ].transpose(1, 2, 0)
            total[:] = model.predict(
                ids[:, epoch_start:epoch_end],
                ids[:, epoch_start + 1 : epoch_end + 1],
                order1_start,
            )
            start[:], size[:] = model.interval(cell_start, cell_size)
    for lane, length in enumerate(blocks.lengths):
        intervals[length:, :, lane] = 1, 0, 1
    return intervals


def _encode_lanes(blocks: Ragged, vocabulary: int) -> Iterator[bytes]:
    intervals = _compute_intervals(blocks, vocabulary)
    # Reuse the buffer: each position's digit overwrites its total mass, which is no longer needed.
    digits = intervals[:, 0]
    is_output = np.ones((len(intervals), len(blocks)), bool)
    low = np.zeros(len(blocks), np.int64)
    width = np.full(len(blocks), _LEAST_WIDTH << _DIGIT_BITS)
    for position, interval in enumerate(intervals[:-3]):
        total, start, size = interval.astype(np.int64)
        width //= total
        low += width * start
        width *= size
        renorm_mask = -np.less(width, _LEAST_WIDTH, out=is_output[position]).astype(
            np.int64
        )
        digits[position] = top_digit = (low >> _LOW_BITS) & renorm_mask
        shift = renorm_mask & _DIGIT_BITS
        low = (low - (top_digit << _LOW_BITS)) << shift
        width = width << shift
    digits[-3:] = low >> _LOW_BITS, (low >> 8) & _DIGIT_MASK, (low & 0xFF) << 16

    for lane_slice in _split_evenly(len(blocks), _MODELLED_LANES):
        output = Ragged.from_matrix(digits[:, lane_slice].copy().T).where(
            is_output[:, lane_slice].copy().T.ravel()
        )
        yield from output.with_values(
            _propagate_carries(output.values).astype(">u4").view("V1, V3")["f1"].copy()
        ).to_bytes()


def _propagate_carries(digits: np.ndarray) -> np.ndarray:
    """Carry each digit's overflow into the previous digit. A lane's code is below 1, so carries never cross lanes."""
    while (carries := digits >> int(_DIGIT_BITS)).any():
        digits &= _DIGIT_MASK
        digits[:-1] += carries[1:]
    return digits


def _decode_lanes(payloads: list[bytes], num_steps: int, vocabulary: int) -> np.ndarray:
    """Decode all lanes in lockstep. Finished or corrupt lanes produce garbage but never index out of bounds."""
    code = np.array([[int.from_bytes(payload[:_WINDOW_BYTES])] for payload in payloads])
    remaining_digits = Ragged.from_bytes(
        [payload[_WINDOW_BYTES:] + b"\0" for payload in payloads], "V3"
    )
    digits = np.zeros(len(remaining_digits.values), ">i4")
    digits.view("V1, V3")["f1"] = remaining_digits.values
    digits = digits.astype(np.int32)
    cursors = remaining_digits.starts[:, None].copy()
    width = np.full_like(code, _LEAST_WIDTH << _DIGIT_BITS)

    model = _MixtureModel(len(payloads), num_steps, vocabulary)
    ids = np.zeros((num_steps + 2, len(payloads), 1), np.int32)
    for epoch_start, epoch_end in _epoch_ranges(num_steps):
        model.learn(ids[: epoch_start + 2, :, 0].T)
        order1_start = np.full((len(payloads), 1), model.unseen_mass)
        for position in range(epoch_start, epoch_end):
            width //= model.predict(ids[position], ids[position + 1], order1_start)
            ids[position + 2], cell_start, cell_size, order1_start = model.cells_at(
                (code // width).astype(np.int32)
            )
            start, size = model.interval(cell_start, cell_size)
            code -= width * start
            width *= size
            renorm_mask = (width - _LEAST_WIDTH) >> _SIGN_BIT
            shift = renorm_mask & _DIGIT_BITS
            code = (code << shift) | (digits.take(cursors, mode="clip") & renorm_mask)
            width = width << shift
            cursors -= renorm_mask
    return ids[2:, :, 0].T

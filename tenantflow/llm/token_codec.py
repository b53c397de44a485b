"""Word-aligned coding of token ids, after Simple-8b.

Each 64-bit word starts with a 4-bit selector that says how many ids of which
width fill the other 60 bits. Ids too wide to sit among their neighbours are
replaced by an escape mark and kept apart, in order, so that one rare id does
not thin out its whole word. Ids come in blocks of BLOCK; a directory holds
where each block's words and escapes begin, so any block can be decoded alone
and all of them side by side.

A coded payload is, in little-endian order: the number of ids (uint64), for
each block and one past the last the offsets of its words and its escapes
(uint64 pairs), the words (uint64) and the escapes (uint32).
"""

from __future__ import annotations

import numpy as np

BLOCK = 4096

#: Ids per word and bits per id, by selector, densest first.
LAYOUTS = ((60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15))

#: The widest value stands for an escaped id.
ESCAPE = (1 << 15) - 1

_COUNTS = np.array([count for count, _ in LAYOUTS])
_PAD = int(_COUNTS.max())


#: Bits of every id that is not escaped.
_WIDTHS = np.array([value.bit_length() for value in range(ESCAPE + 1)], dtype=np.uint8)


def _shifted(rows: np.ndarray, by: int) -> np.ndarray:
    """Each row moved ``by`` places to the left, with zeros behind."""
    moved = np.zeros_like(rows)
    moved[:, : rows.shape[1] - by] = rows[:, by:]
    return moved


def encode(ids: np.ndarray) -> bytes:
    """Code ids from 0 to 2**32 - 1."""
    ids = np.asarray(ids, dtype=np.uint32)
    blocks = -(-len(ids) // BLOCK)
    escaped = ids >= ESCAPE
    grid = np.zeros((blocks, BLOCK + _PAD), dtype=np.uint64)
    inline = np.zeros(blocks * BLOCK, dtype=np.uint64)
    inline[: len(ids)] = np.where(escaped, ESCAPE, ids)
    grid[:, :BLOCK] = inline.reshape(blocks, BLOCK)

    widest = {1: _WIDTHS[grid]}
    for count in (2, 4, 8, 16, 32):
        widest[count] = np.maximum(widest[count // 2], _shifted(widest[count // 2], count // 2))
    selectors = np.full((blocks, BLOCK), len(LAYOUTS) - 1, dtype=np.uint8)
    for selector in range(len(LAYOUTS) - 2, -1, -1):
        count, width = LAYOUTS[selector]
        half = 1 << (count.bit_length() - 1)
        among = np.maximum(widest[half], _shifted(widest[half], count - half))
        np.copyto(selectors, np.uint8(selector), where=among[:, :BLOCK] <= width)

    # Walk all blocks side by side; a block that is done stands still.
    sizes = np.minimum(len(ids) - np.arange(blocks) * BLOCK, BLOCK)
    step = np.zeros((blocks, BLOCK + _PAD), dtype=np.int64)
    step[:, :BLOCK] = _COUNTS[selectors]
    step[np.arange(BLOCK + _PAD) >= sizes[:, None]] = 0
    flat, row = step.reshape(-1), np.arange(blocks) * (BLOCK + _PAD)
    at, walked = row, []
    while len(at) and (ahead := flat[at]).any():
        walked.append(np.where(ahead > 0, at, -1))
        at = at + ahead
    first = np.array(walked, dtype=np.int64).reshape(len(walked), blocks).T.reshape(-1)
    first = first[first >= 0]
    block = first // (BLOCK + _PAD)

    chosen, cells = selectors[block, first % (BLOCK + _PAD)], grid.reshape(-1)
    words = chosen.astype(np.uint64) << np.uint64(60)
    for selector, (count, width) in enumerate(LAYOUTS):
        rows = np.flatnonzero(chosen == selector)
        starts, packed = first[rows], words[rows]
        for place in range(count):
            packed |= cells[starts + place] << np.uint64(place * width)
        words[rows] = packed

    edges = np.arange(blocks + 1)
    directory = np.stack([np.searchsorted(block, edges), np.searchsorted(np.flatnonzero(escaped), edges * BLOCK)], axis=1)
    return b"".join([np.array([len(ids)], dtype="<u8").tobytes(), directory.astype("<u8").tobytes(),
                     words.astype("<u8").tobytes(), ids[escaped].astype("<u4").tobytes()])


def decode(payload: bytes, first_block: int = 0, last_block: int | None = None) -> np.ndarray:
    """The ids of the blocks from ``first_block`` to before ``last_block``; all by default."""
    total = int(np.frombuffer(payload, dtype="<u8", count=1)[0])
    blocks = -(-total // BLOCK)
    last_block = blocks if last_block is None else min(last_block, blocks)
    if first_block >= last_block:
        return np.zeros(0, dtype=np.uint32)
    directory = np.frombuffer(payload, dtype="<u8", count=2 * (blocks + 1), offset=8).astype(np.int64).reshape(-1, 2)
    base = 8 + 16 * (blocks + 1)
    (word_from, escape_from), (word_to, escape_to) = directory[first_block], directory[last_block]
    words = np.frombuffer(payload, dtype="<u8", count=word_to - word_from, offset=base + 8 * word_from)
    escapes = np.frombuffer(payload, dtype="<u4", count=escape_to - escape_from,
                            offset=base + 8 * int(directory[-1, 0]) + 4 * escape_from)

    chosen = (words >> np.uint64(60)).astype(np.int64)
    counts = _COUNTS[chosen]
    words_per_block = np.diff(directory[first_block : last_block + 1, 0])
    before = np.cumsum(counts) - counts
    block = np.repeat(np.arange(last_block - first_block), words_per_block)
    place = before - before[directory[first_block:last_block, 0] - word_from][block] + block * (BLOCK + _PAD)
    grid = np.zeros((last_block - first_block) * (BLOCK + _PAD), dtype=np.uint32)
    for selector, (count, width) in enumerate(LAYOUTS):
        rows = np.flatnonzero(chosen == selector)
        for i in range(count):
            grid[place[rows] + i] = (words[rows] >> np.uint64(i * width)) & np.uint64((1 << width) - 1)
    ids = grid.reshape(-1, BLOCK + _PAD)[:, :BLOCK].reshape(-1)[: min(total, last_block * BLOCK) - first_block * BLOCK]
    ids[ids == ESCAPE] = escapes
    return ids

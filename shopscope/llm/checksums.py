"""CRC-32C checksums of many byte strings at once.

A CRC without its inversions is linear: the checksum of a string is the
exclusive or of what each byte contributes at its distance from the end.
Strings are therefore filled up in front to whole blocks, all blocks are looked
up together, and each block's result is moved to its place.
"""

from __future__ import annotations

import functools

import numpy as np

_POLYNOMIAL = 0x82F63B78
_BLOCK = 64


@functools.cache
def _byte_table() -> np.ndarray:
    """What each byte value turns an empty register into."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = (table >> 1) ^ np.where(table & 1, np.uint32(_POLYNOMIAL), np.uint32(0))
    return table


def _zero_byte(register: np.ndarray) -> np.ndarray:
    """Registers after one more byte of zeros."""
    return _byte_table()[register & 0xFF] ^ (register >> 8)


@functools.cache
def _position_tables() -> list[np.ndarray]:
    """For each position of a block, what a byte there contributes to the block's register."""
    tables = [_byte_table()]
    for _ in range(_BLOCK - 1):
        tables.append(_zero_byte(tables[-1]))
    return tables[::-1]


@functools.cache
def _move_tables(power: int) -> list[np.ndarray]:
    """Tables for each byte of a register that move it on by 2 ** ``power`` blocks of zeros."""
    bytes_of = [np.arange(256, dtype=np.uint32) << (8 * k) for k in range(4)]
    if power:
        return [_moved(_moved(x, power - 1), power - 1) for x in bytes_of]
    for _ in range(_BLOCK):
        bytes_of = [_zero_byte(x) for x in bytes_of]
    return bytes_of


def _moved(register: np.ndarray, power: int) -> np.ndarray:
    a, b, c, d = _move_tables(power)
    return a[register & 0xFF] ^ b[(register >> 8) & 0xFF] ^ c[(register >> 16) & 0xFF] ^ d[register >> 24]


@functools.cache
def _lead_in() -> np.ndarray:
    """The four bytes that fill an empty register with ones, as every CRC-32C starts."""
    register, found = 0xFFFFFFFF, []
    top = {int(x) >> 24: (i, int(x)) for i, x in enumerate(_byte_table())}
    for _ in range(4):
        byte, entry = top[register >> 24]
        register = ((register ^ entry) << 8 | byte) & 0xFFFFFFFF
    return np.frombuffer(register.to_bytes(4, "little"), dtype=np.uint8)


def crc32c(data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32C of the strings of these ``lengths`` that ``data`` (uint8) holds one after another."""
    lengths = np.asarray(lengths, dtype=np.int64)
    if not len(lengths):
        return np.zeros(0, dtype=np.uint32)
    blocks = -(-(lengths + 4) // _BLOCK)
    last = np.cumsum(blocks)
    padded = np.zeros(int(last[-1]) * _BLOCK, dtype=np.uint8)
    starts = last * _BLOCK - lengths
    padded[(starts - 4)[:, None] + np.arange(4)] = _lead_in()
    from_data = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    padded[from_data + np.arange(len(data))] = data
    padded = padded.reshape(-1, _BLOCK)
    register = np.zeros(len(padded), dtype=np.uint32)
    for position, table in enumerate(_position_tables()):
        register ^= table[padded[:, position]]
    to_end = np.repeat(last, blocks) - 1 - np.arange(len(padded))
    for power in range(int(to_end.max()).bit_length()):
        far = np.flatnonzero(to_end >> power & 1)
        register[far] = _moved(register[far], power)
    return ~np.bitwise_xor.reduceat(register, last - blocks)


def masked(crc: np.ndarray) -> np.ndarray:
    """Checksums rotated and shifted, so that a checksum of data that holds checksums stays meaningful."""
    return (crc >> 15 | crc << 17) + np.uint32(0xA282EAD8)

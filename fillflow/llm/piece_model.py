"""SentencePiece model parsing, text normalisation, BPE encoding and decoding."""

import re
import struct
from collections import defaultdict
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from itertools import groupby

import numpy as np

SPACE_MARK = "▁"

# ModelType and piece Type enum values from the SentencePiece protobuf schema.
_BPE = 2
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6

_SPACE = ord(" ")
_MARK_BYTES = SPACE_MARK.encode()
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


def _parse_protobuf_fields(message: bytes) -> defaultdict[int, list]:
    """Parse a protobuf message into lists of integers or raw bytes, keyed by field number."""
    fields, pos = defaultdict(list), 0

    def read_varint() -> int:
        nonlocal pos
        value = shift = 0
        while True:
            byte = message[pos]
            pos, value, shift = pos + 1, value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            fields[field_number].append(read_varint())
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            fields[field_number].append(message[pos : pos + size])
            pos += size
    return fields


def _get_field_value(fields: defaultdict[int, list], field_number: int, default):
    return (fields[field_number] or [default])[-1]


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub("\ufffd", data.decode(errors="surrogateescape"))


class CharacterMap:
    """A precompiled double-array trie that maps byte strings to their replacements."""

    def __init__(self, compiled_map: bytes):
        (trie_bytes,) = struct.unpack_from("<I", compiled_map)
        units = np.frombuffer(compiled_map, "<u4", trie_bytes // 4, 4).astype(np.int64)
        self._label = units & 0x800000FF
        self._has_leaf = units & 0x100 > 0
        self._offset = units >> 10 << (units >> 6 & 8)
        self._leaf_value = units & 0x7FFFFFFF
        self._replacements = compiled_map[4 + trie_bytes :]

    def _longest_matches(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Find the longest trie match at every character (vectorised). Length 0 means no match."""
        lengths, values = np.zeros((2, len(data)), np.int64)
        starts = np.flatnonzero(data & 0xC0 != 0x80)
        nodes = np.full(len(starts), self._offset[0])
        depth = 0
        padded = np.append(data, 0)
        while len(starts):
            byte = padded[starts + depth]
            nodes, depth = nodes ^ byte, depth + 1
            has_transition = (byte > 0) & (self._label[nodes] == byte)
            starts = starts[has_transition]
            nodes = nodes[has_transition]
            is_terminal = self._has_leaf[nodes]
            nodes = nodes ^ self._offset[nodes]
            lengths[starts[is_terminal]] = depth
            values[starts[is_terminal]] = self._leaf_value[nodes[is_terminal]]
        return lengths, values

    def apply(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Replace leftmost-longest matches, aligning each replacement to the start of its match.

        Returns the new bytes, their source offsets, and the offset of the first deleted match.
        """
        lengths, values = self._longest_matches(data)
        parts = []
        offset_parts = []
        cursor = 0
        first_deleted = len(data)
        for start in np.flatnonzero(lengths).tolist():
            if start >= cursor:
                replacement = self._replacements[
                    values[start] : self._replacements.index(0, values[start])
                ]
                parts += [data[cursor:start], np.frombuffer(replacement, np.uint8)]
                offset_parts += [
                    offsets[cursor:start],
                    np.full(len(replacement), start, offsets.dtype),
                ]
                cursor = start + lengths[start]
                if not replacement:
                    first_deleted = min(first_deleted, start)
        parts.append(data[cursor:])
        offset_parts.append(offsets[cursor:])
        return np.concatenate(parts), np.concatenate(offset_parts), first_deleted


@dataclass(frozen=True)
class Normalizer:
    """The text normalisation rules of a SentencePiece model."""

    character_map: CharacterMap | None
    adds_prefix: bool
    trims_spaces: bool

    def __call__(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Return the normalised bytes and their source offsets, including a final end offset."""
        data = np.frombuffer(text, np.uint8)
        offsets = np.arange(len(text) + 1, dtype=np.int32)
        offsets[:-1] = np.maximum.accumulate(offsets[:-1] * (data & 0xC0 != 0x80))
        first_deleted = len(text)
        if self.character_map:
            data, offsets, first_deleted = self.character_map.apply(data, offsets)
        if self.trims_spaces:
            is_space = data == _SPACE
            keep_mask = ~(np.append(is_space, False) & np.append(True, is_space))
            data = data[keep_mask[:-1]]
            offsets = offsets[keep_mask]
        normalized = data.tobytes()
        if self.adds_prefix and (normalized if self.trims_spaces else text):
            start = min(offsets[0], first_deleted) if self.trims_spaces else 0
            normalized = b" " + normalized
            offsets = np.append(np.int32(start), offsets)
        widths = np.where(
            np.frombuffer(normalized + b"\0", np.uint8) == _SPACE, len(_MARK_BYTES), 1
        )
        normalized = normalized.replace(b" ", _MARK_BYTES)
        offsets = offsets.repeat(widths)
        if self.trims_spaces:
            normalized = normalized.decode().rstrip(SPACE_MARK).encode()
        return normalized, offsets[: len(normalized) + 1]


class PieceModel:
    """A SentencePiece BPE model with byte fallback whose pieces never cross word boundaries."""

    def __init__(self, model_bytes: bytes):
        model = _parse_protobuf_fields(model_bytes)
        trainer_spec, normalizer_spec = (
            _parse_protobuf_fields(_get_field_value(model, field_number, b""))
            for field_number in (2, 3)
        )
        compiled_map = _get_field_value(normalizer_spec, 2, b"")
        self.normalize = Normalizer(
            CharacterMap(compiled_map) if compiled_map else None,
            adds_prefix=bool(_get_field_value(normalizer_spec, 3, True)),
            trims_spaces=bool(_get_field_value(normalizer_spec, 4, True)),
        )
        entries = [_parse_protobuf_fields(entry) for entry in model[1]]
        pieces = [_get_field_value(entry, 1, b"").decode() for entry in entries]
        scores = [
            struct.unpack("<f", _get_field_value(entry, 2, bytes(4)))[0]
            for entry in entries
        ]
        piece_types = [_get_field_value(entry, 3, _NORMAL) for entry in entries]
        requirements = {
            "byte-pair merges": _get_field_value(trainer_spec, 3, None) == _BPE,
            "byte fallback": _get_field_value(trainer_spec, 35, False),
            "leading space marks": _get_field_value(normalizer_spec, 5, True)
            and not _get_field_value(trainer_spec, 24, False),
            "pieces within words": not any(
                SPACE_MARK in p.lstrip(SPACE_MARK) for p in pieces
            ),
            "no user-defined pieces": set(piece_types)
            <= {_NORMAL, _UNKNOWN, _CONTROL, _BYTE},
            "no denormaliser": not _get_field_value(
                _parse_protobuf_fields(_get_field_value(model, 5, b"")), 2, b""
            ),
        }
        if unmet := [name for name, is_met in requirements.items() if not is_met]:
            raise ValueError(f"The model must have {', '.join(unmet)}")

        self._ids = {
            piece: id_
            for id_, piece in enumerate(pieces)
            if piece_types[id_] == _NORMAL
        }
        self._costs = {piece: -scores[id_] for piece, id_ in self._ids.items()}
        self._byte_ids = {
            int(p[1:-1], 16): i for i, p in enumerate(pieces) if piece_types[i] == _BYTE
        }
        self._opens_word = {
            id_ for piece, id_ in self._ids.items() if piece[0] == SPACE_MARK
        }

        unk_surface = _get_field_value(trainer_spec, 44, " ⁇ ".encode())
        self._surfaces = np.array(
            [unk_surface * (piece_type == _UNKNOWN) for piece_type in piece_types],
            object,
        )
        self.widths = np.ones(len(pieces), np.int64)
        for piece, id_ in self._ids.items():
            self._surfaces[id_] = piece.replace(SPACE_MARK, " ").encode()
            self.widths[id_] = len(piece.encode())
        for byte, id_ in self._byte_ids.items():
            self._surfaces[id_] = bytes([byte])

    def merge(self, word: str) -> list[int]:
        """BPE-encode a normalised word, merging the highest-scoring pair first (leftmost on ties)."""
        costs, size = self._costs, len(word)
        # Each symbol is word[start:ends[start]]. An end of 0 means it merged into its predecessor.
        ends = list(range(1, size + 2))
        prev_starts = list(range(-1, size))
        pairs = ((word[start : start + 2], start) for start in range(size - 1))
        queue = [
            (costs[pair], start, start + 2) for pair, start in pairs if pair in costs
        ]
        heapify(queue)
        while queue:
            _, start, end = heappop(queue)
            middle = ends[start]
            if not middle or ends[middle] != end:
                continue
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            if (
                start
                and (cost := costs.get(word[prev_starts[start] : end])) is not None
            ):
                heappush(queue, (cost, prev_starts[start], end))
            if end < size and (cost := costs.get(word[start : ends[end]])) is not None:
                heappush(queue, (cost, start, ends[end]))
        ids, start = [], 0
        while start < size:
            symbol, start = word[start : ends[start]], ends[start]
            if symbol in self._ids:
                ids.append(self._ids[symbol])
            else:
                ids.extend(self._byte_ids[byte] for byte in symbol.encode())
        return ids

    def decode(self, ids: np.ndarray) -> str:
        """Decode ``ids`` and strip the dummy prefix. Each invalid UTF-8 byte becomes U+FFFD."""
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self._surfaces):
            raise ValueError("An id lies outside the vocabulary")
        parts = self._surfaces[ids].tolist()
        normalizer = self.normalize
        for i, part in enumerate(
            parts if normalizer.adds_prefix or normalizer.trims_spaces else []
        ):
            if int(ids[i]) in self._opens_word:
                parts[i] = part[1:]
            if parts[i] or (part and not normalizer.trims_spaces):
                break
        # Bytes on either side of an empty piece must be decoded separately.
        runs = [parts] if all(parts) else (run for _, run in groupby(parts, bool))
        return "".join(_decode_utf8(b"".join(run)) for run in runs)

"""Exact tokenizer output for whole text columns, encoding every distinct piece once.

Tokenizers never join characters across certain places, so a text may be cut there, and the
ids of the pieces, put end to end, are the ids of the text. Word frequencies are so uneven that
most pieces of a block have been seen before; only new ones reach the tokenizer, and a Python
worker remembers them from task to task. Where the safe places are depends on the tokenizer:

* byte-level BPE splits text with a fixed pattern first, around white space and between a
  letter and a punctuation mark;
* word BPE that lower-cases and drops white space splits at the same places;
* a piece model has no pattern, but it can only join characters that stand side by side in
  some entry of its vocabulary.

Tokenizers of other kinds, texts that hold one of the tokenizer's own special tokens, and, for
byte-level BPE, texts with white space outside ASCII are encoded whole.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tariffscope.llm.words import _BASE, _INVERSE, _IS_WORD, _VALUE, _offsets, _power, mix, text_blocks

#: Pieces remembered per Python worker before it starts afresh; bounds memory, not results.
REMEMBERED_PIECES = 500_000
#: How a word BPE splits text once white space is dropped: contractions, letters, digits, the rest.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

_BYTE = np.arange(1, 257, dtype=np.uint64)
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
#: ASCII punctuation but for the apostrophe, which may begin a contraction.
_MARK = np.zeros(256, bool)
_MARK[[*range(33, 39), *range(40, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True
#: UTF-8 forms of white space beyond ASCII: U+0085, U+00A0, U+1680, U+2000-200A, 2028, 2029, 202F, 205F, 3000.
_WIDE_SPACE = r"[\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


@lru_cache(maxsize=4)
def encoder_for(path: str, special_as_text: bool = False) -> ColumnEncoder:
    """The encoder of a tokenizer file, kept with its pieces for the life of the Python worker."""
    return PieceModelEncoder(path) if path.endswith(".model") else ColumnEncoder(path, special_as_text)


class ColumnEncoder:
    """Encodes null-free Arrow text columns with a ``tokenizers`` JSON file.

    With ``special_as_text``, special tokens inside texts are ordinary text."""

    def __init__(self, path: str, special_as_text: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = special_as_text
        setup = json.loads(self.tokenizer.to_str())
        split = setup.get("pre_tokenizer") or {}
        self.special = [] if special_as_text else [t["content"] for t in setup.get("added_tokens", [])]
        byte_level = (setup.get("normalizer") is None and split.get("type") == "ByteLevel"
                      and split.get("use_regex", True) and not split.get("add_prefix_space"))
        self.words_only = _splits_words(setup.get("normalizer") or {}, split)
        self.by_piece = byte_level or self.words_only
        self.wide_space_matters = byte_level
        self.value = _VALUE if self.words_only else _BYTE
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)       # sorted piece hashes
        self.slots = np.zeros(0, np.int64)       # their positions in the pool's tables
        self.lengths = np.zeros(0, np.int64)
        self.begins = np.zeros(0, np.int64)
        self.pool = np.zeros(0, np.uint32)

    def encode(self, texts: pa.Array):
        """Yield (ids, cuts) per block of rows: text i of the block owns ids[cuts[i]:cuts[i + 1]]."""
        for first, end in text_blocks(texts):
            block = texts.slice(first, end - first)
            whole = self._needs_whole(block)
            if whole.all():
                yield self._encode_whole(block)
            elif whole.any():
                yield self._encode_mixed(block, whole)
            else:
                yield self._encode_pieces(block)

    def _needs_whole(self, block: pa.Array) -> np.ndarray:
        if not self.by_piece:
            return np.ones(len(block), bool)
        found = pa.array(np.zeros(len(block), bool))
        if self.wide_space_matters:
            found = pc.match_substring_regex(block, _WIDE_SPACE)
        for token in self.special:
            found = pc.or_(found, pc.match_substring(block, token))
        return np.asarray(found.to_numpy(zero_copy_only=False), bool)

    def _encode_whole(self, block: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        found = [np.array(e.ids, np.uint32)
                 for e in self.tokenizer.encode_batch(block.to_pylist(), add_special_tokens=False)]
        return np.concatenate(found), np.cumsum([0, *map(len, found)])

    def _encode_mixed(self, block: pa.Array, whole: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        parts: list[np.ndarray] = [np.zeros(0, np.uint32)] * len(block)
        for mask, encode in ((whole, self._encode_whole), (~whole, self._encode_pieces)):
            ids, cuts = encode(block.filter(pa.array(mask)))
            for i, row in enumerate(np.flatnonzero(mask)):
                parts[row] = ids[cuts[i]: cuts[i + 1]]
        return np.concatenate(parts), np.cumsum([0, *map(len, parts)])

    def _encode_pieces(self, block: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        offsets = _offsets(block)
        first, last = int(offsets[0]), int(offsets[-1])
        if first == last:
            return np.zeros(0, np.uint32), np.zeros(len(block) + 1, np.int64)
        data = np.frombuffer(block.buffers()[2], dtype=np.uint8)[first:last]
        cuts = offsets - first
        start, end = self._pieces(data, cuts)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.value[data] * _power(_BASE, len(data)), out=sums[1:])
        hashes = mix((sums[end] - sums[start]) * _power(_INVERSE, len(data))[start] + (end - start).astype(np.uint64))
        unique, where, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        slot = self._look_up(unique, data, start[where], end[where])[inverse]
        lengths = self.lengths[slot]
        total = np.zeros(len(slot) + 1, np.int64)
        np.cumsum(lengths, out=total[1:])
        take = np.repeat(self.begins[slot] - total[:-1], lengths) + np.arange(total[-1])
        return self.pool[take], total[np.searchsorted(start, cuts)]

    def _pieces(self, data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where pieces begin and end; bytes outside all pieces have no tokens."""
        if self.words_only:
            return _word_pieces(data, cuts)
        start = _piece_starts(data, cuts)
        return start, np.append(start[1:], len(data))

    def _encode_new(self, pieces: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    def token_bytes(self) -> list[bytes]:
        """The bytes that each id of a byte-level vocabulary stands for."""
        from tokenizers.pre_tokenizers import ByteLevel

        # The alphabet writes printable bytes as themselves and the others, in order, from U+0100.
        other = iter(sorted(c for c in ByteLevel.alphabet() if ord(c) >= 256))
        plain = {ord(c) for c in ByteLevel.alphabet() if ord(c) < 256}
        byte = {(chr(b) if b in plain else next(other)): b for b in range(256)}
        found = [b""] * self.tokenizer.get_vocab_size()
        for token, i in self.tokenizer.get_vocab().items():
            found[i] = bytes(byte[c] for c in token)
        return found

    def _look_up(self, unique: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        if len(self.keys) + len(unique) > REMEMBERED_PIECES:
            self._forget()
        at = np.searchsorted(self.keys, unique)
        known = np.zeros(len(unique), bool)
        inside = at < len(self.keys)
        known[inside] = self.keys[at[inside]] == unique[inside]
        new = np.flatnonzero(~known)
        if len(new):
            raw = data.tobytes()
            pieces = [raw[a:b].decode() for a, b in zip(start[new].tolist(), end[new].tolist())]
            found = self._encode_new(pieces)
            lengths = np.fromiter(map(len, found), np.int64, len(found))
            begins = len(self.pool) + np.cumsum(lengths) - lengths
            flat = np.fromiter((i for ids in found for i in ids), np.uint32, int(lengths.sum()))
            slots = len(self.lengths) + np.arange(len(new))
            self.pool = np.concatenate([self.pool, flat])
            self.lengths = np.concatenate([self.lengths, lengths])
            self.begins = np.concatenate([self.begins, begins])
            self.keys = np.insert(self.keys, at[new], unique[new])
            self.slots = np.insert(self.slots, at[new], slots)
            at = np.searchsorted(self.keys, unique)
        return self.slots[at]


class PieceModelEncoder(ColumnEncoder):
    """Encodes text columns with a ``sentencepiece`` BPE model that has byte fallback.

    Texts are taken as they are: no space is put before them, so callers add it themselves.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        self.joins = np.zeros((256, 256), bool)
        for piece in self.token_bytes():
            raw = np.frombuffer(piece, np.uint8)
            self.joins[raw[:-1], raw[1:]] = True
        if self.joins[10].any() or self.joins[:, 10].any():
            raise ValueError("a vocabulary with line feeds inside its entries isn't supported")
        self.joins[:, 128:192] = True  # never inside a character
        self.special, self.by_piece, self.words_only, self.wide_space_matters, self.value = [], True, False, False, _BYTE
        self._forget()

    def token_bytes(self) -> list[bytes]:
        found = []
        for i in range(self.model.get_piece_size()):
            piece = self.model.id_to_piece(i)
            if self.model.is_byte(i):
                found.append(bytes([int(piece[3:5], 16)]))
            else:
                found.append(b"" if self.model.is_control(i) or self.model.is_unknown(i) else piece.replace("\u2581", " ").encode())
        return found

    def _pieces(self, data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = np.ones(len(data), bool)
        starts[1:] = ~self.joins[data[:-1], data[1:]]
        starts[cuts[cuts < len(data)]] = True
        start = np.flatnonzero(starts)
        return start, np.append(start[1:], len(data))

    def _encode_new(self, pieces: list[str]) -> list[list[int]]:
        # The model puts a space before a text. A line feed keeps it apart from the piece; both are taken off again.
        return [ids[2:] for ids in self.model.encode(["\n" + p for p in pieces], num_threads=1)]


def _splits_words(normalizer: dict, split: dict) -> bool:
    """Whether a tokenizer lower-cases, drops white space and splits by ``WORD_PATTERN``."""
    kinds = [n.get("type") for n in normalizer.get("normalizers", [])]
    first = (split.get("pretokenizers") or [{}])[0]
    return (kinds == ["NFC", "Replace", "Lowercase"] and first.get("type") == "Split" and first.get("invert")
            and first.get("behavior") == "Removed" and first.get("pattern") == {"Regex": WORD_PATTERN})


def _mark_starts(data: np.ndarray) -> np.ndarray:
    """Places where a punctuation mark follows a letter: every split pattern here cuts them."""
    return np.flatnonzero(_LETTER[data[:-1]] & _MARK[data[1:]]) + 1


def _word_pieces(data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    inside = _IS_WORD[data]
    starts, ends = inside.copy(), np.zeros(len(data) + 1, bool)
    starts[1:] &= ~inside[:-1]
    extra = np.concatenate([_mark_starts(data), cuts[cuts < len(data)]])
    starts[extra] = inside[extra]
    ends[1:-1] = inside[:-1] & ~inside[1:]
    ends[-1] = inside[-1]
    extra = extra[extra > 0]
    ends[extra] = inside[extra - 1]
    return np.flatnonzero(starts), np.flatnonzero(ends)


def _piece_starts(data: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Where pieces begin: a run of non-space bytes takes one space before it, if there is one.

    Of the white space left over, the last character before a word stands alone and the rest
    is one piece, as in the split pattern of byte-level BPE.
    """
    inside = _IS_WORD[data]
    starts = np.zeros(len(data), bool)
    starts[1:] = inside[:-1] & ~inside[1:]                      # white space after a word
    edge = cuts[cuts < len(data)]
    after = inside[1:] & ~inside[:-1]                           # words after white space of their own text
    after[edge[edge > 0] - 1] = False
    begin = np.flatnonzero(after) + 1
    starts[begin - 1] = True
    starts[begin[data[begin - 1] != 32]] = True
    starts[_mark_starts(data)] = True
    starts[edge] = True
    return np.flatnonzero(starts)

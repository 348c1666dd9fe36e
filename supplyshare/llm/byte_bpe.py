"""Byte-level BPE read from a tokenizer JSON file."""

from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

# How byte-level BPE cuts a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# A word with the ASCII white space before it.  White space after a word always starts a new token, so
# segments can be encoded one by one, unless white space beyond ASCII may have to stay with its neighbours.
_SEGMENT = re.compile(r"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+")
_OTHER_SPACES = "\x85\xa0  -     　"
_OTHER_SPACE = re.compile(f"[{_OTHER_SPACES}]")
# A text without these has a segment at each space and line feed.
_UNEVEN_SPACE = f"[ \n][ \n]|[\t\v\f\r{_OTHER_SPACES}]"
# This byte is in no UTF-8 text.
_CUT = b"\xff"
# Letters, then ASCII punctuation but for the apostrophe, which may begin a contraction: each is never cut before merging.
_LETTERS_AND_MARKS = re.compile(r"( ?[A-Za-zÀ-ÖØ-öø-ſ]+)([!-&(-/:-@\[-`{-~]*)")
# Segments are remembered up to about so many characters.
REMEMBERED = 8_000_000


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in vocabulary files."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(rest)}


@lru_cache(maxsize=2)
def codec(path: str) -> tiktoken.Encoding:
    """An encoder and decoder with the vocabulary of the file at ``path``, shared by a process."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    vocabulary = content["model"]["vocab"]
    pairs = [m.split(" ") if isinstance(m, str) else m for m in content["model"]["merges"]]
    merged = [vocabulary[a + b] for a, b in pairs]
    if merged != sorted(merged):
        raise ValueError(f"{path}: ids don't follow the order of merges")
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    to_byte = {letter: byte for byte, letter in byte_letters().items()}
    ranks = {bytes(map(to_byte.__getitem__, token)): rank for token, rank in vocabulary.items() if token not in special}
    return tiktoken.Encoding(path, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


def segments(text: str) -> list[str]:
    """Pieces of ``text`` whose encodings, one after another, are the encoding of the whole."""
    return [text] if _OTHER_SPACE.search(text) else _SEGMENT.findall(text)


def coded_segments(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The segments of a column of texts: the distinct ones, a code for each occurrence, and how many come before each text.

    A null text has none.  The last number is that of all segments.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    marked = texts.cast(pa.large_binary())
    for space in (b" ", b"\n"):
        marked = pc.replace_substring(marked, space, _CUT + space)
    uneven = pc.match_substring_regex(texts, _UNEVEN_SPACE)
    if pc.any(uneven).as_py():
        others = [_CUT.join(map(str.encode, segments(t))) for t in texts.filter(uneven).to_pylist()]
        marked = pc.replace_with_mask(marked, uneven, pa.array(others, pa.large_binary()))
    pieces = pc.split_pattern(marked, _CUT)
    coded = pieces.flatten().dictionary_encode()
    ends = np.cumsum(pc.list_value_length(pieces).to_numpy())
    return coded.dictionary.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy(), np.append(0, ends)


class SegmentEncoder:
    """Encodes distinct segments with the tokenizers library, and remembers recent ones."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.letters = byte_letters()
        self.known: dict[str, bytes] = {}
        self.known_letters = 0

    def encode(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces one after another, and how many each piece has."""
        if self.known_letters > REMEMBERED:
            self.known = dict(islice(self.known.items(), len(self.known) // 2, None))
            self.known_letters = sum(map(len, self.known))
        self._learn([p for p in pieces if p not in self.known])
        found = [self.known[p] for p in pieces]
        counts = np.fromiter(map(len, found), np.int64, len(found)) // 4
        return np.frombuffer(b"".join(found), np.int32), counts

    def _learn(self, pieces: list[str]) -> None:
        others = []
        for piece in pieces:
            self.known_letters += len(piece)
            if parts := _LETTERS_AND_MARKS.fullmatch(piece):
                letters, marks = parts.groups()
                self.known[piece] = self._merged(letters) + self._merged(marks) if marks else self._merged(letters)
            else:
                others.append(piece)
        for start in range(0, len(others), 4096):
            some = others[start : start + 4096]
            for piece, encoding in zip(some, self.tokenizer.encode_batch_fast(some, add_special_tokens=False), strict=True):
                self.known[piece] = array("i", encoding.ids).tobytes()

    def _merged(self, part: str) -> bytes:
        """Ids of a part that is never cut before merging, which can go to the model directly."""
        ids = self.known.get(part)
        if ids is None:
            tokens = self.tokenizer.model.tokenize(part.encode().decode("latin-1").translate(self.letters))
            ids = self.known[part] = array("i", [t.id for t in tokens]).tobytes()
        return ids


@lru_cache(maxsize=2)
def segment_encoder(path: str) -> SegmentEncoder:
    """The encoder for the file at ``path``, loaded once by a process."""
    return SegmentEncoder(path)


def expand(codes: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of a sequence of pieces, given by their codes, and the running number of ids after each piece."""
    sizes = counts[codes]
    ends = np.cumsum(sizes)
    first = (np.cumsum(counts) - counts)[codes]
    return ids[np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - (ends - sizes), sizes)], ends

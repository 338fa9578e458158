"""Fast exact encoding with a byte-level BPE tokenizer file.

The tokenizer splits a text into short pieces before it merges bytes, and no merge crosses a
piece. The same pieces come back again and again, so each distinct one is encoded once per
Python worker by the tokenizers library and then looked up.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np
from tokenizers import Tokenizer

# The white space of the tokenizer's split pattern.
_SPACE = r"\t-\r \x85\xa0" + "".join(
    map(chr, (0x1680, 0x2028, 0x2029, 0x202F, 0x205F, 0x3000))
) + f"{chr(0x2000)}-{chr(0x200A)}"
_LETTER = r"A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff"
# Cuts only where the tokenizer's own split pattern also cuts: before a single space or any
# other white space, and between a letter and a following comma or full stop.
_PIECES = re.compile(
    rf" ?[{_LETTER}]++(?=[.,])| ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]"
)
_HAS_SPACE = re.compile(rf".[{_SPACE}]|^[{_SPACE}]$", re.DOTALL)

_encoders: dict[str, "Encoder"] = {}


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids."""

    def __init__(self, path: str, max_pieces: int = 500_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.pieces: dict[str, bytes] = {}
        self.max_pieces = max_pieces
        self.newline = self._ids("\n")

    def _ids(self, text: str) -> np.ndarray:
        # The "fast" call leaves out character offsets, which nothing here needs.
        found = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(found[0].ids, "<u4")

    def _learn(self, pieces: list[str]) -> None:
        """Encode pieces in one call, one to a line, and cut the ids at the line ends."""
        lines = []
        for piece in pieces:
            if _HAS_SPACE.search(piece):
                self.pieces[piece] = self._ids(piece).tobytes()
            else:
                lines.append(piece)
        if not lines:
            return
        ids = self._ids("\n".join(lines))
        ends = 4 * np.append(np.flatnonzero(ids == self.newline[0]), len(ids))
        if len(self.newline) != 1 or len(ends) != len(lines):
            raise ValueError("the tokenizer does not keep a line end apart")
        raw, start = ids.tobytes(), 0
        for piece, end in zip(lines, ends.tolist(), strict=True):
            self.pieces[piece] = raw[start:end]
            start = end + 4

    def encode_all(self, texts: Iterable[str]) -> list[bytes]:
        """The ids of each text as bytes, four for each id."""
        out: list = []
        new: dict[str, None] = {}
        if len(self.pieces) > self.max_pieces:
            self.pieces.clear()
        known = self.pieces
        for text in texts:
            if any(s in text for s in self.special):  # such tokens are cut out before the split
                out.append(self._ids(text).tobytes())
                continue
            cut = _PIECES.findall(text)
            try:
                out.append(b"".join(map(known.__getitem__, cut)))
            except KeyError:
                new.update(dict.fromkeys(p for p in cut if p not in known))
                out.append(cut)
        if new:
            self._learn(list(new))
        return [x if isinstance(x, bytes) else b"".join(map(known.__getitem__, x)) for x in out]


def encoder(path: str) -> Encoder:
    """The encoder of a tokenizer file, kept for the life of the Python worker."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]

"""Places where a long text can be cut without changing its tokens.

Each function takes a text and a place above 0, and returns the first such
cut at or after it, or the end of the text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

from sentencepiece import SentencePieceProcessor

SPACE_SIGN = "▁"

Cut = Callable[[str, int], int]

#: White space after a letter, number or ASCII sign: the byte-level splitting
#: rule always begins a new word there, and looks at nothing before it.
_WORD_START = re.compile(r"(?<=[\w!-/:-@\[-`{-~])[ \t\n\r]")


def word_cut(text: str, at: int) -> int:
    """For byte-level BPE, whose merges never cross words."""
    found = _WORD_START.search(text, at)
    return found.start() if found else len(text)


def piece_cut(model: SentencePieceProcessor) -> Cut:
    """For SentencePiece BPE, which merges neighbours only into pieces of the vocabulary.

    No merge can reach across two characters that stand side by side in no piece.
    """
    pieces = (model.id_to_piece(k) for k in range(model.get_piece_size()) if not (model.is_control(k) or model.is_byte(k)))
    joined = {piece[k : k + 2] for piece in pieces for k in range(len(piece) - 1)}

    def cut(text: str, at: int) -> int:
        while at < len(text) and text[at - 1 : at + 1].replace(" ", SPACE_SIGN) in joined:
            at += 1
        return at

    return cut


def stretches(text: str, size: int, cut: Cut) -> Iterator[tuple[int, int]]:
    """Starts and ends of the parts of a text: one for every ``size`` characters, each ending at a cut.

    A part is empty where the one before it reaches beyond it for want of a cut.
    """
    start = 0
    for aim in range(size, max(len(text), 1) + size, size):
        end = len(text) if aim >= len(text) else max(start, cut(text, aim) if aim >= start else start)
        yield start, end
        start = end


class PieceParts:
    """Ids of texts that begin in the middle of another one.

    SentencePiece sets a space before every text. A part that isn't the first
    gets a sign before it that no piece contains; the ids of the two are then
    dropped.
    """

    def __init__(self, model: SentencePieceProcessor):
        self.model = model
        used = {c for k in range(model.get_piece_size()) for c in model.id_to_piece(k)}
        self.guard = next(c for c in "\n\t\x01\x02" if c not in used)
        self.extra = len(model.encode(self.guard))

    def encode(self, parts: list[str], first: list[bool]) -> list[list[int]]:
        ids = self.model.encode([p if f else self.guard + p for p, f in zip(parts, first)], num_threads=1)
        return [i if f else i[self.extra :] for i, f in zip(ids, first)]

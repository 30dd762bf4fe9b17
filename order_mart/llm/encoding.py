"""Token ids by the tokenizers library, with repeated words encoded once per worker.

Both tokenizers used here never let a token reach across a single space that
stands between two other characters, so a text can be encoded piece by piece
at its spaces. A worker remembers the ids of the pieces it has met; natural
text repeats most of them. Arrow cuts many texts at a time into pieces and finds
the distinct ones, so that each of these is looked up once. New pieces of plain words go straight to the
tokenizer's model, since finding the words of a text costs the tokenizer more
than encoding them. Texts where a space touches other white space are encoded
whole.
"""

from __future__ import annotations

import functools
import os
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Memory for the pieces that one worker remembers. When half of it is full, the pieces in the
# other half that were not met since are forgotten. A piece takes PIECE_BYTES beside its own
# text and ids.
REMEMBERED_BYTES = 128 * 1024 * 1024
PIECE_BYTES = 200
# Bytes of the texts that are held as Python strings and cut into pieces together.
TOGETHER = 2 * 1024 * 1024
_TOUCHING_SPACE = re.compile(r" \s| $")
# Words of Latin letters, each with the marks that follow it, on lines of their own. Both
# tokenizers give every run of letters and every run of marks in these to the model by itself.
_LETTERS, _MARKS = "[A-Za-zÀ-ÖØ-öø-ÿ]+", r"[!-/:-@\[-`{-~]+"
_WORD = re.compile(_LETTERS)
# Texts are cut where a word meets the stop after it, and around a single line end, too. What
# follows such a cut starts with CUT, which no piece of a text does: to Python it is white space.
CUT = "\x1f"
_LINE_END = re.compile(rf"\n(?<=[!-/:-@\[-`{{-~{_LETTERS[1:-2]}]\n)(?={_LETTERS[:-1]})")
_STOP = re.compile(f"[.,:;!?](?<={_LETTERS[:-1]}.)")
_PLAIN = re.compile(f"{_LETTERS}(?:{_MARKS})?(?:\n{_LETTERS}(?:{_MARKS})?)*")
_RUNS = re.compile(f"{_LETTERS}|{_MARKS}|\n")
# Runs within pieces whose ids are remembered beside those of the pieces.
INNER_RUNS = 10_000


class Encoder(dict):
    """Encodes texts to little-endian unsigned 32-bit ids, with ``end_id`` appended to each.

    As a dictionary it holds the ids of pieces that follow a space or a CUT.
    """

    def __init__(self, path: str, end_id: int):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.model = self.tokenizer.model
        self.end = struct.pack("<I", end_id)
        self.older: dict[str, bytes] = {}
        self.remembered = 0
        # How the model is shown each character, and a space before a word.
        self.shown = {c: self._shown(chr(c)) for c in range(256) if _RUNS.fullmatch(chr(c))}
        self.space = self._shown(" a").removesuffix("a")
        self.run = functools.lru_cache(INNER_RUNS)(self._run)

    def encode(self, text: str | None) -> bytes:
        return next(self.encode_all(pa.array([text], pa.string())))

    def encode_all(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text, in order."""
        before = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(), dtype=np.int64)
        cuts = (np.flatnonzero(np.diff(before // TOGETHER)) + 1).tolist()
        for i, j in zip([0, *cuts], [*cuts, len(texts)]):
            if i < j:
                yield from self._together(texts[i:j].to_pylist())

    def _together(self, texts: list[str | None]) -> Iterator[bytes]:
        starts, rests = zip(*map(self._start, texts))
        pieces = pc.split_pattern(pa.array(rests, pa.string()), " ")
        coded = pieces.flatten().dictionary_encode()
        known = np.empty(len(coded.dictionary), object)
        known[:] = [self[piece] for piece in coded.dictionary.to_numpy(zero_copy_only=False)]
        ids = known[coded.indices.to_numpy()]
        ends = pieces.offsets.to_pylist()
        for start, i, j in zip(starts, ends, ends[1:]):
            yield b"".join([start, *ids[i:j].tolist(), self.end])

    def _start(self, text: str | None) -> tuple[bytes, str | None]:
        """The ids of a text up to its first space, and what follows that; of all of it if it can't be cut."""
        if not text:
            return b"", None
        if _TOUCHING_SPACE.search(text):
            return self._whole(text), None
        first, space, rest = text.partition(" ")
        start = self.run(first) if _WORD.fullmatch(first) else self._whole(first)
        return start, _STOP.sub(rf" {CUT}\g<0>", _LINE_END.sub(f" {CUT}\n {CUT}", rest)) if space else None

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.pop(piece, None)
        if ids is None:
            ids = self._piece(piece)
        size = len(ids) + len(piece) + PIECE_BYTES
        if self.remembered + size > REMEMBERED_BYTES // 2:
            self.older.clear()
            self.older.update(self)
            self.clear()
            self.remembered = 0
        if size <= REMEMBERED_BYTES // 2:
            self[piece] = ids
            self.remembered += size
        return ids

    def _piece(self, piece: str) -> bytes:
        if _WORD.fullmatch(piece):
            return self._run(piece, self.space)
        if piece[0] == CUT:
            return self._run(piece[1:]) if _RUNS.fullmatch(piece, 1) else self._whole(piece[1:])
        if not _PLAIN.fullmatch(piece):
            return self._whole(" " + piece)
        word, *runs = _RUNS.findall(piece)
        return self[word] + b"".join(map(self.run, runs))

    def _run(self, run: str, before: str = "") -> bytes:
        """The model's ids of letters, marks or a line end, with what it is shown ``before`` them."""
        shown = before + run.translate(self.shown)
        ids = [token.id for token in self.model.tokenize(shown)] if shown else []
        return struct.pack(f"<{len(ids)}I", *ids)

    def _shown(self, text: str) -> str:
        normalizer = self.tokenizer.normalizer
        text = normalizer.normalize_str(text) if normalizer else text
        return "".join(run for run, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text))

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


@functools.lru_cache(maxsize=2)
def worker_encoder(path: str, end_id: int) -> Encoder:
    """The worker's encoder of a tokenizer file; it outlives single tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one task, one core
    return Encoder(path, end_id)


def tokenizer_file(name: str) -> str:
    """A file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)

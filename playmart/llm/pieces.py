"""Load a SentencePiece model as a vocabulary table that can be joined to a lattice."""

import math
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from playmart.llm.merges import CONSTRAINT_FIELDS, merge_constraints
from playmart.llm.texts import character_starts, decode_code_points

SPACE_MARK = "▁"

# Reserved character classes. Every character in a multi-character piece gets its own class.
_UNKNOWN, _ALONE = 0, 1


@dataclass(frozen=True)
class WordSplitter:
    """Splits texts at boundaries that no piece spans, which all lattice paths share.

    Consecutive out-of-vocabulary characters form a single word that matches no piece.
    """

    classes: np.ndarray
    joins: np.ndarray

    @classmethod
    def of(cls, pieces: list[str]) -> "WordSplitter":
        """Build a splitter from a vocabulary."""
        pairs = np.array(
            [(ord(a), ord(b)) for piece in pieces for a, b in pairwise(piece)], int
        )
        paired_chars = np.unique(pairs)
        classes = np.full(0x110000, _UNKNOWN, np.uint16)
        classes[[ord(piece) for piece in pieces if len(piece) == 1]] = _ALONE
        classes[paired_chars] = np.arange(len(paired_chars)) + 2
        joins = np.zeros((len(paired_chars) + 2, len(paired_chars) + 2), bool)
        joins[_UNKNOWN, _UNKNOWN] = joins[*classes[pairs].reshape(-1, 2).T] = True
        return cls(classes, joins)

    def knows(self, words: pa.Array) -> np.ndarray:
        """Return a boolean mask of the words that consist of in-vocabulary characters."""
        first_chars = "".join(pc.utf8_slice_codeunits(words, 0, 1).to_pylist())
        return (
            self.classes[np.frombuffer(first_chars.encode("utf-32-le"), np.uint32)]
            != _UNKNOWN
        )

    def split(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[pa.Array, np.ndarray]:
        """Split the UTF-8 texts at `offsets`, returning the words and each text's word count."""
        classes = self.classes.take(decode_code_points(data))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[
            character_starts(data)[1:][~self.joins[classes[:-1], classes[1:]]]
        ] = True
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(bounds) - 1, *map(pa.py_buffer, (bounds, data))
        )
        return words, np.diff(np.searchsorted(bounds, offsets))


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece model with its serialised `content`, vocabulary `table` and decoding helpers.

    The table lists each non-reserved `piece` with its `piece_id`, `score` and, for BPE models,
    its merge constraint.
    """

    content: bytes
    is_bpe: bool
    table: pa.Table
    splitter: WordSplitter

    @property
    def longest(self) -> int:
        """The maximum piece length, in characters."""
        return pc.max(pc.utf8_length(self.table["piece"])).as_py()

    def processor(self) -> SentencePieceProcessor:
        """Create a `SentencePieceProcessor` for this model."""
        return SentencePieceProcessor(model_proto=self.content)

    def surfaces(self) -> list[bytes]:
        """Return the decoded bytes of each piece, indexed by piece id."""
        processor = self.processor()

        def decode_piece(piece_id: int) -> bytes:
            piece = processor.id_to_piece(piece_id)
            if processor.is_byte(piece_id):
                return bytes([int(piece[1:-1], 16)])
            if processor.is_control(piece_id) or processor.is_unknown(piece_id):
                return processor.decode([piece_id]).encode()
            return piece.replace(SPACE_MARK, " ").encode()

        return list(map(decode_piece, range(processor.vocab_size())))


def load_piece_model(path: str) -> PieceModel:
    """Load a `.model` file; raise ValueError if a BPE piece is unreachable by in-order merges."""
    content = Path(path).read_bytes()
    processor = SentencePieceProcessor(model_proto=content)
    reserved = (
        processor.is_byte,
        processor.is_control,
        processor.is_unknown,
        processor.is_unused,
    )
    ids = [
        i
        for i in range(processor.vocab_size())
        if not any(check(i) for check in reserved)
    ]
    pieces = processor.id_to_piece(ids)
    scores = processor.get_score(ids)
    columns = {"piece": pieces, "piece_id": pa.array(ids, pa.int32()), "score": scores}
    if is_bpe := not _is_unigram(processor):
        ranks = {piece: -score for piece, score in zip(pieces, scores)}
        constraints = merge_constraints(pieces, lambda a, b: ranks.get(a + b, math.inf))
        if unreachable := ranks.keys() - constraints.keys():
            raise ValueError(f"no merges build the piece {min(unreachable)!r}")
        fields = np.array([constraints[piece] for piece in pieces], np.int32).T
        columns |= dict(zip(CONSTRAINT_FIELDS, fields))
    return PieceModel(content, is_bpe, pa.table(columns), WordSplitter.of(pieces))


def _is_unigram(processor: SentencePieceProcessor) -> bool:
    """Detect a unigram model by trying n-best encoding, as the library does not expose the type."""
    try:
        processor.nbest_encode("a", nbest_size=2)
    except RuntimeError:
        return False
    return True

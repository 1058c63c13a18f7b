"""SentencePiece encoding and decoding as a shortest path through a transducer.

The vocabulary is compiled into a transducer over characters: the normaliser
writes each space as a marker and puts one in front of the text, each piece is an
arc over its characters, and a character without a piece goes over its bytes.
For a model of byte pairs the state also holds the last piece, and a piece may
follow another only where merging would leave the two apart. Composed with a text,
that leaves at most one path of finite weight to each position, and the one to the end
is the encoding.

No piece goes on over a marker, so words are encoded apart and remembered.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerflow.session import ship_package

MARKER = "▁"
MARKED = re.compile(f"{MARKER}+[^{MARKER}]*")
WORDS_KEPT = 800_000
LONGEST_KEPT = 64
FIRST_CHARACTER = 1 << 24  # states from here on are characters without a piece


class Vocabulary:
    """Pieces with their scores, and the pieces that stand for single bytes."""

    def __init__(self, pieces: dict[str, tuple[int, float]], byte_ids: list[int], texts: list[bytes]):
        self.pieces, self.byte_ids, self.texts = pieces, byte_ids, texts

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Reads a byte-pair model file with byte fallback and a normaliser that only marks spaces."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        if model.normalize(" a  ① ") != f"{MARKER}{MARKER}a{MARKER}{MARKER}①{MARKER}":
            raise ValueError("the model's normaliser does more than mark spaces")
        pieces, byte_ids, texts = {}, [0] * 256, []
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                byte_ids[int(piece[3:5], 16)] = i
                texts.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i):
                texts.append(b"")
            else:
                pieces[piece] = (i, model.get_score(i))
                texts.append(piece.replace(MARKER, " ").encode())
        if not all(byte_ids):
            raise ValueError("the model has no byte fallback")
        if any(MARKER in p.lstrip(MARKER) or "\n" in p for p in pieces):
            raise ValueError("the model has pieces that go on over a space or a line break")
        return cls(pieces, byte_ids, texts)


class Transducer(dict):
    """Encodes texts; as a mapping, from a part of a text to its ids as bytes.

    A part is a word after a single space, written without the marker; a line's
    first word, which begins with the line break; or a marker and what follows.
    """

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary
        self.ids = {piece: i for piece, (i, _) in vocabulary.pieces.items()}
        self.names = {i: piece for piece, i in self.ids.items()}
        by_start: dict[str, set[int]] = {}
        for piece in self.ids:
            for n in (2, 3):
                by_start.setdefault(piece[:n], set()).add(len(piece))
        # Lengths of the pieces that begin with two or three characters, and of shorter ones, longest first.
        self.lengths = {start: tuple(sorted(found | ({1, 2} if len(start) > 2 else {1}), reverse=True)) for start, found in by_start.items()}
        self.apart: dict[int, bool] = {}

    def merged(self, text: str) -> list[str]:
        """What merging the best-scored neighbours, again and again, makes of a short text."""
        parts, pieces = list(text), self.vocabulary.pieces
        while len(parts) > 1:
            score, at = max((pieces.get(a + b, (0, -np.inf))[1], -i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if score == -np.inf:
                break
            parts[-at:2 - at] = [parts[-at] + parts[1 - at]]
        return parts

    def name(self, state: int) -> str:
        return self.names.get(state) or (chr(state - FIRST_CHARACTER) if state >= FIRST_CHARACTER else "")

    def may_follow(self, last: int, piece: int) -> bool:
        """Whether the arc exists in the state of the last piece (-1 at the start)."""
        if len(self.apart) >= WORDS_KEPT:
            self.apart.clear()
        parts = [p for p in (self.name(last), self.name(piece)) if p]
        found = self.apart[last << 32 | piece] = self.merged("".join(parts)) == parts
        return found

    def path(self, text: str) -> list[int]:
        """States on the shortest path: ids of pieces, and FIRST_CHARACTER plus the code point of characters without one.

        At most one way leads to each position, so the search goes ahead with the
        longest piece and turns back where no arc goes on.
        """
        piece_id, lengths, apart, end = self.ids.get, self.lengths.get, self.apart.get, len(text)
        path, last, at, closed = [], -1, 0, set()
        while at < end:
            for length in lengths(text[at:at + 3]) or lengths(text[at:at + 2]) or (1,):
                piece = piece_id(text[at:at + length])
                if piece is None:
                    if length > 1:
                        continue
                    piece = FIRST_CHARACTER + ord(text[at])
                follows = apart(last << 32 | piece)
                if follows is None:
                    follows = self.may_follow(last, piece)
                if follows and at + length not in closed:
                    path.append(piece)
                    last = piece
                    at += length
                    break
            else:
                if not path:
                    raise ValueError(f"no path through {text!r}")
                closed.add(at)
                at -= len(self.name(path.pop()))
                last = path[-1] if path else -1
        return path

    def __missing__(self, part: str) -> bytes:
        ids = self.path(part if part[:1] in (MARKER, "\n") else MARKER + part)
        if max(ids) >= FIRST_CHARACTER:
            ids = [i for s in ids for i in ([s] if s < FIRST_CHARACTER else
                                            [self.vocabulary.byte_ids[b] for b in chr(s - FIRST_CHARACTER).encode()])]
        found = np.array(ids, np.int32).tobytes()
        if len(part) <= LONGEST_KEPT:
            if len(self) >= WORDS_KEPT:
                self.clear()
            self[part] = found
        return found

    def encode(self, text: str) -> np.ndarray:
        if not text:
            return np.empty(0, np.int32)
        if "  " in text or " \n" in text or text[0] in " \n" or text[-1] == " " or MARKER in text:
            parts = MARKED.findall(MARKER + text.replace(" ", MARKER))
        else:
            parts = text.replace("\n", " \n").split(" ")  # no piece goes on over a line break either
        return np.frombuffer(b"".join(map(self.__getitem__, parts)), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids; bytes that are no UTF-8 become replacement characters."""
        text = b"".join(map(self.vocabulary.texts.__getitem__, ids.tolist())).decode(errors="replace")
        return text[1:] if text[:1] == " " else text


_TRANSDUCERS: dict[int, Transducer] = {}


def _transducer(shared) -> Transducer:
    """One per worker process, so that words are remembered from task to task."""
    key = id(shared.value)
    if key not in _TRANSDUCERS:
        _TRANSDUCERS.clear()
        _TRANSDUCERS[key] = Transducer(shared.value)
    return _TRANSDUCERS[key]


def tokenise(docs: DataFrame, model_path: str) -> DataFrame:
    """Token ids of each text and the text decoded from them: doc_id, n_tokens, tokens, decoded.

    ``model_path`` names a SentencePiece byte-pair model on the driver; its
    vocabulary is sent to the workers. A null text gives null tokens and text, an
    empty one no tokens. Decoding gives back the text, except that the marker
    character U+2581 in a text comes back as a space.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(Vocabulary.load(model_path))

    def run(batches):
        transducer = _transducer(shared)
        for whole in batches:
            for at in range(0, whole.num_rows, 512):
                batch = whole.slice(at, 512)
                texts = batch.column("text").to_pylist()
                ids = [None if t is None else transducer.encode(t) for t in texts]
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id"),
                    "n_tokens": pa.array([None if i is None else len(i) for i in ids], pa.int64()),
                    "tokens": pa.array(ids, pa.list_(pa.int32())),
                    "decoded": pa.array([None if i is None else transducer.decode(i) for i in ids], pa.string())})

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, n_tokens bigint, tokens array<int>, decoded string")

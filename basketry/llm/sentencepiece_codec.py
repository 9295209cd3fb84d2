"""SentencePiece BPE encoding and decoding of whole texts in vectorised merge rounds."""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from basketry.llm.chunk_ids import ChunkIds, id_lists
from basketry.llm.merging import MergeTable, merge_words

SPACE = "▁"
NORMAL, BYTE = 1, 6
#: A line break stands between chunks.  One of the text is written as a chunk that can't occur
#: otherwise, for spaces only begin a chunk.
EDGE, BREAK = "\n", "n" + SPACE


class PieceCodec:
    """Encoder and decoder for a BPE ``.model`` file with byte fallback and a dummy space prefix.

    No piece of such a vocabulary runs on into the next word, so a text is cut before each run
    of spaces and around line breaks, and each distinct chunk is merged once.  Characters
    without a piece enter as their UTF-8 bytes, which never merge.
    """

    def __init__(self, path: str):
        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as f:
            model.ParseFromString(f.read())
        pieces = model.pieces
        ids = {p.piece: i for i, p in enumerate(pieces) if p.type == NORMAL}
        if any(SPACE in p.lstrip(SPACE) or "\n" in p for p in ids) or {c for p in ids for c in p} - ids.keys():
            raise ValueError(f"{path}: pieces must end before a space and be made of characters with pieces")
        # Equal scores merge alike: the leftmost pair first.
        _, rank = np.unique([-pieces[i].score for i in ids.values()], return_inverse=True)
        cuts = ((p[:k], p[k:], r, i) for (p, i), r in zip(ids.items(), rank) for k in range(1, len(p)))
        self.table = MergeTable(np.array([(ids[a], ids[b], r, i) for a, b, r, i in cuts if a in ids and b in ids]))
        self.char = np.full(0x110000, -1, np.int32)
        for p, i in ids.items():
            if len(p) == 1:
                self.char[ord(p)] = i
        self.byte = np.zeros(256, np.int32)
        self.surface = [b""] * len(pieces)
        for i, p in enumerate(pieces):
            if p.type == BYTE:
                self.byte[int(p.piece[1:-1], 16)] = i
                self.surface[i] = bytes([int(p.piece[1:-1], 16)])
            elif p.type == NORMAL:
                self.surface[i] = p.piece.replace(SPACE, " ").encode()
        self.cut = re.compile(f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+")
        self.memory = ChunkIds(self.chunks, EDGE, self.learn)

    def chunks(self, text: str) -> str:
        """A text's chunks in order between edges, spaces written as the vocabulary does."""
        if not text:
            return ""
        if "  " in text or text[0] == " " or SPACE in text:
            return EDGE.join(BREAK if c == "\n" else c for c in self.cut.findall(SPACE + text.replace(" ", SPACE)))
        return (" " + text).replace("\n", EDGE + BREAK + EDGE).replace(" ", EDGE + SPACE)

    def learn(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of new chunks, one after the other, and how many each has."""
        filled = ["\n" if c == BREAK else c for c in chunks if c]
        codes = np.frombuffer("".join(filled).encode("utf-32-le"), np.uint32)
        ids = self.char[codes]
        plain = ids >= 0
        width = np.where(plain, 1, 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF))
        symbols = np.empty(width.sum(), np.int32)
        whole = np.repeat(plain, width)
        symbols[whole] = ids[plain]
        rest = codes[~plain].tobytes().decode("utf-32-le").encode()
        symbols[~whole] = self.byte[np.frombuffer(rest, np.uint8)]
        stops = np.cumsum(np.fromiter(map(len, filled), np.int64, len(filled)))
        lengths = np.diff(np.append(0, np.cumsum(width))[np.append(0, stops)])
        merged, counts = merge_words(symbols, lengths, self.table)
        sizes = np.zeros(len(chunks), np.int64)
        sizes[[i for i, c in enumerate(chunks) if c]] = counts
        return merged, sizes

    def decode(self, ids: list[int]) -> str:
        """The text of ids, without the space that encoding put before it."""
        text = b"".join(map(self.surface.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if ids and self.surface[ids[0]][:1] == b" " else text


@lru_cache(maxsize=2)
def piece_codec(path: str) -> PieceCodec:
    """The codec of a model file, built once in each worker process."""
    return PieceCodec(path)


def decoded(ids: pa.Array, model: str) -> pa.Array:
    """The texts of a list array of ids; null lists give null."""
    codec, flat, ends = piece_codec(model), ids.values.to_numpy(), ids.offsets.to_pylist()
    return pa.array((codec.decode(flat[a:b].tolist()) if there else None
                     for a, b, there in zip(ends, ends[1:], ids.is_valid().to_pylist())), pa.string())


def encode_pieces(text: Column, model: str) -> Column:
    """Ids of each whole text as array<int>: no begin or end ids; null and empty texts give an empty array."""
    return F.arrow_udf(lambda texts: id_lists(piece_codec(model).memory, texts), "array<int>")(text)


def decode_pieces(ids: Column, model: str) -> Column:
    """Text of an array of ids; a null array gives null."""
    return F.arrow_udf(lambda ids: decoded(ids, model), "string")(ids)


def recode_pieces(text: Column, model: str) -> Column:
    """Ids of each whole text and the text that they decode to, as struct(ids, decoded), in one pass."""

    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def recode(texts: pa.Array) -> pa.Array:
        ids = id_lists(piece_codec(model).memory, texts)
        return pa.StructArray.from_arrays([ids, decoded(ids, model)], ["ids", "decoded"])

    return recode(text)

"""SentencePiece encoding and decoding by a batched Viterbi search.

The distinct words of a batch are grouped by length, and all words of one length
advance together, character by character.  Hashes of the substrings that end
there are looked up among the sorted hashes of the model's pieces, the best
predecessor is found by a maximum over all lengths at once, and its place is
kept as a back pointer.

For a unigram model the best path has the highest sum of scores.  For a BPE
model a path may only join two pieces that BPE leaves apart when it encodes
them together; exactly one path does so throughout, the one that the model's
merges make.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from folio.llm.batches import mix, slices

_BASE = 0x5851F42D4C957F2D
_INVERSE = pow(_BASE, -1, 1 << 64)
_WORD = re.compile("▁*[^▁]+|▁+")
_NORMAL, _UNKNOWN, _USER_DEFINED, _BYTE = 1, 2, 4, 6
_BPE = 2
#: A worker starts anew when it knows the ids of so many words.
KNOWN_WORDS = 250_000


class PieceModel:
    """A SentencePiece model file, ready for batches of words."""

    def __init__(self, proto: bytes):
        self.proto = proto
        model = ModelProto.FromString(self.proto)
        self.processor = SentencePieceProcessor(model_proto=self.proto)
        self.merges = model.trainer_spec.model_type == _BPE
        self.dummy_prefix = model.normalizer_spec.add_dummy_prefix
        usable = [(i, p) for i, p in enumerate(model.pieces) if p.type in (_NORMAL, _USER_DEFINED)]
        self.scores = {p.piece: p.score for _, p in usable}
        self.longest = max(len(p.piece) for _, p in usable)
        keys = np.array([self._hash(p.piece) for _, p in usable], np.uint64)
        order = np.argsort(keys)
        self.keys = keys[order]
        # Most substrings are no piece; a look at a few bits of the hash tells most of them.
        self.marks = np.zeros(1 << 18, bool)
        self.marks[self.keys & np.uint64(len(self.marks) - 1)] = True
        self.ids = np.array([i for i, _ in usable])[order]
        self.weights = np.array([0.0 if self.merges else p.score for _, p in usable])[order]
        self.unknown_weight = min(self.weights) - 10
        self.names = [p.piece for p in model.pieces]
        self.unknown = next((i for i, p in enumerate(model.pieces) if p.type == _UNKNOWN), 0)
        self.byte_ids = {int(p.piece[3:5], 16): i for i, p in enumerate(model.pieces) if p.type == _BYTE}
        self.bytes = [p.piece.replace("▁", " ").encode() for p in model.pieces]
        for byte, i in self.byte_ids.items():
            self.bytes[i] = bytes([byte])
        # Pairs of pieces of which it is known whether BPE leaves them apart.
        self.pairs = {-1: True}
        # A quick look-up of the latest pairs, each at the place that its hash names.
        self.seen, self.apart = np.full(1 << 20, -2), np.zeros(1 << 20, bool)
        self._forget()

    def _forget(self) -> None:
        """Start anew with the words whose ids are known."""
        self.words: dict[str, int] = {}
        self.word_ids, self.word_bounds = np.zeros(0, np.int32), np.zeros(1, np.int64)

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        with open(path, "rb") as file:
            return cls(file.read())

    @staticmethod
    def _hash(piece: str) -> int:
        total = sum((ord(c) + 1) * pow(_BASE, k, 1 << 64) for k, c in enumerate(piece))
        return int(mix(np.array([total % (1 << 64)], np.uint64), len(piece))[0])

    def _stays_apart(self, left: str, right: str) -> bool:
        parts = [*left, *right]
        while len(parts) > 1:
            joined = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:], strict=False)]
            best = int(np.argmax(joined)) if len(joined) > 8 else joined.index(max(joined))
            if joined[best] == -np.inf:
                break
            parts[best : best + 2] = [parts[best] + parts[best + 1]]
        return parts == [left, right]

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether BPE leaves each pair of pieces apart; texts' ends and unknown characters never merge."""
        pair = np.where((left < 0) | (right < 0), -1, left * len(self.names) + right)
        place = (pair * 0x9E3779B1 >> 12) & (len(self.seen) - 1)
        new = np.flatnonzero(self.seen[place] != pair)
        if len(new):
            for p in np.unique(pair[new]).tolist():
                if p not in self.pairs:
                    self.pairs[p] = self._stays_apart(self.names[p // len(self.names)], self.names[p % len(self.names)])
            answers = np.fromiter(map(self.pairs.__getitem__, pair[new].tolist()), bool, len(new))
            apart = self.apart[place]
            apart[new] = answers
            self.seen[place[new]], self.apart[place[new]] = pair[new], answers
            return apart
        return self.apart[place]

    def _search(self, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For words of one length: the piece that ends at each place of the best path, and its length."""
        n, length = chars.shape
        powers = np.cumprod(np.full(length + 1, _BASE, np.uint64)) * np.uint64(_INVERSE)
        inverses = np.cumprod(np.full(length + 1, _INVERSE, np.uint64)) * np.uint64(_BASE)
        sums = np.zeros((n, length + 1), np.uint64)
        np.cumsum((chars.astype(np.uint64) + np.uint64(1)) * powers[:length], axis=1, out=sums[:, 1:])
        best = np.zeros((n, length + 1))
        last = np.full((n, length + 1), -1, np.int64)
        back = np.zeros((n, length + 1), np.int16)
        rows = np.arange(n)
        for end in range(1, length + 1):
            starts = np.arange(end - 1, max(0, end - self.longest) - 1, -1)
            spans = (sums[:, end : end + 1] - sums[:, starts]) * inverses[starts]
            keys = mix(spans, (end - starts).astype(np.uint64))
            i, k = np.nonzero(self.marks[keys & np.uint64(len(self.marks) - 1)])
            at = np.minimum(np.searchsorted(self.keys, keys[i, k]), len(self.keys) - 1)
            known = self.keys[at] == keys[i, k]
            i, k, at = i[known], k[known], at[known]
            total, piece = np.full(keys.shape, -np.inf), np.full(keys.shape, -1)
            total[:, 0] = best[:, end - 1] + self.unknown_weight
            piece[i, k] = self.ids[at]
            fits = self.compatible(last[i, starts[k]], piece[i, k]) if self.merges else True
            total[i, k] = np.where(fits, best[i, starts[k]] + self.weights[at], -np.inf)
            chosen = np.argmax(total, axis=1)
            best[:, end], last[:, end], back[:, end] = total[rows, chosen], piece[rows, chosen], chosen + 1
        return last, back

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the words one after another, and how many ids each word has."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        found = [np.zeros((3, 0), np.int64)]
        for length in np.unique(lengths[lengths > 0]):
            group = np.flatnonzero(lengths == length)
            chars = np.frombuffer("".join(words[i] for i in group).encode("utf-32-le"), np.uint32).reshape(-1, length)
            last, back = self._search(chars)
            rows, at = np.arange(len(group)), np.full(len(group), length)
            while len(rows):
                piece = last[rows, at]
                found.append(np.stack([group[rows], at, np.where(piece < 0, -1 - chars[rows, at - 1].astype(np.int64), piece)]))
                at = at - back[rows, at]
                rows, at = rows[at > 0], at[at > 0]
        word, at, piece = np.concatenate(found, axis=1)
        order = np.lexsort([at, word])
        word, piece = word[order], piece[order]
        for char in np.unique(piece[piece < 0]):
            ids = [self.byte_ids.get(b, self.unknown) for b in chr(-1 - char).encode()] if self.byte_ids else [self.unknown]
            here = np.flatnonzero(piece == char)
            word = np.insert(word, np.repeat(here, len(ids) - 1), np.repeat(word[here], len(ids) - 1))
            piece = np.insert(piece, np.repeat(here, len(ids) - 1), char)
            piece[piece == char] = np.tile(ids, len(here))
        return piece.astype(np.int32), np.bincount(word, minlength=len(words))

    def encode(self, texts: list[str | None]) -> pa.Array:
        """A list of ids for each text; null for null."""
        split = [_WORD.findall(self.processor.normalize(t)) if t else [] for t in texts]
        if len(self.words) > KNOWN_WORDS:
            self._forget()
        if len(self.pairs) > 2 * KNOWN_WORDS:
            self.pairs = {-1: True}
        new = list(dict.fromkeys(w for words in split for w in words if w not in self.words))
        self.words.update(zip(new, range(len(self.words), len(self.words) + len(new)), strict=True))
        ids, sizes = self.encode_words(new)
        self.word_ids = np.concatenate([self.word_ids, ids])
        self.word_bounds = np.concatenate([self.word_bounds, self.word_bounds[-1] + np.cumsum(sizes)])
        codes = np.fromiter((self.words[w] for words in split for w in words), np.int64)
        sizes = self.word_bounds[codes + 1] - self.word_bounds[codes]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        flat = self.word_ids[np.arange(ends[-1]) + np.repeat(self.word_bounds[codes] - ends[:-1], sizes)]
        ends = ends[np.cumsum([0, *map(len, split)])]
        mask = pa.array([t is None for t in texts])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat, pa.int32()), mask=mask)

    def decode(self, column: pa.ListArray) -> list[str | None]:
        """The text of each list of ids; null for null."""
        ids, ends = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()
        texts: list[str | None] = []
        for known, start, end in zip(column.is_valid().to_pylist(), ends[:-1].tolist(), ends[1:].tolist(), strict=True):
            text = b"".join(map(self.bytes.__getitem__, ids[start:end].tolist())).decode("utf-8", "replace") if known else None
            texts.append(text[1:] if text and self.dummy_prefix and text[0] == " " else text)
        return texts

    def __reduce__(self):
        return _load, (self.proto,)


_loaded: dict[bytes, PieceModel] = {}


def _load(proto: bytes) -> PieceModel:
    """One model for each worker process, with the pairs it has learned."""
    if proto not in _loaded:
        _loaded[proto] = PieceModel(proto)
    return _loaded[proto]


def encode(docs: DataFrame, model: PieceModel, to: str = "token_ids") -> DataFrame:
    """``docs`` with the ids of ``text`` in the column ``to``, which is replaced if it exists.

    An empty text has no ids, a null text has null.
    """
    docs = docs.drop(to)
    fields = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([*part.columns, model.encode(part.column("text").to_pylist())], [*fields, to])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField(to, ArrayType(IntegerType()))]))


def decode(docs: DataFrame, model: PieceModel, ids: str = "token_ids", to: str = "decoded") -> DataFrame:
    """``docs`` with the text of the column ``ids`` in the column ``to``, which is replaced if it exists."""
    docs = docs.drop(to)
    fields = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = pa.array(model.decode(part.column(ids)), pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, texts], [*fields, to])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField(to, StringType())]))


def document_tokens(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Each document's ids under the BPE model in the folder ``tokenizers`` (``TOKENIZER_DIR`` if not given),
    and whether decoding them gives the text again."""
    model = PieceModel.load(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return decode(encode(docs, model), model).selectExpr(
        "doc_id", "token_ids", "size(token_ids) as n_tokens", "decoded <=> text as round_trip"
    )

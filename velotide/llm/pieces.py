"""SentencePiece BPE encoding and decoding in vectorised merge rounds.

A text is cut into words that no piece crosses.  Words new to a task are laid
out as one flat array of symbols; each round finds the best pair of every
word and merges its leftmost occurrences at once, drops merged symbols and
finished words, and ends when no pair is left.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from ..session import bound_python_batches
from .common import add_from_text, read_table

SPACE = "▁"
NEVER = np.int32(2**31 - 1)
#: Encoded words that a task remembers before it starts afresh.
CACHE_WORDS = 250_000
#: Text that is encoded at a time; merging takes about a hundred times as much memory.
ENCODED_BYTES = 1 << 20
MODEL_FILE = "piece_bpe_32k.model"


@dataclass(frozen=True)
class PieceModel:
    """Tables of one model, small enough to travel with each task."""

    symbols: dict[str, int]     # one-character pieces
    pairs: np.ndarray           # sorted left * 2**32 + right
    merged: np.ndarray          # piece that each pair makes
    ranks: np.ndarray           # its rank, best first; equal scores share one
    stepwise: np.ndarray        # ranks whose merges can open an equal or better pair
    first_byte: int             # id of the piece for byte 0
    surfaces: list[bytes]       # what each id stands for in a text
    unknown: int                # id of the unknown piece

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Read a BPE model with byte fallback and no text normalisation."""
        from sentencepiece import sentencepiece_model_pb2 as proto
        model = proto.ModelProto()
        with open(path, "rb") as f:
            model.ParseFromString(f.read())
        spec, kinds = model.normalizer_spec, proto.ModelProto.SentencePiece
        if (model.trainer_spec.model_type != proto.TrainerSpec.BPE or not model.trainer_spec.byte_fallback
                or spec.precompiled_charsmap or spec.remove_extra_whitespaces or not spec.add_dummy_prefix
                or not spec.escape_whitespaces
                or any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in model.pieces)):
            raise ValueError(f"{path}: only BPE models with byte fallback and plain text are supported")
        ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type == kinds.NORMAL}
        if any(SPACE in p.lstrip(SPACE) for p in ids):
            raise ValueError(f"{path}: a piece goes on after the end of a word")
        scores = np.array([p.score for p in model.pieces], np.float32)
        rank = np.searchsorted(np.unique(-scores), -scores).astype(np.int32)
        table = sorted((ids[p[:k]] << 32 | ids[p[k:]], i) for p, i in ids.items()
                       for k in range(1, len(p)) if p[:k] in ids and p[k:] in ids)
        pairs, merged = (np.array(x, np.int64) for x in zip(*table))
        stepwise = np.zeros(len(scores) + 1, bool)
        for part in (pairs >> 32, pairs & 0xFFFFFFFF):
            stepwise[rank[part[rank[merged] <= rank[part]]]] = True
        # Only merged pieces matter: a single character is never the result of a merge.
        long = np.array([len(p.piece) > 1 for p in model.pieces])
        results = np.zeros_like(stepwise)
        results[rank[long]] = True
        surfaces = []
        for p in model.pieces:
            if p.type == kinds.BYTE:
                surfaces.append(bytes([int(p.piece[1:-1], 16)]))
            elif p.type == kinds.NORMAL:
                surfaces.append(p.piece.replace(SPACE, " ").encode())
            else:
                surfaces.append(model.trainer_spec.unk_surface.encode() if p.type == kinds.UNKNOWN else b"")
        first = next(i for i, p in enumerate(model.pieces) if p.type == kinds.BYTE)
        return cls({p: i for p, i in ids.items() if len(p) == 1}, pairs, merged, rank[merged],
                   stepwise & results, first, surfaces, model.trainer_spec.unk_id)


class Encoder:
    """Encodes texts; remembers the words it has seen, up to a bound."""

    def __init__(self, model: PieceModel):
        self.model, self.n_pieces = model, len(model.surfaces)
        # Ids by code point; characters without a piece get an id above all pieces.
        self.by_char = np.arange(0x110000, dtype=np.int64) + self.n_pieces
        for c, i in model.symbols.items():
            self.by_char[ord(c)] = i
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def pair_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and result of each pair; NEVER where it makes no piece."""
        m, key = self.model, left << 32 | right
        at = np.minimum(np.searchsorted(m.pairs, key), len(m.pairs) - 1)
        return np.where(m.pairs[at] == key, m.ranks[at], NEVER), m.merged[at]

    def merge(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Final symbols and the word of each, words in order."""
        done: list[tuple[np.ndarray, np.ndarray]] = []
        rank, result = self.pair_up(symbols[:-1], symbols[1:])
        rank, result = np.append(rank, NEVER), np.append(result, 0)
        rank[:-1][word[1:] != word[:-1]] = NEVER
        while len(symbols):
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(word))))
            if (over := best == NEVER).any():
                done.append((symbols[over], word[over]))
                symbols, word, rank, result, best = (x[~over] for x in (symbols, word, rank, result, best))
            if not len(symbols):
                break
            at = np.flatnonzero(rank == best)
            # Of neighbouring occurrences, which overlap, every other one merges.
            first = np.append(True, np.diff(at) != 1)
            nth = np.arange(len(at))
            even = (nth - np.maximum.accumulate(np.where(first, nth, 0))) % 2 == 0
            leftmost = np.append(True, word[at[1:]] != word[at[:-1]])
            at = at[np.where(self.model.stepwise[rank[at]], leftmost, even)]
            symbols[at] = result[at]
            rank[at] = rank[at + 1]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            at = np.cumsum(keep)[at] - 1
            symbols, word, rank, result = (x[keep] for x in (symbols, word, rank, result))
            near = np.concatenate([at, at[at > 0] - 1])
            near = near[near < len(symbols) - 1]
            near = near[word[near] == word[near + 1]]
            rank[at[at == len(symbols) - 1]] = NEVER
            inner = at[at < len(symbols) - 1]
            rank[inner[word[inner] != word[inner + 1]]] = NEVER
            rank[near], result[near] = self.pair_up(symbols[near], symbols[near + 1])
        symbols, word = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(word, kind="stable")
        return symbols[order], word[order]

    def learn(self, words: list[str]) -> None:
        """Encode words not seen before and remember them."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        symbols, word = self.merge(self.by_char[points], np.repeat(np.arange(len(words)), sizes))
        if (odd := symbols >= self.n_pieces).any():  # spelled out in UTF-8 bytes
            spelled = [chr(c).encode("utf-8", "surrogatepass") for c in symbols[odd] - self.n_pieces]
            n = np.ones(len(symbols), np.int64)
            n[odd] = [len(b) for b in spelled]
            symbols, word, odd = np.repeat(symbols, n), np.repeat(word, n), np.repeat(odd, n)
            symbols[odd] = np.frombuffer(b"".join(spelled), np.uint8) + self.model.first_byte
        ends = np.cumsum(np.bincount(word, minlength=len(words))) + self.ends[-1]
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.ids, self.ends = np.concatenate([self.ids, symbols.astype(np.int32)]), np.concatenate([self.ends, ends])

    @staticmethod
    def words(text: str) -> list[str]:
        """Words with the space before them; no piece spans two."""
        if not text:
            return []
        if text[0] == " " or "  " in text or SPACE in text:
            return re.findall(f"{SPACE}*[^{SPACE}]+|{SPACE}+", SPACE + text.replace(" ", SPACE))
        return (SPACE + text.replace(" ", " " + SPACE)).split(" ")

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and where each text's ids end (from 0)."""
        if len(self.known) > CACHE_WORDS:
            self.forget()
        split = [self.words(t) for t in texts]
        flat = [w for ws in split for w in ws]
        code = np.fromiter(map(self.known.get, flat, repeat(-1)), np.int64, len(flat))
        if len(new := np.flatnonzero(code < 0)):
            unseen = [flat[i] for i in new.tolist()]
            self.learn(list(dict.fromkeys(unseen)))
            code[new] = np.fromiter(map(self.known.__getitem__, unseen), np.int64, len(new))
        size = self.ends[code + 1] - self.ends[code]
        ends = np.append(0, np.cumsum(size))
        ids = self.ids[np.arange(ends[-1]) + np.repeat(self.ends[code] - ends[:-1], size)]
        return ids, ends[np.append(0, np.cumsum([len(ws) for ws in split], dtype=np.int64))]


def encode(df: DataFrame, model: PieceModel, text: str = "text", ids: str = "ids") -> DataFrame:
    """df with the token ids of each whole text, without begin or end ids.

    Null and empty texts give an empty list.  A column already named `ids` is
    replaced; every other column and row stays.
    """
    def start():
        encoder = Encoder(model)

        def work(rows: pa.RecordBatch) -> list[pa.Array]:
            flat, ends = encoder.encode(pc.fill_null(rows.column(text), "").to_pylist())
            return [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))]
        return work

    return add_from_text(df, text, [T.StructField(ids, T.ArrayType(T.IntegerType()))], start, ENCODED_BYTES)


def join_surfaces(surfaces: pa.Array, unknown: int, ids: pa.Array) -> list[str]:
    """Text of each id list, without the space that encoding puts in front; a
    byte that is no UTF-8 becomes U+FFFD by itself."""
    ids = pc.fill_null(ids, pa.scalar([], ids.type))
    flat = ids.flatten()
    sizes = pc.list_value_length(ids).to_numpy(zero_copy_only=False)
    parts = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), surfaces.take(flat))
    texts = []
    first = pc.fill_null(pc.list_element(pc.list_slice(ids, 0, 1, return_fixed_size_list=True), 0), -1).to_pylist()
    for raw, piece in zip(pc.binary_join(parts, b"").to_pylist(), first):
        raw = raw[1:] if raw[:1] == b" " and piece != unknown else raw
        try:
            texts.append(raw.decode())
        except UnicodeDecodeError:
            texts.append("".join(c if not "\udc80" <= c <= "\udcff" else "�"
                                 for c in raw.decode("utf-8", "surrogateescape")))
    return texts


def decode(df: DataFrame, model: PieceModel, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """df with the text that each list of ids stands for.

    Null and empty lists give the empty text.  A column already named `text`
    is replaced.
    """
    bound_python_batches(df.sparkSession)
    keep = [c for c in df.columns if c.lower() != text.lower()]
    schema = T.StructType([df.schema[c] for c in keep] + [T.StructField(text, T.StringType())])

    def run(batches):
        surfaces = pa.array(model.surfaces, pa.binary())
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = pa.array(join_surfaces(surfaces, model.unknown, part.column(ids)), pa.string())
                yield pa.RecordBatch.from_arrays([part.column(c) for c in keep] + [texts], schema.names)

    return df.mapInArrow(run, schema)


def token_digests(spark: SparkSession, sf_dir: str, model_path: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text
    they decode to, to compare tokenisations without storing them."""
    model = PieceModel.load(model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    coded = decode(encode(docs, model).drop("text"), model)
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"))

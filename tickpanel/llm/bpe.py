"""Byte-pair encoding and decoding with a transducer for frequent words.

Texts are parted into pieces (words with their leading space, numbers, punctuation, white space) on arrays of
code points. The corpus's most frequent pieces are compiled into a minimal acyclic automaton that shares
prefixes and suffixes; adding up numbers along a piece's path gives its place in a table of token ids. The
automaton is a file that workers map into memory. Pieces that it doesn't hold go through the
vocabulary's merges, so every piece gets exactly the ids that the merges give.
"""

from __future__ import annotations

import json
import os
import re
import tempfile
import unicodedata
import uuid
from collections.abc import Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from tokenizers import Tokenizer

from tickpanel.llm.words import mixed, run_hashes

#: Pieces compiled into the automaton, the most frequent first; all others are merged on the spot.
LEXICON_PIECES = 65_536
SLICE_CHARS = 1 << 18
OTHER, LETTER, NUMBER, SPACE = range(4)


def _kinds() -> np.ndarray:
    """The kind of every code point."""
    kind = {"L": LETTER, "N": NUMBER, "Z": SPACE}
    table = np.fromiter((kind.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    table[[*range(0x09, 0x0E), 0x85]] = SPACE
    return table


def _pieces(texts: list[str], kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where pieces begin and end in the joined texts, and each piece's hash.

    A run of letters, numbers or other characters takes a space before it along. Of several white space characters
    before a run the last stands apart. An apostrophe that starts a piece takes s, t, m, d, re, ve or ll along.
    """
    chars = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    edges = np.cumsum([0, *map(len, texts)])
    edge = np.zeros(len(chars) + 1, bool)
    edge[edges] = True
    kind = kinds[chars]
    begins = edge[:-1].copy()
    begins[1:] |= kind[1:] != kind[:-1]
    starts = np.flatnonzero(begins)
    stops = np.append(starts[1:], len(chars))
    blank = kind[starts] == SPACE
    led = starts[~blank & ~edge[starts]]
    begins[led[chars[led - 1] == 0x20]] = False
    begins[stops[blank & ~edge[stops]] - 1] = True

    quotes = np.flatnonzero((chars[:-1] == ord("'")) & begins[:-1] & ~edge[1:-1] & (kind[1:] == LETTER))
    first, second = chars[quotes + 1], chars[np.minimum(quotes + 2, len(chars) - 1)]
    pair = (np.isin(first, [ord("r"), ord("v")]) & (second == ord("e"))) | ((first == ord("l")) & (second == ord("l")))
    pair &= (quotes + 2 < len(chars)) & ~edge[np.minimum(quotes + 2, len(chars))]
    taken = np.where(np.isin(first, [ord(c) for c in "stmd"]), 1, np.where(pair, 2, 0))
    quotes, taken = quotes[taken > 0], taken[taken > 0]
    begins[quotes + 1] = False
    after = quotes + 1 + taken
    begins[after[after < len(chars)]] = True

    begins = np.flatnonzero(begins)
    ends = np.append(begins[1:], len(chars))[: len(begins)]
    return begins, ends, run_hashes(mixed(chars.astype(np.uint64) + np.uint64(1)), begins, ends)


class Lexicon:
    """A minimal acyclic automaton over UTF-8 bytes that numbers its pieces in byte order."""

    def __init__(self, keys: np.ndarray, targets: np.ndarray, skipped: np.ndarray, final: np.ndarray, bounds: np.ndarray, ids: np.ndarray) -> None:
        self.keys, self.targets, self.skipped, self.final, self.bounds, self.ids = keys, targets, skipped, final, bounds, ids

    @classmethod
    def compile(cls, entries: dict[bytes, list[int]]) -> Lexicon:
        """Add pieces in byte order; a state that can't grow any more is replaced by an equal earlier one."""
        states: list[tuple] = []  # (final, ((byte, state), ...)) of every finished state
        known: dict[tuple, int] = {}
        path: list[list] = [[False, []]]

        def finish(depth: int) -> None:
            while len(path) > depth + 1:
                final, edges = path.pop()
                state = (final, tuple(edges))
                if state not in known:
                    known[state] = len(states)
                    states.append(state)
                path[-1][1][-1] = (path[-1][1][-1][0], known[state])

        last = b""
        for piece in sorted(entries):
            common = len(os.path.commonprefix((last, piece)))
            finish(common)
            for byte in piece[common:]:
                path[-1][1].append((byte, -1))
                path.append([False, []])
            path[-1][0], last = True, piece
        finish(0)
        states.append((path[0][0], tuple(path[0][1])))

        sizes, rows = [], []  # pieces from each state on; (state * 256 + byte, target, pieces before it)
        for number, (final, edges) in enumerate(states):
            before = int(final)
            for byte, target in edges:
                rows.append((number * 256 + byte, target, before))
                before += sizes[target]
            sizes.append(before)
        keys, targets, skipped = np.array(rows, np.int64).reshape(-1, 3).T
        ids = [entries[piece] for piece in sorted(entries)]
        flat = np.fromiter((i for row in ids for i in row), np.int32)
        return cls(keys, targets, skipped, np.array([final for final, _ in states]), np.cumsum([0, *map(len, ids)]), flat)

    def save(self, path: str) -> None:
        """Write all tables as one array of 64-bit numbers, their lengths first."""
        tables = [self.keys, self.targets, self.skipped, self.final, self.bounds, self.ids]
        np.save(path, np.concatenate([[len(t) for t in tables], *tables]).astype(np.int64))

    @classmethod
    def load(cls, path: str) -> Lexicon:
        whole = np.load(path, mmap_mode="r")
        return cls(*np.split(whole[6:], np.cumsum(whole[:5])))

    def find(self, pieces: list[bytes]) -> np.ndarray:
        """The number of each piece, or -1."""
        raw = np.frombuffer(b"".join(pieces), np.uint8)
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        at = np.cumsum(lengths) - lengths
        state, number = np.full(len(pieces), len(self.final) - 1), np.zeros(len(pieces), np.int64)
        walking = np.flatnonzero(lengths > 0)
        step = 0
        while len(walking) and len(self.keys):
            key = state[walking] * 256 + raw[at[walking] + step]
            edge = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            there = self.keys[edge] == key
            state[walking] = np.where(there, self.targets[edge], -1)
            number[walking] += self.skipped[edge]
            step += 1
            walking = walking[there & (lengths[walking] > step)]
        return np.where((state >= 0) & (self.final[state] > 0) & (len(self.keys) > 0), number, -1)


def read_vocabulary(tokenizer_file: str) -> dict[str, Any]:
    """What a codec needs of a byte-level tokenizer file, in types that any worker can load."""
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = file.read()
    described = json.loads(spec)
    if described["pre_tokenizer"]["type"] != "ByteLevel" or described["pre_tokenizer"]["add_prefix_space"] or described["normalizer"]:
        raise ValueError("only byte-level vocabularies without normalizer and prefix space are supported")
    special = {token["content"]: token["id"] for token in described["added_tokens"]}
    letters = _byte_letters()
    back = {letter: b for b, letter in enumerate(letters)}
    tokens = described["model"]["vocab"] | special
    strings = [b""] * (max(tokens.values()) + 1)
    for token, i in tokens.items():
        strings[i] = bytes(back[c] for c in token) if all(c in back for c in token) else token.encode()
    return {
        "merges": Tokenizer.from_str(spec),
        "special": special,
        "letters": {b: letter for b, letter in enumerate(letters)},
        "lengths": np.fromiter(map(len, strings), np.int64, len(strings)),
        "bytes": np.frombuffer(b"".join(strings), np.uint8),
        "kinds": _kinds(),
    }


class Codec:
    """Encodes texts and decodes ids with a vocabulary from ``read_vocabulary``."""

    def __init__(self, vocabulary: dict[str, Any], lexicon: Lexicon) -> None:
        self.lexicon, self.merges, self.letters = lexicon, vocabulary["merges"].model, vocabulary["letters"]
        self.special, self.kinds = vocabulary["special"], vocabulary["kinds"]
        longest_first = sorted(self.special, key=len, reverse=True)
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")") if self.special else None
        self.lengths, self.bytes = vocabulary["lengths"], vocabulary["bytes"]
        self.starts = np.cumsum(self.lengths) - self.lengths

    def merged(self, piece: bytes) -> list[int]:
        """The ids that the vocabulary's merges give."""
        return [token.id for token in self.merges.tokenize(piece.decode("latin-1").translate(self.letters))]

    def parted(self, texts: list[str]) -> tuple[list[str], list[int]]:
        """The texts cut at special tokens, and how many parts each has."""
        if not self.special_pattern:
            return texts, [1] * len(texts)
        parts = [self.special_pattern.split(t) if any(s in t for s in self.special) else [t] for t in texts]
        return [p for row in parts for p in row], [len(row) for row in parts]

    def distinct(self, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The distinct pieces of ``texts``, the number of each piece in order, and each text's piece bounds."""
        parts, counts = self.parted(texts)
        whole = "".join(parts)
        begins, ends, hashes = _pieces(parts, self.kinds)
        edges = np.cumsum([0, *map(len, parts)])
        special = [k for k, part in enumerate(parts) if part in self.special]
        if special:  # such a part is one piece
            keep = np.ones(len(begins), bool)
            for k in special:
                inner = slice(np.searchsorted(begins, edges[k]) + 1, np.searchsorted(begins, edges[k + 1]))
                keep[inner] = False
            begins = begins[keep]
            ends = np.append(begins[1:], len(whole))
            hashes = hashes[keep]
            hashes[np.searchsorted(begins, edges[special])] = [np.uint64(self.special[parts[k]]) for k in special]
        _, first, number = np.unique(hashes, return_index=True, return_inverse=True)
        pieces = [whole[a:b] for a, b in zip(begins[first].tolist(), ends[first].tolist(), strict=True)]
        return pieces, number, np.searchsorted(begins, edges[np.cumsum([0, *counts])])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and each text's bounds in them."""
        pieces, number, bounds = self.distinct(texts)
        raw = [p.encode() for p in pieces]
        found = self.lexicon.find(raw)
        missing = np.flatnonzero(found < 0)
        merged = [[self.special[pieces[k]]] if pieces[k] in self.special else self.merged(raw[k]) for k in missing]
        sizes = np.zeros(len(pieces), np.int64)
        sizes[found >= 0] = np.diff(self.lexicon.bounds)[found[found >= 0]]
        sizes[missing] = [len(ids) for ids in merged]
        # Ids of pieces that were merged here follow those of the lexicon.
        pool = np.concatenate((self.lexicon.ids, np.fromiter((i for ids in merged for i in ids), np.int64)))
        start = np.zeros(len(pieces), np.int64)
        start[found >= 0] = self.lexicon.bounds[found[found >= 0]]
        start[missing] = len(self.lexicon.ids) + np.cumsum(sizes[missing]) - sizes[missing]
        ends = np.concatenate(([0], np.cumsum(sizes[number])))
        return pool[_ranges(start[number], sizes[number])].astype(np.int32), ends[bounds]

    def decode(self, ids: np.ndarray) -> bytes:
        return self.bytes[_ranges(self.starts[ids], self.lengths[ids])].tobytes()

    def decode_all(self, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
        """The text of each range of ids."""
        return [self.decode(ids[a:b]).decode("utf-8", "replace") for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers ``start .. start + size - 1`` of all ranges, joined."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


def _byte_letters() -> list[str]:
    """The character that stands for each byte in the vocabulary: itself if printable, else one from 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def _slices(texts: pa.Array) -> Iterator[list[str]]:
    """Whole texts, about SLICE_CHARS characters at a time; null reads as empty."""
    part, size = [], 0
    for lo in range(0, len(texts), 64):
        for text in texts.slice(lo, 64).to_pylist():
            part.append(text or "")
            size += len(part[-1])
            if size >= SLICE_CHARS:
                yield part
                part, size = [], 0
    if part:
        yield part


def build_lexicon(docs: DataFrame, vocabulary: Broadcast) -> str:
    """Count the pieces of all texts, compile the frequent ones and send the file to all executors; returns its name."""
    spark = docs.sparkSession

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(vocabulary.value, Lexicon.compile({}))
        for batch in batches:
            for texts in _slices(batch.column("text")):
                pieces, number, _ = codec.distinct(texts)
                yield pa.RecordBatch.from_arrays([pa.array(pieces, pa.string()), pa.array(np.bincount(number, minlength=len(pieces)))], ["piece", "n"])

    pieces = docs.select("text").mapInArrow(counted, "piece string, n long").groupBy("piece").agg(F.sum("n").alias("n"))
    frequent = pieces.orderBy(F.desc("n"), "piece").limit(LEXICON_PIECES).select("piece").toPandas()["piece"]
    codec = Codec(vocabulary.value, Lexicon.compile({}))
    lexicon = Lexicon.compile({p.encode(): codec.merged(p.encode()) for p in frequent if p and p not in codec.special})
    name = f"lexicon-{uuid.uuid4().hex}.npy"
    path = os.path.join(tempfile.mkdtemp(prefix="lexicon-"), name)
    lexicon.save(path)
    spark.sparkContext.addFile(path)
    return name


def encode_documents(docs: DataFrame, tokenizer_file: str, decode: bool = False) -> DataFrame:
    """Add the column ``ids`` (array<int>) with the token ids of ``text``; all other columns stay.

    Special tokens written out in a text get their ids; none are added. Null and empty texts have no ids. With ``decode``,
    the column ``decoded`` holds what the ids decode to, as ``decode_documents`` gives it, without another Python worker. Columns
    of ``docs`` that are called like those added are replaced.
    """
    added = ["ids", "decoded"] if decode else ["ids"]
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer_file))
    name = build_lexicon(docs, vocabulary)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(vocabulary.value, Lexicon.load(SparkFiles.get(name)))
        for batch in batches:
            done = 0
            for texts in _slices(batch.column("text")):
                ids, bounds = codec.encode(texts)
                rows = batch.slice(done, len(texts))
                done += len(texts)
                new = [pa.ListArray.from_arrays(bounds.astype(np.int32), ids)]
                if decode:
                    new.append(pa.array(codec.decode_all(ids, bounds), pa.string()))
                yield pa.RecordBatch.from_arrays([*rows.columns, *new], [*rows.schema.names, *added])

    docs = docs.drop(*added)
    fields = [StructField("ids", ArrayType(IntegerType())), StructField("decoded", StringType())]
    return docs.mapInArrow(encoded, StructType([*docs.schema, *fields[: len(added)]]))


def decode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Turn the column ``ids`` back into ``decoded``, special tokens included; broken UTF-8 becomes U+FFFD."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer_file))

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(vocabulary.value, Lexicon.compile({}))
        for batch in batches:
            column = batch.column("ids")
            ids, bounds = column.values.to_numpy(), column.offsets.to_numpy()
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(codec.decode_all(ids, bounds), pa.string())], [*batch.schema.names, "decoded"])

    docs = docs.drop("decoded")
    return docs.mapInArrow(decoded, StructType([*docs.schema, StructField("decoded", StringType())]))


def bpe_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode and decode ``docs``: ``doc_id``, ``n_tokens`` and SHA-256 digests of the ids and of the decoded text."""
    coded = decode_documents(encode_documents(docs.select("doc_id", "text"), tokenizer_file).drop("text"), tokenizer_file)
    joined = F.array_join(F.col("ids").cast("array<string>"), ",")
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(joined, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def bpe_query(spark: SparkSession, tables: str) -> DataFrame:
    """Token counts and digests of all documents with the byte-level vocabulary in TOKENIZER_DIR."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return bpe_digests(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))

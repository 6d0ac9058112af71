"""Token counts of the parts of a document, from one encoding of the whole.

Parts encoded one by one give other tokens than the document does. So each document is encoded once,
every token gets its span of bytes, and the spans are joined with those of the parts. A token
that reaches over a boundary counts for the part that holds its first byte.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: How the byte-level vocabularies part a text before merging.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space that PIECES can't match in one go, as its search would go back over every character.
LONG_BLANKS = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


def count_part_tokens(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Count tokens by part: ``doc_id``, ``part`` (from 0), ``n_chars``, ``n_tokens`` and ``n_crossing``.

    ``docs`` needs ``doc_id`` and ``parts``, an array of texts that joined make up the document: its fields,
    sections or lines, separators included. ``ranks_file`` is a byte-pair vocabulary of ``base64 rank`` lines. The ``n_tokens`` of
    a document's parts add up to the tokens of the whole; ``n_crossing`` of them reach into a later part.

    A null or empty part has no tokens but keeps its row. A document whose ``parts`` is null or empty has no rows. Text that spells
    a special token is ordinary text. Repeated rows are counted each.
    """
    with open(ranks_file, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, shared.value.splitlines())}
        encoding = tiktoken.Encoding("ranks", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})
        lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        lengths[list(ranks.values())] = list(map(len, ranks))
        for batch in batches:
            rows = [_by_part(parts, encoding, lengths) for parts in batch.column("parts").to_pylist()]
            sizes = [len(row[0]) for row in rows]
            columns = [np.concatenate([row[k] for row in rows]) for k in range(3)] if rows else [np.empty(0, np.int64)] * 3
            ids = batch.column("doc_id").take(pa.array(np.repeat(np.arange(len(rows)), sizes)))
            part = np.concatenate([np.arange(n, dtype=np.int32) for n in sizes]) if rows else np.empty(0, np.int32)
            yield pa.RecordBatch.from_arrays([ids, pa.array(part), *map(pa.array, columns)], ["doc_id", "part", "n_chars", "n_tokens", "n_crossing"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "parts").mapInArrow(counted, f"doc_id {kind}, part int, n_chars long, n_tokens long, n_crossing long")


def _tokens(text: str, encoding: tiktoken.Encoding) -> np.ndarray:
    """The tokens of a text. Very long white space is one piece, without its last character if a word follows."""
    found, done = [], 0
    for blanks in LONG_BLANKS.finditer(text):
        end = blanks.end() - (blanks.end() < len(text))
        found.append(encoding.encode_to_numpy(text[done : blanks.start()], disallowed_special=()))
        found.append(np.array(encoding._encode_single_piece(text[blanks.start() : end]), np.uint32))
        done = end
    return np.concatenate([*found, encoding.encode_to_numpy(text[done:], disallowed_special=())])


def _by_part(parts: list[str | None] | None, encoding: tiktoken.Encoding, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code points, tokens and crossing tokens of each part."""
    parts = [part or "" for part in parts or []]
    ends = np.cumsum([len(part.encode()) for part in parts], dtype=np.int64)
    token_ends = np.cumsum(lengths[_tokens("".join(parts), encoding)])
    token_starts = np.concatenate(([0], token_ends[:-1])).astype(np.int64)[: len(token_ends)]
    home = np.searchsorted(ends, token_starts, side="right")
    crossing = home[token_ends > ends[home]] if len(home) else home
    return np.fromiter(map(len, parts), np.int64, len(parts)), np.bincount(home, minlength=len(parts)), np.bincount(crossing, minlength=len(parts))


def token_counts_query(spark: SparkSession, tables: str) -> DataFrame:
    """Tokens of every line of every document, with the byte-level vocabulary in TOKENIZER_DIR."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    lines = F.split(F.coalesce("text", F.lit("")), r"(?<=\n)", -1)
    return count_part_tokens(docs.select("doc_id", lines.alias("parts")), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))

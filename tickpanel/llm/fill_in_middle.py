"""Rearrange texts so that a model learns to fill in a missing middle.

A text is cut at two random code points into prefix, middle and suffix, and the middle goes last. Cuts are drawn in code points
but made in bytes. Between the two stands a sparse index that lists only the characters of several bytes: a
cut's byte is its code point plus the extra bytes of the listed characters before it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: What marks the beginning of prefix, suffix and middle.
MARKS = ("<P>", "<S>", "<M>")
SLICE_BYTES = 1 << 22

_RESULT = "doc_id {}, n long, form string, prefix_chars long, middle_chars long, output string"


class WideCharacters:
    """The characters of several bytes in UTF-8 text, and the bytes that they have beyond one."""

    def __init__(self, utf8: np.ndarray) -> None:
        self.bytes = np.flatnonzero(utf8 >= 0xC0)
        lead = utf8[self.bytes]
        self.excess = np.cumsum(np.concatenate(([0], 1 + (lead >= 0xE0).astype(np.int64) + (lead >= 0xF0))))
        self.chars = self.bytes - self.excess[:-1]

    def byte_of(self, chars: np.ndarray) -> np.ndarray:
        return chars + self.excess[np.searchsorted(self.chars, chars)]

    def char_of(self, at: np.ndarray) -> np.ndarray:
        return at - self.excess[np.searchsorted(self.bytes, at)]


def fill_in_middle(docs: DataFrame, plain_percent: int = 10, spm_percent: int = 20, seed: int = 1) -> DataFrame:
    """Give every text in one of three forms: ``plain``, or with its middle last as ``psm`` (prefix first) or ``spm`` (suffix first).

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Of the texts, ``plain_percent`` stay as they are, as do empty texts and
    those that contain a mark; of the others, ``spm_percent`` begin with the suffix. All draws depend on ``doc_id`` and ``seed`` only.

    Returns a row per input row: ``doc_id``, ``n`` (code points), ``form``, ``prefix_chars``, ``middle_chars`` (both null if plain) and
    ``output``. A null text counts as empty. Rows that repeat an id, or have none, share their draws.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long").alias(f"draw{k}") for k in range(4)]
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", *draws).mapInArrow(lambda batches: _rearranged(batches, plain_percent, spm_percent), _RESULT.format(kind))


def restored(output: str | Column, form: str | Column) -> Column:
    """The original text, from an ``output`` of ``fill_in_middle`` and its ``form``."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    parts = F.split(output, "|".join(map(re.escape, MARKS)), -1)
    return F.when(form == "plain", output).when(form == "psm", F.concat(parts[1], parts[3], parts[2])).otherwise(F.concat(parts[2], parts[3], parts[1]))


def _rearranged(batches: Iterator[pa.RecordBatch], plain_percent: int, spm_percent: int) -> Iterator[pa.RecordBatch]:
    prefix_mark, suffix_mark, middle_mark = (mark.encode() for mark in MARKS)
    for batch in batches:
        texts = pc.fill_null(batch.column("text"), "").cast(pa.large_binary())
        sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
        begin = 0
        while begin < len(texts):  # whole texts, a few megabytes at a time
            end = max(begin + 1, int(np.searchsorted(sizes, (sizes[begin - 1] if begin else 0) + SLICE_BYTES, "right")))
            part, rows = texts.slice(begin, end - begin), batch.slice(begin, end - begin)
            begin = end
            whole = b"".join(part.to_pylist())
            edges = np.concatenate(([0], np.cumsum(pc.binary_length(part).to_numpy(zero_copy_only=False))))
            wide = WideCharacters(np.frombuffer(whole, np.uint8))
            chars = wide.char_of(edges)
            n = np.diff(chars)
            draw = [rows.column(f"draw{k}").to_numpy() for k in range(4)]
            cuts = np.sort([draw[0] % (n + 1), draw[1] % (n + 1)], axis=0)
            marked = np.zeros(len(n), bool)
            for mark in MARKS:
                marked |= pc.match_substring(part, mark).to_numpy(zero_copy_only=False)
            plain = (n == 0) | marked | (draw[2] % 100 >= 100 - plain_percent)
            form = np.where(plain, "plain", np.where(draw[3] % 100 < spm_percent, "spm", "psm"))
            output = []
            for kind, a, b, c, d in zip(form, edges[:-1], wide.byte_of(chars[:-1] + cuts[0]), wide.byte_of(chars[:-1] + cuts[1]), edges[1:], strict=True):
                prefix, suffix = prefix_mark + whole[a:b], suffix_mark + whole[c:d]
                if kind == "plain":
                    output.append(whole[a:d])
                else:
                    output.append((prefix + suffix if kind == "psm" else suffix + prefix) + middle_mark + whole[b:c])
            columns = [
                rows.column("doc_id"), pa.array(n), pa.array(form.tolist(), pa.string()), pa.array(cuts[0], mask=plain),
                pa.array(cuts[1] - cuts[0], mask=plain), pa.array(output, pa.binary()).cast(pa.string()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])


def fill_in_middle_query(spark: SparkSession, tables: str) -> DataFrame:
    """Form, cuts and digests of all documents, rearranged and put back."""
    done = fill_in_middle(spark.read.parquet(f"{tables}/documents.parquet"))
    return done.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored("output", "form"), 256).alias("restored_sha256"),
    )

"""Byte-level BPE token ids of whole texts, and the bytes they stand for."""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

RANK_FILE = "byte_bpe_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longer texts are encoded in pieces of about so many characters.
PIECE_CHARS = 100_000
#: No match of the split pattern crosses these places: white space after anything
#: else begins a match, and so does whatever follows a letter or digit of another kind.
_SPACE = r"\p{White_Space}"
#: Longer runs of white space are more than the split pattern's look-ahead can handle.
_LONG_SPACE = regex.compile(_SPACE + "{50000,}")
_SAFE_CUT = regex.compile(r"(?<=\S)(?=\s)|(?<=\p{L})(?=[^\s\p{L}])|(?<=\p{N})(?=[^\s\p{N}])")


@functools.lru_cache(maxsize=4)
def _encoding(path: str, pattern: str) -> tiktoken.Encoding:
    local = path if os.path.exists(path) else SparkFiles.get(os.path.basename(path))
    with open(local, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("corpus", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """Cut a long text where no match of the split pattern crosses, so that the ids stay the same."""
    start = 0
    while len(text) - start > size:
        cut = _SAFE_CUT.search(text, start + size)
        if cut is None:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def token_numbers(text: str, ranks: str, pattern: str = SPLIT_PATTERN) -> Iterator[list[int]]:
    """Token ids of a text of any length and content, in pieces.

    A very long run of white space is one match of the split pattern, but for
    its last character if more text follows, so it is encoded by itself.
    """
    tokenizer, start = _encoding(ranks, pattern), 0
    for run in _LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        yield from map(tokenizer.encode_ordinary, pieces(text[start:run.start()]))
        yield _encoding(ranks, r"\s+").encode_ordinary(text[run.start():end])
        start = end
    yield from map(tokenizer.encode_ordinary, pieces(text[start:]))


def rank_path(folder: str | None = None) -> str:
    """The rank file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


def encode(docs: DataFrame, ranks: str, id_col: str = "doc_id", text_col: str = "text",
           pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Token ids of every whole text: ``id_col, n_tokens, token_ids``.

    ``ranks`` is the path of a tiktoken rank file; the file is shipped to the
    executors.  ``token_ids`` holds the ids as little-endian unsigned 32-bit
    integers, which is a quarter of a column of arrays.  The text is split by
    ``pattern`` and has no special tokens.  Null and empty texts have no ids;
    rows that repeat an id are encoded each; other columns are not read.
    """
    docs.sparkSession.sparkContext.addFile(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [b"".join(np.array(part, dtype="<u4").tobytes() for part in token_numbers(text.as_py() or "", ranks, pattern))
                   for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                names=["id", "n_tokens", "token_ids"])

    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    return (rows.mapInArrow(run, "id long, n_tokens long, token_ids binary")
            .withColumnRenamed("id", id_col))


def decode(tokens: DataFrame, ranks: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add ``decoded``, the bytes that the ids of ``encode`` stand for; null ids have no bytes."""
    tokens.sparkSession.sparkContext.addFile(ranks)
    schema = StructType([*tokens.schema.fields, StructField("decoded", BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _encoding(ranks, pattern)
        for batch in batches:
            packed = batch.column(batch.schema.get_field_index("token_ids"))
            decoded = [tokenizer.decode_bytes(np.frombuffer(x.as_py() or b"", "<u4").tolist()) for x in packed]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())],
                                             names=[*batch.schema.names, "decoded"])

    return tokens.mapInArrow(run, schema)

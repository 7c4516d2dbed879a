"""Byte-level BPE encoding and decoding of whole texts.

BPE never merges across the words of its split pattern, so a text's ids are
its words' ids in order.  Every task keeps a table of the distinct words it
has met, encodes each of them once, and puts the ids back by the words'
positions.  Decoding joins ids with the vocabulary's pieces.

Token ids are kept as BINARY, little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, DataType, StringType, StructField, StructType
from tokenizers import Tokenizer

from ledgerlake.llm.shingles import text_slices

# A word here is a run of white space and what follows it up to the next white
# space: the split pattern always parts texts there.  These are the characters
# with Unicode's White_Space property.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORD = f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+"
# Distinct words that a task remembers; beyond that it starts a new table.
TASK_WORDS = 100_000

# The split pattern of byte-level BPE.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Words of these characters are split alike under every version of Unicode.
_LATIN = re.compile("[\\t-\\r -~\u00a1-\u024f]+")


def _with(schema: StructType, name: str, kind: DataType) -> StructType:
    return StructType([*schema.fields, StructField(name, kind)])


class WordEncoder:
    """Encodes single words exactly as the tokenizer definition's library does.

    Latin words take a faster encoder with the same merges; it needs ids that
    rise in merge order.  Other words, and those that hold an added token, go
    through the library itself."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        model = json.loads(definition)
        merges = [m if isinstance(m, str) else " ".join(m) for m in model["model"]["merges"]]
        order = [model["model"]["vocab"][m.replace(" ", "")] for m in merges]
        self.added = [t["content"] for t in model["added_tokens"]]
        self.fast = None
        if order == sorted(order) and model["pre_tokenizer"].get("use_regex") and not model["normalizer"]:
            own = {i for i in model["model"]["vocab"].values()}
            ranks = {piece: i for i, piece in enumerate(vocabulary_pieces(definition)) if i in own}
            self.fast = tiktoken.Encoding(
                "words", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={}
            ).encode_ordinary

    def encode(self, words: Iterable[str]) -> dict[str, bytes]:
        """Each word's ids."""
        out, rest = {}, []
        for word in words:
            plain = len(word) <= 1000 and _LATIN.fullmatch(word)
            if self.fast and plain and not any(t in word for t in self.added):
                out[word] = array("I", self.fast(word)).tobytes()
            else:
                rest.append(word)
        for word, found in zip(rest, self.tokenizer.encode_batch(rest, add_special_tokens=False)):
            out[word] = array("I", found.ids).tobytes()
        return out


@lru_cache(maxsize=2)
def _encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def _definition(docs: DataFrame, tokenizer_file: str) -> Broadcast:
    with open(tokenizer_file, encoding="utf-8") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())


def _encoded(batches: Iterator[pa.RecordBatch], definition: str, at: int) -> Iterator[pa.RecordBatch]:
    """The batches with a column of token ids of the texts in column ``at``."""
    encoder, known, split = _encoder(definition), {}, re.compile(WORD).findall
    for batch in batches:
        for row, _, offsets in text_slices(batch.column(at)):
            rows = batch.slice(row, len(offsets) - 1)
            parts = [split(text or "") for text in rows.column(at).to_pylist()]
            if len(known) > TASK_WORDS:
                known = {}
            known |= encoder.encode(set().union(*parts) - known.keys())
            out = [b"".join(map(known.__getitem__, words)) for words in parts]
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, pa.array(out, pa.binary())], names=[*rows.schema.names, "token_ids"]
            )


def with_token_ids(docs: DataFrame, tokenizer_file: str, text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``token_ids``: each text's ids as the tokenizer
    file's own library gives them, without added special tokens.

    The tokenizer must split words by byte-level BPE.  NULL and empty texts
    have no ids (an empty value).  A column called ``token_ids`` is replaced;
    all others are kept, repeated rows included.
    """
    held = _definition(docs, tokenizer_file)
    docs = docs.drop("token_ids")
    at = docs.columns.index(text_col)
    return docs.mapInArrow(
        lambda batches: _encoded(batches, held.value, at), _with(docs.schema, "token_ids", BinaryType())
    )


def vocabulary_pieces(definition: str) -> list[bytes]:
    """The bytes that each id stands for, by id.

    Byte-level vocabularies write a printable byte as itself and the others as
    the characters from U+0100 on, in byte order."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}
    vocabulary = Tokenizer.from_str(definition).get_vocab(with_added_tokens=True)
    pieces = [b""] * (max(vocabulary.values(), default=-1) + 1)
    for piece, i in vocabulary.items():
        plain = all(c in byte_of for c in piece)
        pieces[i] = bytes(byte_of[c] for c in piece) if plain else piece.encode()
    return pieces


@lru_cache(maxsize=2)
def _pieces(definition: str) -> np.ndarray:
    """The vocabulary's pieces, and an empty one for ids beyond them."""
    return np.array([*vocabulary_pieces(definition), b""], dtype=object)


def _decoded(batches: Iterator[pa.RecordBatch], definition: str, at: int, name: str) -> Iterator[pa.RecordBatch]:
    """The batches with a column ``name`` of the texts that column ``at`` encodes."""
    pieces = _pieces(definition)
    for batch in batches:
        texts = []
        for ids in batch.column(at):
            codes = np.minimum(np.frombuffer(ids.as_py() or b"", dtype="<u4"), len(pieces) - 1)
            texts.append(b"".join(pieces[codes].tolist()).decode("utf-8", "replace"))
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, name]
        )


def with_decoded_text(encoded: DataFrame, tokenizer_file: str, output_col: str = "decoded") -> DataFrame:
    """``encoded`` with the text that its ``token_ids`` stand for, special
    tokens included.  Ids without a piece add nothing, bytes that aren't UTF-8
    become U+FFFD, and NULL ids decode to the empty text."""
    held = _definition(encoded, tokenizer_file)
    encoded = encoded.drop(output_col)
    at = encoded.columns.index("token_ids")
    return encoded.mapInArrow(
        lambda batches: _decoded(batches, held.value, at, output_col), _with(encoded.schema, output_col, StringType())
    )


def with_round_trip(docs: DataFrame, tokenizer_file: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` and ``decoded`` in place of the text: both
    steps in one Python worker per task, which halves the tasks' memory."""
    held = _definition(docs, tokenizer_file)
    docs = docs.drop("token_ids", "decoded")
    at = docs.columns.index(text_col)
    width = len(docs.columns)
    kept = [i for i in range(width) if i != at]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = (batch.select([*kept, width]) for batch in _encoded(batches, held.value, at))
        return _decoded(encoded, held.value, len(kept), "decoded")

    schema = _with(docs.drop(text_col).schema, "token_ids", BinaryType())
    return docs.mapInArrow(run, _with(schema, "decoded", StringType()))

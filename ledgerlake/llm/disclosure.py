"""Personal data, and the words that give it away.

Addresses, numbers and the like are found by pattern.  A word may disclose
such an entity too, when it hardly ever appears without it.  The corpus tells
how strongly: the disclosure of entity ``e`` by word ``w`` is the pointwise
mutual information ``log2(p(w, e) / (p(w) p(e)))``, which reaches the
entity's whole information ``-log2 p(e)`` when ``w`` appears only with ``e``.
The gap between the two is ``-log2 p(e | w)``, in bits.  All of these are
shares of the different texts, so it doesn't matter how often a text repeats a
word or how far from the entity.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from ledgerlake.llm.shingles import NOT_LETTERS, distinct, shingle_hashes, text_slices, word_hashes
from ledgerlake.llm.storage import settled

KINDS = ("email", "ip", "card", "phone")
TERM = "term"
# Texts that aren't near copies of each other in which a word must have met the
# entity.
MIN_CONTEXTS = 5
# A word within this many bits of full disclosure is generalised, and one
# within the smaller number is removed.
GENERALISE_BITS = 1.0
REMOVE_BITS = 0.1
# Rows that a task collects before it hands them on.
PART_ROWS = 1 << 18
# Disclosing words are applied in blocks of this many, held by every task.
BLOCK_TERMS = 1 << 21

_SLOT_BITS = 22
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
# A failed match can't succeed from the middle of the same run of digits, so
# each run is tried once.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

SPANS = ArrayType(
    StructType(
        [StructField("kind", StringType()), StructField("start", LongType()), StructField("end", LongType())]
    )
)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            last = domain.end()
            yield start, last
        at = text.find("@", max(at + 1, last))


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def find_entities(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every entity, by kind as in KINDS, then start."""
    out = [("email", *span) for span in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
            out.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and _luhn(digits):
            out.append(("card", *m.span()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
                out.append(("phone", *m.span()))
    return out


def _slots(rows: DataFrame, column: str) -> np.ndarray:
    """A table of fixed size that tells tasks which hashes may matter, whatever
    their number."""
    slot = F.shiftrightunsigned(column, 64 - _SLOT_BITS).cast("int").alias("slot")
    slots = np.zeros(1 << _SLOT_BITS, dtype=bool)
    slots[rows.select(slot).distinct().toArrow().column("slot").to_numpy()] = True
    return slots


def _entity_hash(text: str, kind: str, start: int, end: int) -> int:
    value = f"{kind}:{text[start:end].lower()}".encode()
    found = word_hashes(np.frombuffer(value, np.uint8), np.array([0, len(value)]), np.zeros(256, dtype=bool))[0]
    return int(found.view(np.int64)[0])


def _together(batches: Iterator[pa.RecordBatch], wanted: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    """(entity, term, copy, context) for every entity of every text: with each
    word of the text for the ``wanted`` entities, or once with term 0.  The
    context is the text's least shingle hash, which near copies mostly share."""

    def packed(parts: list) -> pa.RecordBatch:
        columns = np.concatenate([np.zeros((4, 0), np.int64), *parts], axis=1)
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["entity", "term", "copy", "context"])

    for batch in batches:
        parts, size = [], 0
        for row, raw, offsets in text_slices(batch.column(0)):
            texts = batch.column(0).slice(row, len(offsets) - 1).to_pylist()
            found = [find_entities(text) if text else [] for text in texts]
            if not any(found):
                continue
            shingles, edges = shingle_hashes(raw, offsets)
            if wanted is not None:
                hashes, bounds, _ = word_hashes(raw, offsets, NOT_LETTERS)
            for i in (i for i, entities in enumerate(found) if entities):
                copy, terms = batch.column(1)[row + i].as_py(), np.zeros(1, np.int64)
                context = int(shingles[edges[i] : edges[i + 1]].min().astype(np.int64))
                entities = {_entity_hash(texts[i], *entity) for entity in found[i]}
                if wanted is not None:
                    entities = {e for e in entities if wanted[(e % (1 << 64)) >> (64 - _SLOT_BITS)]}
                    terms = distinct(hashes[bounds[i] : bounds[i + 1]]).view(np.int64) if entities else terms
                for entity in entities:
                    part = np.empty((4, len(terms)), np.int64)
                    part[0], part[1], part[2], part[3] = entity, terms, copy, context
                    parts.append(part)
                    size += len(terms)
                    if size >= PART_ROWS:
                        yield packed(parts)
                        parts, size = [], 0
        yield packed(parts)


def disclosing_terms(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Words that disclose an entity: ``term`` (the word's hash) and ``bits``,
    how far the word is from disclosing the entity it reveals most.

    Every different text counts once: those with the word and the entity
    against all with the word.  A word needs MIN_CONTEXTS texts with the entity
    that aren't near copies of each other, as those prove nothing, and must be
    nearer to disclosing it than to having nothing to do with it."""
    context, schema = docs.sparkSession.sparkContext, "entity long, term long, copy long, context long"
    texts = docs.select(F.col(text_col).cast("string").alias("text")).where("text IS NOT NULL")
    texts = texts.select("text", F.xxhash64("text").alias("copy"))

    def counted(rows: DataFrame) -> DataFrame:
        return (
            rows.distinct()
            .groupBy("entity", "term", "context")
            .count()
            .groupBy("entity", "term")
            .agg(F.sum("count").alias("n"), F.count(F.lit(1)).alias("contexts"))
            .where(F.col("contexts") >= MIN_CONTEXTS)
        )

    entities = settled(counted(texts.mapInArrow(_together, schema)).select("entity", F.col("n").alias("n_entity")))
    if entities.isEmpty():
        return entities.select(F.col("entity").alias("term"), F.lit(0.0).alias("bits"))
    frequent = context.broadcast(_slots(entities, "entity"))
    pairs = settled(counted(texts.mapInArrow(lambda batches: _together(batches, frequent.value), schema)))
    copies = settled(texts.groupBy("copy").count())
    held = context.broadcast((_slots(pairs, "term"), _slots(copies.where("count > 1"), "copy")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """(term, copy, times): texts that may have copies are named, others summed."""
        wanted, repeated = held.value
        for batch in batches:
            names = batch.column(1).to_numpy()
            named = repeated[names.view(np.uint64) >> np.uint64(64 - _SLOT_BITS)]
            for row, raw, offsets in text_slices(batch.column(0)):
                hashes, bounds, _ = word_hashes(raw, offsets, NOT_LETTERS)
                single = [np.zeros(0, np.uint64)]
                for i in range(len(offsets) - 1):
                    own = distinct(hashes[bounds[i] : bounds[i + 1]])
                    own = own[wanted[own >> np.uint64(64 - _SLOT_BITS)]]
                    if named[row + i]:
                        columns = own.view(np.int64), np.full(len(own), names[row + i]), np.ones(len(own), np.int64)
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["term", "copy", "times"])
                    else:
                        single.append(own)
                terms, times = np.unique(np.concatenate(single), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(terms.view(np.int64)), pa.nulls(len(terms), pa.int64()), pa.array(times)],
                    names=["term", "copy", "times"],
                )

    everywhere = (
        texts.mapInArrow(count, "term long, copy long, times long")
        .groupBy("term", "copy")
        .agg(F.when(F.col("copy").isNull(), F.sum("times")).otherwise(1).alias("times"))
        .groupBy("term")
        .agg(F.sum("times").alias("times"))
    )
    bits = F.greatest(F.lit(0.0), F.log2(F.col("times") / F.col("n")))
    whole = F.log2(F.lit(copies.count()) / F.col("n_entity"))
    return (
        pairs.join(entities, "entity")
        .join(everywhere, "term")
        .select("term", bits.alias("bits"), whole.alias("whole"))
        .where((F.col("bits") <= GENERALISE_BITS) & (F.col("bits") < F.col("whole") / 2))
        .groupBy("term")
        .agg(F.min("bits").alias("bits"))
    )


def _marked(docs: DataFrame, text_col: str, output_col: str, masked: bool) -> DataFrame:
    """``docs`` with its private spans in ``output_col``, or with the spans masked
    in the text.  Either way a task needs one Python worker."""
    spark = docs.sparkSession
    terms = settled(disclosing_terms(docs, text_col))
    n = max(1, math.ceil(terms.count() / BLOCK_TERMS))
    docs = docs.drop(output_col)
    plain = docs.schema
    schema = StructType([*plain.fields, StructField(output_col, SPANS)])
    at = docs.columns.index(text_col)
    for block in range(n):
        own = terms.where(F.pmod(F.xxhash64("term"), F.lit(n)) == block).orderBy("term").toArrow()
        keys = own.column("term").to_numpy().view(np.uint64)
        order = np.argsort(keys)
        held = spark.sparkContext.broadcast((keys[order], own.column("bits").to_numpy()[order] <= REMOVE_BITS))
        mask = masked and block == n - 1

        def mark(batches, held=held, first=block == 0, mask=mask):
            keys, removed = held.value
            for rows, raw, offsets in _sliced(batches, at):
                texts = rows.column(at).to_pylist()
                if first:
                    spans = [find_entities(text) if text else [] for text in texts]
                else:
                    spans = [[tuple(s.values()) for s in own] for own in rows.column(len(schema) - 1).to_pylist()]
                if len(keys):
                    hashes, bounds, starts = word_hashes(raw, offsets, NOT_LETTERS)
                    place = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
                    for hit in np.flatnonzero(keys[place] == hashes):
                        i = int(np.searchsorted(bounds, hit, side="right")) - 1
                        text = texts[i]
                        start = len(raw[offsets[i] : starts[hit]].tobytes().decode())
                        end = start + 1
                        while end < len(text) and (text[end] > "\x7f" or text[end].isalpha()):
                            end += 1
                        if all(end <= s or e <= start for _, s, e in spans[i]):
                            spans[i].append((TERM + "!" * bool(removed[place[hit]]), start, end))
                columns = rows.columns[: len(plain)]
                if mask:
                    columns[at] = pa.array(list(map(_masked, texts, spans)), columns[at].type)
                    yield pa.RecordBatch.from_arrays(columns, names=plain.names)
                else:
                    packed = [[{"kind": k, "start": s, "end": e} for k, s, e in own] for own in spans]
                    yield pa.RecordBatch.from_arrays([*columns, pa.array(packed, _ARROW_SPANS)], names=schema.names)

        docs = docs.mapInArrow(mark, plain if mask else schema)
        if n > 1:
            docs = settled(docs)
    return docs


def _sliced(batches: Iterator[pa.RecordBatch], at: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """The batches in slices of little text, each with the bytes and the row
    offsets of its column ``at``."""
    for batch in batches:
        for row, raw, offsets in text_slices(batch.column(at)):
            yield batch.slice(row, len(offsets) - 1), raw, offsets


def with_private_spans(docs: DataFrame, text_col: str = "text", output_col: str = "spans") -> DataFrame:
    """``docs`` with an array of ``(kind, start, end)``: entities by kind as in
    KINDS, then disclosing words as ``term`` (to generalise) or ``term!`` (to
    remove).  Positions are code points, the end exclusive.

    NULL and empty texts have no spans.  Disclosing words overlapping an
    entity are left to it.  A column called ``output_col`` is replaced; all
    others and repeated rows are kept.
    """
    return _marked(docs, text_col, output_col, masked=False)


_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def _masked(text: str | None, spans: list[tuple[str, int, int]]) -> str | None:
    if not spans:
        return text
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if end <= at:
            continue
        out.append(text[at : max(at, start)])
        out.append("" if kind.endswith("!") else f"[{kind}]")
        at = end
    return "".join([*out, text[at:]])


def sanitised(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text_col`` replaced by its kind in
    brackets, disclosing words by ``[term]`` or, the strongest, by nothing.
    All rows and columns stay, in order; NULL texts stay NULL."""
    return _marked(docs, text_col, "_private_spans", masked=True)

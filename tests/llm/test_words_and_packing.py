"""Spelling variants, collocations and packing against plain versions on made-up
texts, odd ones included."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import collocations, packing, spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(texts: list[str | None]) -> set[tuple]:
    lower = lambda text: re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    count = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", lower(t)) if len(w) >= 5)
    count = {w: n for w, n in count.items() if n >= 3}
    near = {w: [v for v in count if one_edit(w, v)] for w in count}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-count[v], v), default=None)
        form[word] = best if best and count[best] >= 2 * count[word] else None

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    return {(w, form[w], root(w), n, len(near[w]), count.get(form[w])) for w, n in count.items()}


@pytest.mark.parametrize("crowd", [spelling_variants.CROWD, 2])
def test_spelling_variants_equal_brute_force(spark, monkeypatch, crowd):
    monkeypatch.setattr(spelling_variants, "CROWD", crowd)
    rng = random.Random(3)
    base = ["".join(rng.choice("abé") for _ in range(rng.randrange(4, 10))) for _ in range(60)]
    base += ["prefix" + "".join(rng.choice("xyz") for _ in range(4)) for _ in range(60)] + ["a" * 3000, "a" * 2999 + "b"]
    texts = [None, "", "1 2 3", "Abcde×fghij"] * 2
    for word in base:
        for _ in range(rng.randrange(1, 12)):
            at = rng.randrange(len(word))
            texts.append(rng.choice([word, word.upper(), word[:at] + word[at + 1 :], word[:at] + "b" + word[at:]]) + ".")
    docs = spark.createDataFrame([(t, 1, "x") for t in texts * 3], "text string, n long, word string")
    found = spelling_variants.spelling_variants(docs).collect()
    assert len(found) == len(set(found)) > 100
    assert set(map(tuple, found)) == plain_variants(texts * 3)
    assert spelling_variants.spelling_variants(docs.limit(0)).count() == 0


def plain_collocations(docs: list[tuple], least: int, top: int) -> set[tuple]:
    grams, total = defaultdict(Counter), Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for k in range(1, 6):
                grams[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = set()
    for lang, count in grams.items():
        phrases = [p for p, a in count.items() if len(p) > 1 and a >= least]
        rows = []
        for p in phrases:
            a = count[p]
            around = (q for q in phrases if len(q) > len(p) and count[q] >= a)
            if any(q[i : i + len(p)] == p for q in around for i in range(len(q) - len(p) + 1)):
                continue
            cuts = [(1000 * a * total[lang] // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            rows.append((-score, -a, " ".join(p).encode(), a, count[p[:k]], count[p[k:]]))
        for rank, (score, _, phrase, a, left, right) in enumerate(sorted(rows)[:top], 1):
            out.add((lang, rank, phrase.decode(), a, left, right, total[lang], -score))
    return out


def test_collocations_equal_brute_force(spark):
    rng = random.Random(8)
    vocabulary = ["New", "york", "city", "of", "the", "a\x01b", "ü", "x\xa0y", "\U0001f600"]
    docs = [(None, None), ("en", ""), ("en", " .\t,"), ("", "the city"), ("und", "of the"), (None, "of the")]
    for _ in range(300):
        words = rng.choices(vocabulary, range(9, 0, -1), k=rng.randrange(1, 60))
        text = "".join(w + rng.choice([" ", " ", " ", "\t", ". ", "\n", "  "]) for w in words)
        docs.append((rng.choice(["en", "de", None]), text.replace("of the", "in the middle of the")))
    table = spark.createDataFrame([(*d, 1, "x") for d in docs], "lang string, text string, n long, phrase string")
    found = collocations.collocations(table, top=40, min_count=5).collect()
    assert len(found) > 80
    assert set(map(tuple, found)) == plain_collocations(docs, 5, 40)
    assert collocations.collocations(table.limit(0)).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    a, left, right, n = 7_000_000_000_003, 7_000_000_000_017, 9_000_000_000_011, 17_000_000_000_000_077
    rows = [("en", [], n), ("en", ["one"], left), ("en", ["two"], right), ("en", ["one", "two"], a)]
    counts = spark.createDataFrame(rows, "lang string, words array<string>, n long")
    found = collocations.ranked_phrases(counts, 5).collect()
    assert [tuple(row) for row in found] == [("en", 1, "one two", a, left, right, n, 1000 * a * n // (left * right))]


def fewest(lengths: list[int], capacity: int) -> int:
    """The least number of sequences, by trying every seat."""
    best = len(lengths)

    def seat(at: int, used: list[int]) -> None:
        nonlocal best
        if len(used) >= best:
            return
        if at == len(lengths):
            best = len(used)
            return
        for k in {used[k]: k for k in range(len(used)) if used[k] + lengths[at] <= capacity}.values():
            used[k] += lengths[at]
            seat(at + 1, used)
            used[k] -= lengths[at]
        seat(at + 1, [*used, lengths[at]])

    seat(0, [])
    return best


def test_packing_plans_use_the_fewest_sequences():
    rng = random.Random(4)
    for _ in range(500):
        capacity = rng.choice([10, 20, 30])
        lengths = sorted((rng.randint(1, capacity) for _ in range(rng.randint(0, 9))), reverse=True)
        plan = packing.packing_plan(Counter(lengths), capacity)
        seated = Counter()
        for filling in plan:
            assert sum(length * copies for length, copies in filling.pieces) <= capacity
            for length, copies in filling.pieces:
                seated[length] += copies * filling.sequences
        assert seated == Counter(lengths)
        assert sum(filling.sequences for filling in plan) == fewest(lengths, capacity)


def test_packed_sequences_hold_every_token_once(spark):
    rng = random.Random(6)
    ids = {i: [rng.randrange(50_000) for _ in range(rng.choice([0, 1, 5, 30, 63, 64, 65, 200, 640]))] for i in range(400)}
    rows = [(i, b"".join(t.to_bytes(4, "little") for t in own), 5) for i, own in ids.items()]
    rows += [(7, rows[7][1], 5), (None, None, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, token_ids binary, length long").repartition(5)
    found = packing.packed_sequences(docs, capacity=64, end_id=2).collect()
    whole = {i: [*own, 2] for i, own in ids.items()} | {None: [2]}
    at = defaultdict(list)
    for row in found:
        assert row.length == 64 or row.piece == 0
        part = whole[row.doc_id][row.start : row.start + row.length]
        assert len(part) == row.length
        assert row.ids_crc32 == zlib.crc32(b"".join(t.to_bytes(4, "little") for t in part))
        at[row.sequence_id].append((row.offset, row.length))
    copies = Counter(row.doc_id for row in found for _ in range(row.length))
    assert copies == Counter({i: len(own) * (1 + (i == 7)) for i, own in whole.items()})
    for seats in at.values():
        end = 0
        for offset, length in sorted(seats):
            assert offset == end
            end += length
        assert end <= 64
    assert len(at) <= -(-sum(copies.values()) // 64) + 2
    assert packing.packed_sequences(docs.where(F.lit(False))).count() == 0

"""Corpus operators against plain versions on small made-up rows, odd ones
included: NULLs, empty and very long texts, ties, repeats and empty tables."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerlake.llm import (
    bpe,
    contamination,
    disclosure,
    near_duplicates,
    quality_ranking,
    quality_rules,
    revisits,
    site_style,
    toxicity,
    url_rules,
)

SCHEMA = "doc_id long, text string, id long, n long"


def words(rng: random.Random, n: int, vocabulary: int = 400) -> list[str]:
    letters = str.maketrans("0123456789", "abcdefghij")
    return [f"w{rng.randrange(vocabulary)}".translate(letters) for _ in range(n)]


def table(spark, texts):
    """Documents with two further columns whose names operators use inside."""
    return spark.createDataFrame([(i, t, 7, None) for i, t in enumerate(texts)], SCHEMA)


def shingles(text: str | None) -> set[tuple[str, ...]]:
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(5)
    texts = [None, "", " \t", "One two", "one  TWO", "x", " ".join(words(rng, 30_000))]
    for _ in range(12):
        base = words(rng, rng.choice([8, 60, 200]))
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = "edited"
            texts.append(" ".join(copy))
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    rows = near_duplicates.near_duplicates(table(spark, texts), percent=85).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in rows) == [
        (i, len(sets[i]), group[i], group[i] == i) for i in range(len(texts))
    ]


def test_large_families_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 300)
    base = words(random.Random(2), 100)
    texts = [" ".join([*base[:k], "new", *base[k + 1 :]]) for k in range(0, 40, 2)]
    rows = near_duplicates.near_duplicates(table(spark, texts), percent=85).collect()
    assert {r.component_id for r in rows} == {0} and sum(r.kept for r in rows) == 1


def test_near_duplicates_of_nothing(spark):
    assert near_duplicates.near_duplicates(table(spark, []), percent=85).count() == 0


def test_sketch_agreement_estimates_similarity():
    rng = np.random.default_rng(1)
    shared, a, b = (rng.integers(0, 2**63, n).astype(np.uint64) for n in (600, 200, 200))
    flat = np.concatenate([shared, a, shared, b])
    one, two = near_duplicates.sketch(flat, np.array([0, 800, 1600]), 1200)
    assert abs((one == two).mean() - 0.6) < 0.06
    few = near_duplicates.sketch(shared[:1], np.array([0, 1]), 60)
    assert (few != near_duplicates._UNFILLED).all()


def test_contained_items_equal_brute_force(spark):
    rng = random.Random(9)
    items = [" ".join(words(rng, n)) for n in (12, 30, 60, 90, 300)] + ["", None, "short one"]
    few = [" ".join(words(rng, n, 10**6)) for n in range(1, 10) for _ in range(20)]
    texts = [None, "", "short one", "a short one here", "a short one is in this text", "one short"]
    texts += [" ".join([*words(rng, 300), item, *words(rng, 300)]) for item in few]
    items_and_few = items + few
    for item in items[:5]:
        own = item.split()
        for cut in (0, 2, len(own) // 2):
            texts.append(" ".join([*words(rng, 5000), *own[cut:], *words(rng, 40)]))
    item_rows = spark.createDataFrame(list(enumerate(items_and_few)), "item_id long, text string")
    docs = table(spark, texts)
    item_sets, text_sets = [shingles(i) for i in items_and_few], [shingles(t) for t in texts]
    want = {
        (d, i)
        for d, own in enumerate(text_sets)
        for i, item in enumerate(item_sets)
        if item and 100 * len(item & own) >= 80 * len(item)
    }
    # Items shorter than a shingle are found inside texts that have shingles.
    short = {
        (d, i)
        for i, item in enumerate(items_and_few)
        if item and len(item.split()) < 5
        for d, text in enumerate(texts)
        if text and len(text.split()) >= 5 and f" {item} " in f" {text} "
    }
    found = contamination.contained_items(docs, item_rows)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == want | short and len(want) >= 106 and len(short) >= 81
    left = {r.doc_id for r in contamination.without_items(docs, item_rows).collect()}
    assert left == set(range(len(texts))) - {d for d, _ in want}
    assert contamination.contained_items(docs, item_rows.limit(0)).count() == 0


def test_bpe_equals_its_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    texts = [None, "", "  ", "a  b\n\n c\t", "it's <|endoftext|> x<|endoftext|>", "é́ 漢字　١٢ \x1c!", "b" * 30_000]
    texts += ["  x y", "don't  \r\n 'll", "🏽👍 z"]
    encoded = bpe.with_token_ids(table(spark, texts), path)
    for row in bpe.with_decoded_text(encoded, path).collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False) == (row.text or "")
    assert bpe.with_token_ids(table(spark, []), path).count() == 0


def test_tokenised_documents_come_with_their_decoded_text(spark):
    texts = ["it's  a b\n", "漢字 z", "", None]
    docs = table(spark, texts).withColumn("n_chars", F.length("text"))
    rows = corpus_pipeline.tokenise(spark, docs, "").orderBy("doc_id").collect()
    assert [r.text for r in rows] == ["it's  a b\n", "漢字 z", "", ""]
    assert all(len(r.token_ids) == 4 * r.n_tokens for r in rows)


def test_personal_data_is_found_and_disclosing_words_are_masked(spark):
    # Invented people and numbers.
    rng = random.Random(4)
    texts = [None, "", "no data", "1" * 5000, "x@y", "call +1 (555) 010-7788 or 4111 1111 1111 1111, 10.0.0.256 10.0.0.25"]
    for _ in range(8):
        texts.append(" ".join([*words(rng, 12), "Zanzibert mail z.b@corp.example.com", *words(rng, 12)]))
    texts += [" ".join(words(rng, 50)) + " mail" for _ in range(60)]
    docs = table(spark, texts)
    spans = {r.doc_id: [(s.kind, texts[r.doc_id][s.start : s.end]) for s in r.spans] for r in disclosure.with_private_spans(docs).collect()}
    assert spans[5] == [("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-7788")] and not any(spans[i] for i in range(5))
    assert spans[6] == [("email", "z.b@corp.example.com"), ("term!", "Zanzibert")]
    clean = {r.doc_id: r.text for r in disclosure.sanitised(docs).collect()}
    assert clean[0] is None and clean[2] == "no data" and " mail [email] " in clean[6] and "Zanz" not in clean[6]


def test_repeated_names_far_from_their_address_are_masked(spark):
    # Invented people and addresses.
    rng = random.Random(12)
    texts = []
    for _ in range(8):
        texts.append(" ".join(["Quillonby", *words(rng, 20), "Quillonby met Quillonby", *words(rng, 30), "q.b@corp.example.com"]))
    texts += [" ".join(words(rng, 50)) + " met" for _ in range(60)]
    # Copies of one text prove nothing about its words.
    texts += ["Vexworth " + " ".join(words(rng, 30)) + " v.w@corp.example.com"] * 20
    clean = [r.text for r in disclosure.sanitised(table(spark, texts)).orderBy("doc_id").collect()]
    assert all("Quillonby" not in text and " met " in text and text.endswith("[email]") for text in clean[:8])
    assert clean[8:68] == texts[8:68] and all(text.startswith("Vexworth ") for text in clean[68:])


def test_texts_are_masked_in_one_python_step(spark):
    # Each further step would hold another Python worker in every task.
    docs = table(spark, ["call +1 (555) 010-7788", None, ""])  # An invented number.
    clean = disclosure.sanitised(docs)
    plan = clean._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1
    assert [r.text for r in clean.orderBy("doc_id").collect()] == ["call [phone]", None, ""]


def test_quality_ranking_and_rules_part_good_from_poor(spark):
    rng = random.Random(6)
    good = [" ".join(words(rng, rng.randrange(30, 300), 5000)).capitalize() + "." for _ in range(150)]
    poor = [" ".join(w + "###" for w in words(rng, 60, 5000)) for _ in range(75)] + ["BUY NOW!! " * 40] * 75
    texts = [*good, *poor, None, ""]
    docs = table(spark, texts).withColumn("label", F.when(F.col("doc_id") < 300, (F.col("doc_id") < 150).cast("int")))
    rows = quality_ranking.with_features(docs)
    model = quality_ranking.fit_ranking(rows.where("doc_id % 3 > 0"))
    scored = rows.select("doc_id", "label", model.score().alias("score")).collect()
    assert all(0 <= r.score <= 1 for r in scored) and len(scored) == len(texts)
    held = [r for r in scored if r.doc_id % 3 == 0 and r.label is not None]
    assert np.mean([(r.score >= quality_ranking.ACCEPT) == (r.label == 1) for r in held]) > 0.95
    assert quality_ranking.fit_ranking(rows.where("label = 1")).score() is not None

    counted = quality_rules.with_statistics(docs).withColumn("poor", F.col("label") == 0)
    rules = quality_rules.learn_rules(counted)
    judged = counted.withColumn("rejected", quality_rules.verdict(rules).isNotNull()).where("poor IS NOT NULL")
    assert judged.where("rejected = poor").count() > 0.95 * 300
    assert quality_rules.learn_rules(counted.limit(0)) == []


def test_quality_ranking_learns_from_every_labelled_document(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(24_000, len(quality_ranking.FEATURES)))
    # Three poor documents are fewer than there are blocks to compare documents in.
    for n_poor in (9_000, 3):
        labels = (np.arange(len(x)) >= n_poor).astype(int)
        values = x + labels[:, None]
        rows = spark.createDataFrame(
            pd.DataFrame({"doc_id": np.arange(len(x)), "label": labels, "_features": values.tolist()})
        )
        model = quality_ranking.fit_ranking(rows)
        worth = values @ np.array(model.weights)
        assert model.cut == pytest.approx(np.quantile(worth, n_poor / len(x)), abs=1e-9)
        keyed = rows.withColumn("at", F.xxhash64("doc_id"))
        blocks = quality_ranking.comparison_blocks(keyed, len(x) - n_poor, n_poor)
        seen = set()
        for row in blocks.collect():
            own = np.frombuffer(row.features).reshape(-1, x.shape[1])
            pairs = quality_ranking.preference_pairs(np.frombuffer(row.labels, dtype=np.int64))
            seen |= {own[i, 0] for i in np.concatenate(pairs)}
        assert seen == set(values[:, 0])


def test_preference_loss_counts_every_pair_of_a_good_and_a_poor_document():
    rng = np.random.default_rng(5)
    x, weights = rng.normal(size=(700, 3)), np.array([0.5, -1.0, 2.0])
    labels = (rng.random(700) < 0.6).astype(int)
    gaps = (x[labels == 1][:, None] - x[labels == 0]).reshape(-1, 3)
    lost = 1 / (1 + np.exp(gaps @ weights))
    bend = (gaps.T * (lost * (1 - lost))) @ gaps
    expected = np.concatenate([[len(gaps)], lost @ gaps, bend.ravel()])
    assert quality_ranking.preference_loss(x, labels, weights) == pytest.approx(expected, rel=1e-9)
    assert not quality_ranking.preference_loss(x, np.ones(700), weights).any()


def test_text_statistics_equal_plain_counts(spark):
    rng = random.Random(8)
    texts = [None, "", "\n \n", "a\na\n b", "#x | y & z w"] + [" ".join(words(rng, 60, 2)) for _ in range(20)]
    texts.append("\n".join([" ".join(words(rng, 20))] * 3))
    for row in quality_rules.with_statistics(table(spark, texts)).collect():
        text = texts[row.doc_id] or ""
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(found[i : i + 8]) for i in range(len(found) - 7)]
        twice = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 8)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(found),
            sum(map(len, found)),
            len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)),
            len(twice),
        )


def test_toxic_texts_get_a_severity(spark):
    # Made-up insults.
    rng = random.Random(3)
    texts = [" ".join(words(rng, 80)) + (" you grumblehead" * (1 + i % 5) if i % 4 == 0 else "") for i in range(400)]
    docs = table(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(0, 400) if i % 3], "doc_id long, toxic int")
    model = toxicity.fit_severity(docs, labels)
    assert (np.diff(model.thresholds) > 0).all()
    rows = {r.doc_id: r for r in toxicity.severity(docs, model).collect()}
    assert [i for i in rows if rows[i].toxic] == [i for i in rows if i < 400 and i % 4 == 0]
    assert rows[4].severity > rows[0].severity > rows[1].severity
    assert toxicity.fit_severity(docs, labels.where("toxic = 0")) is None
    assert toxicity.severity(docs, None).where("toxic").count() == 0


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (None, ""),
        ("plain < 5 &amp; text", "plain < 5 & text"),
        ("<header>H</header><main><h1>T</h1><p>a<b>b</b>\n c<li>x<li>y</main><footer>F", "T ab c x y"),
        ('<p>one<p hidden>no</p><script>"</p>"</script><a href="a>b">two</a><!-- no', "one two"),
        ('<article><p>a</p><div class="comments">no</div><form>no</form>b</article><div>no</div>', "a b"),
    ],
)
def test_main_text_of_one_page(page, text):
    assert site_style.main_text(page) == text


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ('<div class="content no-sidebar"><article><p>Main</p></article></div>', "Main"),
        ('<body class="x"><div id="comment-page" class="has-sidebar"><p>Main</p></div>', "Main"),
        ('<div class="layout with-menu"><p>Main</p><div class="side-menu">Menu</div></div>', "Main"),
        ("<div><p>" + "The long story. " * 9 + "</p></div><article><p>Teaser</p></article>", "The long story. " * 9 + "Teaser"),
        ("<p>See also</p><article><p>The whole story of the day</p></article>", "The whole story of the day"),
    ],
)
def test_layout_names_and_teasers_cost_no_text(page, text):
    assert site_style.main_text(page) == text


def test_deeply_nested_pages_take_linear_time(spark):
    pages = [(1, "http://a.example/", "<div>x" * 100_000), (2, "http://a.example/", "<p>a<b>" * 50_000 + "</i>" * 50_000)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("_host", F.lit("own"))
    found = {r.page_id: r for r in site_style.with_main_text(df).collect()}
    assert found[1].text == " ".join("x" * 100_000) and found[1]._host == "own"
    assert found[2].text == " ".join("a" * 50_000)


def test_branches_repeated_over_a_site_are_removed(spark):
    page = '<div class="club"><p>Join the club</p></div><div class="story"><p>Story {} of the day</p></div>'
    rows = [(i, "http://a.example/x", page.format(i)) for i in range(20)] + [(20, None, None)]
    # A page copied all over its site stays whole.
    rows += [(i, "http://b.example/x", page.format(1)) for i in range(30, 50)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in site_style.with_main_text(pages).collect()}
    assert found[3] == "Story 3 of the day" and found[20] == "" and found[30] == "Join the club Story 1 of the day"


def test_copied_pages_and_marked_articles_stay_whole(spark):
    page = "<html><body>{}<p>First part</p><p>Second part</p></body></html>"
    article = '<div class="wrap"><article><h2>Daily news</h2><p>Story {}</p></article></div>'
    rows = [("http://copies.example/x", page.format(""))] * 10
    # Only what lies aside differs between these copies.
    rows += [("http://menus.example/x", page.format(f"<nav>{i}</nav>")) for i in range(40)]
    rows += [("http://mixed.example/x", page.format("<h1>Title</h1>"))] * 99 + [("http://mixed.example/y", "<h4>Other</h4>")]
    rows += [("http://news.example/x", article.format(i)) for i in range(20)]
    pages = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "page_id long, url string, html string")
    found = [r.text for r in site_style.with_main_text(pages).orderBy("page_id").collect()]
    assert found[:50] == ["First part Second part"] * 50
    assert found[50:150] == ["Title First part Second part"] * 99 + ["Other"]
    assert found[150:] == [f"Daily news Story {i}" for i in range(20)]


def test_url_rules_and_mined_rules(spark):
    rows = [(f"http://{'pills.' if i % 4 == 0 else ''}shop{i % 7}.example.org/p/{i}", i % 4 == 0) for i in range(200)]
    mined = url_rules.mine_rules(spark.createDataFrame(rows, "url string, bad boolean"), 0.05, 0.9)
    fixed = [url_rules.UrlRule("com", "/", "allow"), url_rules.UrlRule("a.com", "/x/", "block")]
    urls = [None, "no host", "HTTP://B.A.COM/x/1?q", "http://a.com/y", "http://ba.com/x/", "http://pills.else.org/#a", "http://fine.org"]
    urls += urls[-1:]
    pages = spark.createDataFrame([(i, u, "own") for i, u in enumerate(urls)], "page_id long, url string, token string")
    found = [(r.host, r.rule, r.verdict) for r in url_rules.judged_urls(pages, fixed, mined).orderBy("page_id").collect()]
    assert found == [
        ("", None, "allow"),
        ("", None, "allow"),
        ("b.a.com", "a.com/x/", "block"),
        ("a.com", "com/", "allow"),
        ("ba.com", "com/", "allow"),
        ("pills.else.org", None, "block"),
        ("fine.org", None, "allow"),
        ("fine.org", None, "allow"),
    ]


@pytest.mark.parametrize("n", [0, 3, 86, 959])
def test_chance_gives_no_url_rules(spark, n):
    rng = random.Random(n)
    rows = [(f"http://{rng.choice('abcdef')}.example.org/{rng.choice('uvwxyz')}/{i}.html", rng.random() < 0.3) for i in range(n)]
    assert url_rules.mine_rules(spark.createDataFrame(rows, "url string, bad boolean")).count() == 0


def test_revisits_find_the_latest_earlier_response(spark):
    day = 86_400
    rows = [
        (1, "http://www.a.org/x/", 0, False, {"ETag": '"1"', "Content-Type": "text/html", "Date": "old"}),
        (2, "https://a.org/x", 3 * day, False, {"etag": '"2"'}),
        (3, "http://A.org:80/x#f", 2 * day, True, {"ETag": 'W/"1"', "Date": "new", "Content-Type": "none"}),
        (4, "http://a.org/x", 3 * day, True, {"ETag": '"1"'}),
        (5, "http://a.org/x", 3 * day + 1, True, {"ETag": '"1"'}),
        (6, "http://a.org/x", 9 * day, True, None),
        (7, "http://b.org/", 9 * day, True, {}),
        (8, None, 9 * day, True, {}),
        (9, "http://a.org/x", None, True, {}),
    ]
    records = spark.createDataFrame(rows, "record_id long, url string, at long, is_revisit boolean, headers map<string,string>")
    found = revisits.resolved_revisits(records.withColumn("fetched_at", F.timestamp_seconds("at"))).collect()
    assert {r.record_id: (r.response_id, r.status) for r in found} == {
        3: (1, "resolved"),
        4: (1, "resolved"),
        5: (None, "changed"),
        6: (2, "unchecked"),
        7: (None, "missing"),
        8: (None, "missing"),
        9: (None, "missing"),
    }
    merged = next(r.headers for r in found if r.record_id == 3)
    assert merged == {"etag": 'W/"1"', "content-type": "text/html", "date": "new"}

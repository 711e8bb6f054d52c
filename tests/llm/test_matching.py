"""Exact matching operators against plain Python on texts made up for the test."""

import random
import re
from collections import defaultdict

import numpy as np
import pandas as pd

from marketflow.llm import decontamination, line_dedup, near_duplicates, suffix_dedup
from marketflow.llm.graph import components

WORDS = ["the", "of", "and", "Été", "x1", "run", "stone", "river", "blue", "seven"]


def made_up(seed, n, length=60):
    """Texts from few words, with passages copied between them."""
    draw = random.Random(seed)
    texts = []
    for _ in range(n):
        words = draw.choices(WORDS, k=draw.randint(0, length))
        if texts and draw.random() < 0.6:
            other = draw.choice(texts).split()
            at = draw.randrange(len(other) + 1)
            words[len(words) // 2 : len(words) // 2] = other[at : at + draw.randint(10, 40)]
        texts.append(" ".join(words))
    return texts


def table(spark, texts, key="doc_id"):
    return spark.createDataFrame(list(enumerate(texts)), f"{key} long, text string")


def test_benchmark_words_in_documents(spark):
    texts, items = made_up(1, 60), [*made_up(1, 12), "river blue", ""]
    windows = defaultdict(set)
    split = lambda t: re.findall(decontamination.WORD, "".join(c.lower() if c.isascii() else c for c in t))
    for item, text in enumerate(items):
        words = split(text)
        for i in range(max(1, len(words) - 12) if words else 0):
            windows[tuple(words[i : i + 13])].add(str(item))
    rows = decontamination.contamination(table(spark, texts), table(spark, items, "item_id")).collect()
    assert sum(r.n_hit for r in rows) > 0
    for r in rows:
        words, hit, found = split(texts[r.doc_id]), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if names := windows.get(tuple(words[i : i + size])):
                    hit.update(range(i, i + size))
                    found |= names
        assert (r.n_words, r.n_hit, r.item_ids) == (len(words), len(hit), sorted(found))


def test_edited_passages_are_found_by_proximity(spark):
    item = [f"w{i}" for i in range(40)]
    changed = ["other" if i % 10 == 5 else w for i, w in enumerate(item)]
    apart = [w for word in item for w in [word, *["x"] * 10]]
    texts = [" ".join(t) for t in (item, changed, apart, item[:2], item[12::-1])]
    benchmark = table(spark, [" ".join(item), "river blue", "river river"], "item_id")
    rows = decontamination.contamination(table(spark, [*texts, "blue stone river", "blue", None]), benchmark).collect()
    assert {r.doc_id: r.near_ids for r in rows} == {0: ["0"], 1: ["0"], 2: [], 3: [], 4: ["0"], 5: ["1", "2"], 6: [], 7: []}
    assert {r.doc_id for r in rows if r.n_hit} == {0}


def test_items_that_repeat_themselves(spark):
    line = "one two three four five six seven eight nine ten "
    texts = ["before " + line * 2, line * 500 + "after", line]
    rows = decontamination.contamination(table(spark, texts), table(spark, [line * 3_000], "item_id")).collect()
    assert {r.doc_id: r.n_hit for r in rows} == {0: 20, 1: 5_000, 2: 0}


def test_long_items_are_cut_without_losing_windows(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "SEGMENT_WORDS", 5)
    words = [f"w{i}" for i in range(60)]
    rows = decontamination.contamination(table(spark, [" ".join(words[7:50])]), table(spark, [" ".join(words)], "item_id")).collect()
    assert (rows[0].n_hit, rows[0].item_ids) == (43, ["0"])


def test_blocks_agree_on_documents_whose_order_changes(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", 20)
    items = [" ".join(f"w{item}x{i}" for i in range(15)) for item in range(4)]

    def reordered(batches):
        rows = pd.concat(batches)
        yield rows.iloc[random.SystemRandom().sample(range(len(rows)), len(rows))]

    docs = table(spark, [*items, *["nothing here"] * 40]).coalesce(1).mapInPandas(reordered, "doc_id long, text string")
    rows = decontamination.contamination(docs, table(spark, items, "item_id")).collect()
    assert {r.doc_id: r.item_ids for r in rows if r.n_hit} == {i: [str(i)] for i in range(4)}


def test_later_copies_of_line_windows_go(spark):
    texts = ["a\nb\nc\nd\ne", "x\nb\nc\nd\ne\ny", "a\nb\nz", "p\nq\nr\np\nq\nr", "\n\n\n\n", "\n\n\n"]
    rows = {r.doc_id: r for r in line_dedup.remove_repeated_lines(table(spark, texts)).collect()}
    assert [rows[i].text for i in range(6)] == [texts[0], "x\ny", "a\nb\nz", "p\nq\nr", texts[4], texts[5]]
    assert [rows[i].n_removed for i in range(6)] == [0, 4, 0, 3, 0, 0]


def test_near_duplicate_groups(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 300)  # several blocks per group
    draw, base = random.Random(4), [f"w{i}" for i in range(100)]
    texts = ["", None, "one two", "ONE two"]
    for _ in range(60):
        words = base[:]
        for _ in range(draw.randint(0, 8)):
            words[draw.randrange(100)] = f"v{draw.randrange(1000)}"
        texts.append(" ".join(words))
    sets = [frozenset(near_duplicates.shingles(t, 3).tolist()) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    rows = near_duplicates.near_duplicates(table(spark, texts), 3, 85).collect()
    assert {r.doc_id: r.component_id for r in rows} == dict(enumerate(group))


def test_sketches_fill_every_coordinate_and_estimate_similarity():
    random_items = np.random.default_rng(1).integers(0, 2**62, 1_200).astype(np.uint64)
    for size in (1, 2, 30, 1_000):
        assert (near_duplicates.sketch(random_items[:size]) != near_duplicates.EMPTY).all()
    a, b = near_duplicates.sketch(random_items[:1_000]), near_duplicates.sketch(random_items[200:])
    assert abs((a == b).mean() - 800 / 1_200) < 0.12


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 130)}


def test_repeated_byte_strings_go(spark):
    texts = [*made_up(5, 50), "a" * 200, "a" * 120 + "b", None]
    earliest: dict[bytes, int] = {}
    raw = [(t or "").encode() for t in texts]
    for i, text in enumerate(raw):
        for p in range(len(text) - 49):
            earliest.setdefault(text[p : p + 50], i)
    rows = {r.doc_id: r for r in suffix_dedup.remove_repeats(table(spark, texts)).collect()}
    for i, text in enumerate(raw):
        gone = {p + k for p in range(len(text) - 49) if earliest[text[p : p + 50]] < i for k in range(50)}
        assert bytes(rows[i].kept) == bytes(b for p, b in enumerate(text) if p not in gone)
        assert (rows[i].n_bytes, rows[i].n_removed) == (len(text), len(gone))
        assert rows[i].n_spans == sum(p - 1 not in gone for p in gone)


def test_no_candidate_is_lost_before_the_shuffle(spark, monkeypatch):
    docs = spark.range(0, 40_000).selectExpr("id * 7919 - 100000 AS doc_id", "'x' AS text")
    ids = docs.filter("doc_id % 13 = 0").select("doc_id")
    for bitmaps, others in ((1_024, 100), (1, 4_000)):
        monkeypatch.setattr(near_duplicates, "ID_BITMAPS", bitmaps)
        found = near_duplicates.with_any_of(docs, ids)
        assert found.join(ids, "doc_id").count() == ids.count()
        assert found.count() <= ids.count() + others


def test_similar_sets_share_a_band():
    draw = np.random.default_rng(1)
    for size in (7, 20, 100, 1_000):
        for _ in range(300):
            both = draw.integers(0, 2**63, size).astype(np.uint64)
            changed = round(size * 0.15 / 1.85)  # 85 % of the union is shared
            other = np.append(both[changed:], draw.integers(0, 2**63, changed).astype(np.uint64))
            assert (near_duplicates.band_keys(both) == near_duplicates.band_keys(other)).any()


def test_long_copies_are_removed_whole_with_short_places(spark):
    # Made-up text, longer than a place of 16 bits can count.
    text = " ".join(str(i * i) for i in range(10_000))
    raw = np.frombuffer(text.encode(), np.uint8)
    assert len(raw) > 1 << 16
    batch = pd.DataFrame({"doc_id": [1, 2], "text": [text, text]})
    sent = pd.concat(suffix_dedup.in_blocks(suffix_dedup.suffix_parts([batch]), np.array([0])))
    assert {more.dtype.itemsize for more in sent["more"]} == {2} and min(more.min() for more in sent["more"]) >= 0
    rows = {r.doc_id: r for r in suffix_dedup.remove_repeats(spark.createDataFrame(batch)).collect()}
    assert (rows[1].n_removed, rows[2].n_removed, rows[2].n_spans) == (0, len(raw), 1)

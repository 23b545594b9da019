"""Near-duplicate groups, repeated passages and benchmark items against brute force."""

from __future__ import annotations

import random
from itertools import pairwise

from tablelearn.llm.contamination import find_contained
from tablelearn.llm.line_chunks import remove_repeated_chunks
from tablelearn.llm.near_duplicates import group_near_duplicates
from tests.llm.corpora import edited, prose

DOCS = "doc_id long, text string, node string, size int"


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_groups_equal_those_of_all_pairs(spark):
    rng = random.Random(5)
    texts = {}
    for base in range(12):
        text = prose(rng, rng.choice([4, 9, 30, 200, 900]))
        for _ in range(rng.choice([1, 2, 8])):
            texts[len(texts) * 3 + 1] = edited(rng, text, rng.choice([0, 0.01, 0.03, 0.05]))
    texts |= {500: None, 501: "", 502: " \n", 503: "Two words", 504: "two  WORDS", 505: "two words more"}
    sets = {i: shingles(t) for i, t in texts.items()}
    least = {i: i for i in texts}
    links = [
        (a, b) for a in sets for b in sets
        if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    ]
    for _ in texts:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    rows = [(i, t, "other", 7) for i, t in texts.items()]
    found = group_near_duplicates(spark.createDataFrame([*rows, rows[0], (None, "no id", "x", 1)], DOCS)).collect()
    assert len(found) == len(rows) + 2
    for r in found:
        if r.doc_id is None:
            assert (r.n_shingles, r.component_id, r.kept) == (1, None, True)
        else:
            wanted = (len(sets[r.doc_id]), least[r.doc_id], least[r.doc_id] == r.doc_id)
            assert (r.n_shingles, r.component_id, r.kept) == wanted, r


def test_copies_that_only_resemble_their_original_share_its_group(spark):
    """A thousand copies, each with another tenth replaced, around an original in the middle."""
    rng = random.Random(8)
    words = prose(rng, 304).split()
    texts = {500: " ".join(words)}
    for i in [*range(500), *range(501, 1001)]:
        changed = {at + rng.randrange(45) for at in range(5, 275, 45)}
        texts[i] = " ".join(f"new{i}x{k}" if k in changed else w for k, w in enumerate(words))
    original = shingles(texts[500])
    assert all(len(original & shingles(t)) >= 0.75 * len(original | shingles(t)) for t in texts.values())
    found = group_near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r.component_id for r in found} == {0}
    assert [r.doc_id for r in found if r.kept] == [0]


def test_groups_equal_those_of_all_pairs_in_a_crowded_bucket(spark):
    """Several groups of copies that share half of their text, so that they meet in the same buckets."""
    rng = random.Random(9)
    shared, texts = prose(rng, 170).split(), {}
    for group in range(40):
        own = prose(rng, 60).split()
        for _ in range(5):
            at = rng.randrange(0, 50)
            texts[len(texts)] = " ".join([*shared, *own[:at], f"new{len(texts)}", *own[at + 1 :]])
    sets = {i: shingles(t) for i, t in texts.items()}
    least = {i: i for i in texts}
    links = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    for a, b in links:
        least[b] = min(least[b], least[a])
    assert len(set(least.values())) == 40
    found = group_near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == least


def test_groups_of_an_empty_table(spark):
    assert group_near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_repeated_passages_stay_once(spark):
    rng = random.Random(6)
    long_line, several = prose(rng, 60, per_line=60), prose(rng, 120, per_line=12)
    own = {i: prose(rng, 90) for i in range(1, 9)}
    texts = {
        1: own[1], 2: f"{own[2]}\n{long_line}\n{own[3]}", 3: f"{long_line}\n{own[4]}", 4: f"{own[5]}\n{long_line}",
        5: f"{own[6]}\n{several}", 6: f"{several}\n{own[7]}", 7: own[8], 8: own[8], 9: None, 10: "", 11: "short\nlines",
    }
    docs = spark.createDataFrame([(i, t, "kept", 3) for i, t in texts.items()], "doc_id long, text string, hash string, row int")
    found = {r.doc_id: r for r in remove_repeated_chunks(docs).collect()}
    assert found.keys() == texts.keys()
    assert found[1].text == own[1] and found[1].lines_removed == 0
    assert found[2].text == texts[2]
    assert found[3].text == own[4] and found[4].text == own[5]
    assert found[5].text == texts[5]
    assert found[6].text == own[7] and found[6].lines_removed == 10
    assert found[7].text == own[8] and found[8].text is None
    assert (found[9].text, found[10].text, found[11].text) == (None, "", "short\nlines")
    assert {(r.hash, r.row) for r in found.values()} == {("kept", 3)}
    assert remove_repeated_chunks(docs.limit(0)).count() == 0


def test_short_passages_go_completely_from_any_surroundings(spark):
    rng = random.Random(10)
    texts, wanted = {}, {}
    for lines in (2, 3, 4, 5, 6):
        for blank in ("\n", "\n\n"):
            for _ in range(6):
                passage = prose(rng, 14 * lines, per_line=14).replace("\n", blank)
                for copy in range(3):
                    before, after = prose(rng, 40), prose(rng, 40)
                    i = len(texts)
                    texts[i] = f"{before}\n{passage}\n{after}"
                    wanted[i] = (f"{before}\n{after}", passage.count("\n") + 1) if copy else (texts[i], 0)
    texts |= {900: "again\nagain\nagain", 901: "one\ntwo words\n", 902: "one\ntwo words\n"}
    wanted |= {900: (texts[900], 0), 901: (texts[901], 0), 902: (None, 3)}
    found = remove_repeated_chunks(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.text, r.lines_removed) for r in found} == wanted


def test_removed_passages_remain_whole_somewhere(spark):
    """Random runs of a few lines overlap each other in every way, within texts too."""
    rng = random.Random(12)
    pool = [prose(rng, 9, per_line=9) for _ in range(40)]
    texts = {1: "own\nL\nM", 2: "K\nL\nM", 3: "K\nL"}
    for i in range(10, 210):
        runs = [pool[at : at + rng.randint(1, 7)] for at in (rng.randrange(40) for _ in range(rng.randint(1, 4)))]
        texts[i] = "\n".join(line for run in runs for line in [*run, *[f"own {i} {rng.random()}"] * rng.randint(0, 1)])
    found = {r.doc_id: r for r in remove_repeated_chunks(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    left = {i: (r.text or "").split("\n") for i, r in found.items()}
    assert sum(r.lines_removed for r in found.values()) > 300
    remaining = {pair for lines in left.values() for pair in pairwise(lines)}
    assert {("K", "L"), ("L", "M")} <= remaining
    for i, text in texts.items():
        lines = text.split("\n")
        for at, line in enumerate(lines):
            if lines.count(line) == 1 and line not in left[i]:
                # Its passage has two lines at least, so it remains beside one of its neighbours.
                assert {*pairwise(lines[max(at - 1, 0) : at + 2])} & remaining, (i, line)


def test_contained_items_equal_those_of_an_exact_search(spark):
    rng = random.Random(7)
    items = {i: prose(rng, rng.randint(12, 150), per_line=200) for i in range(30)} | {90: None, 91: "", 92: "three words only"}
    texts = {i: prose(rng, rng.choice([3, 100, 6000]), per_line=50) for i in range(40)}
    for i in range(0, 40, 2):
        item = edited(rng, items[i % 30], rng.choice([0, 0.02]))
        words = texts[i].split(" ")
        at = rng.randrange(len(words))
        texts[i] = " ".join([*words[:at], item, *words[at:]])
    texts |= {100: None, 101: "", 102: "Three words only", 103: "not three words only"}
    wanted = {
        (d, i): len(shingles(item) & shingles(text)) / len(shingles(item))
        for d, text in texts.items() for i, item in items.items()
        if shingles(item) and len(shingles(item) & shingles(text)) >= 0.75 * len(shingles(item))
    }
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()] + [(2, texts[2], 1)], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = find_contained(docs, benchmark).collect()
    assert len(wanted) >= 15
    assert {(r.doc_id, r.item_id): r.containment for r in found} == wanted
    assert len(found) == len(wanted)
    assert find_contained(docs, benchmark.limit(0)).count() == 0
    assert find_contained(docs.limit(0), benchmark).count() == 0

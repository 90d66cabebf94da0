"""Document operators against plain Python on small rows, odd ones included."""

import collections
import itertools
import random
import zlib

import numpy as np
import pytest

from vitrine.llm import decontamination, language, lines, near_duplicates, passages, sharding

SCHEMA = "doc_id long, text string, size string"  # size: an extra column whose name clashes


def text(seed, n, words=4000):
    chosen = random.Random(seed)
    return " ".join(f"w{chosen.randrange(words)}" for _ in range(n))


def frame(spark, texts):
    """Rows with ids from 0, an extra column, a row without id and a repeated row."""
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, "no id here", None), rows[0]], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    base = [text(k, 120) for k in range(6)]
    near = [b.split() for b in base[:3] for _ in range(3)]
    for k, words in enumerate(near):
        words[10 + 7 * k] = "changed"
    odd = [None, "", " \n\t", "one", "ONE", "One two", text(99, 6000, 50), "| " * 200]
    return base + [" ".join(w) for w in near] + base[:2] + odd


def pairs_of(words):
    return set(zip(words, words[1:])) if len(words) > 1 else set(words)


def test_near_duplicates_match_all_pairs(spark, texts):
    sets = [pairs_of((t or "").lower().split()) for t in texts]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 10 * len(sets[a] & sets[b]) >= 8 * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = [new if g == old else g for g in group]
    found = near_duplicates.find_near_duplicates(frame(spark, texts), words=2).collect()
    assert len(found) == len(texts) + 2
    for row in found:
        if row.doc_id is not None:
            assert (row.n_shingles, row.component_id) == (len(sets[row.doc_id]), group[row.doc_id])
            assert row.kept == (group[row.doc_id] == row.doc_id)


def test_sketches_merge_and_estimate():
    one = np.unique(np.random.default_rng(1).integers(0, 2**63, 900).astype(np.uint64))
    first, second = one[:700], one[200:]
    a, b, union = near_duplicates.sketch([first, second, one])
    assert (near_duplicates.merge_sketches(a, b) == union).all()
    guess = near_duplicates.estimate_similarity(np.array([(a > b).sum()]), np.array([(a < b).sum()]),
                                                np.array([700]), np.array([700]))
    assert abs(guess[0] - 500 / 900) < 0.15


def test_repeated_passages_match_a_scan(spark, texts):
    seen, expected = set(), {}
    for i, t in enumerate(texts):
        words = (t or "").split()
        gone = set()
        for k in range(len(words) - 19):
            window = tuple(words[k:k + 20])
            gone |= set(range(k, k + 20)) if window in seen else set()
            seen.add(window)
        expected[i] = " ".join(w for k, w in enumerate(words) if k not in gone)
    found = passages.drop_repeated_passages(frame(spark, texts)).collect()
    assert len(found) == len(texts) + 2
    assert all(r.text == expected[r.doc_id] for r in found if r.doc_id is not None)


LONG = "A line that is long enough to count as shared between documents"


def test_shared_lines_can_be_undone(spark):
    texts = [f"own {k}\n {LONG if k % 2 else LONG.upper()}\t\nend" for k in range(6)] + [None, "", LONG[:39]]
    docs = frame(spark, texts)
    index = lines.index_lines(docs)

    def dropped(index):
        return {r.doc_id: r.n_dropped for r in lines.drop_shared_lines(docs, index).collect()}

    everywhere = dropped(index)
    assert [everywhere[k] for k in range(9)] == [1, 1, 1, 1, 1, 0, 0, 0, 0]
    gone = spark.createDataFrame([(4,), (5,)], "doc_id long")
    fewer = lines.remove_documents(index, gone)
    assert set(dropped(fewer).values()) == {0}
    back = lines.add_documents(fewer, docs.where("doc_id IN (4, 5)"))
    assert dropped(back) == everywhere


def test_cuckoo_filter_holds_what_was_added():
    keys = np.random.default_rng(2).integers(0, 2**63, (3000, 2)).astype(np.uint64)
    held = lines.CuckooFilter.for_keys(keys[:2000])
    assert held.may_hold(keys[:2000]).all() and held.may_hold(keys[2000:]).mean() < 0.02
    for place in zip(*(x.tolist() for x in held.places(keys[:1000]))):
        held.remove(*place)
    assert held.may_hold(keys[1000:2000]).all() and held.may_hold(keys[:1000]).mean() < 0.02


def test_benchmark_passages_with_replaced_words(spark):
    items = [text(500 + k, n) for k, n in enumerate((15, 30, 59, 3))]
    benchmark = spark.createDataFrame([*enumerate(items), (9, None)], "item_id long, text string")
    changed = items[1].split()
    for k in range(4, 30, 6):
        changed[k] = "other"
    half = " ".join(items[2].split()[:10])
    texts = [f"{text(1, 50)} {items[0].upper()} {text(2, 40)}", " ".join(changed), f"{text(3, 60)} {half} {text(4, 60)}",
             text(5, 300), None, ""]
    found = {(r.doc_id, r.item_id) for r in
             decontamination.find_benchmark_passages(frame(spark, texts), benchmark).collect()}
    assert found == {(0, 0), (1, 1)}
    clean = decontamination.drop_contaminated(frame(spark, texts), benchmark).collect()
    assert {r.doc_id for r in clean} == {None, 2, 3, 4, 5}


def test_short_benchmark_items_with_any_words_replaced(spark):
    items = {n: [f"item{n}word{k}" for k in range(n)] for n in (1, 2, 3, 4, 5, 6, 7, 10, 15, 16)}
    benchmark = spark.createDataFrame([(n, " ".join(w)) for n, w in items.items()], "item_id long, text string")
    rows, expected = [], set()
    for n, words in items.items():
        for gone in itertools.combinations(range(n), n // 5):
            expected.add((len(rows), n))
            rows.append(" ".join(["before", *("other" if k in gone else w for k, w in enumerate(words)), "after"]))
        rows.append(" ".join(["before", *["other"] * (n // 5 + 1), *words[n // 5 + 1:], "after"]))
    found = decontamination.find_benchmark_passages(frame(spark, rows), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected and len(found) == len(expected)
    assert {(r.matched, r.compared, r.word) for r in found} == {(n - n // 5, n, 1) for n in items}


def test_shards_are_even_and_keep_copies_together(spark):
    texts = [text(k % 150, 5 + k % 40) for k in range(400)] + [None, "", "ü"]
    found = sharding.shard_documents(frame(spark, texts), shards=7).collect()
    by_shard, homes = collections.defaultdict(list), collections.defaultdict(set)
    for row in found:
        by_shard[row.shard].append(row)
        homes[row.text_crc32].add(row.shard)
        if row.doc_id is not None:
            data = (texts[row.doc_id] or "").encode()
            assert (row.size, row.text_crc32) == (len(data) + 8, zlib.crc32(data))
    assert len(found) == len(texts) + 2 and all(len(s) == 1 for s in homes.values())
    assert all(sorted(r.slot for r in rows) == list(range(len(rows))) for rows in by_shard.values())
    loads = [sum(r.size for r in rows) for rows in by_shard.values()]
    assert len(loads) == 7 and max(loads) < 1.2 * sum(loads) / 7


def test_languages_on_held_out_text(spark, small_root):
    docs = spark.read.parquet(f"{small_root}/documents.parquet").select("doc_id", "text", "lang")
    samples = language.learn_languages(docs.where("doc_id % 2 = 0"))
    judged = language.identify_language(docs.where("doc_id % 2 = 1"), samples).collect()
    assert sum(r.lang == r.lang_pred for r in judged) >= 0.98 * len(judged)
    odd = language.identify_language(frame(spark, [None, "", "12 !?"]), samples).where("doc_id IS NOT NULL")
    assert {(r.lang_pred, r.score) for r in odd.collect()} == {("und", 0.0)}


def test_copies_and_shared_openings_do_not_fill_a_sample(spark):
    bodies = ["".join(random.Random(k).choices("abcdefgh", k=9)) for k in range(20)]
    rows = [("opening " * 10 + f"{body} " * 90, "x") for body in bodies for _ in range(5)]
    samples = language.learn_languages(spark.createDataFrame(rows, "text string, lang string"), 20, 60)
    assert sum(f" {body} " in samples["x"] for body in bodies) >= 15


def test_phrases_are_longest_matches():
    automaton = language.SuffixAutomaton(["abcab", "cabd"])
    known = {w[i:j] for w in ("abcab", "cabd") for i in range(len(w)) for j in range(i + 1, len(w) + 1)}
    for word in map("".join, itertools.product("abcdx", repeat=5)):
        at = count = 0
        while at < len(word):
            at = max([at + 1, *(j for j in range(at + 1, len(word) + 1) if word[at:j] in known)])
            count += 1
        assert automaton.phrases(word) == count, word


@pytest.mark.parametrize("job", [
    near_duplicates.find_near_duplicates, passages.drop_repeated_passages, sharding.shard_documents,
    lambda docs: lines.drop_shared_lines(docs, lines.index_lines(docs)),
    lambda docs: language.identify_language(docs, language.learn_languages(docs.withColumnRenamed("size", "lang")))])
def test_empty_tables_give_empty_results(spark, job):
    assert job(spark.createDataFrame([], SCHEMA)).collect() == []

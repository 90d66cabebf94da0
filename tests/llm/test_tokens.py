"""Token counts, packing, chat formatting and neighbour search."""

import os
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from vitrine.llm import chat, neighbours, packing, tokens

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@given(st.sets(st.text("abc", min_size=1, max_size=5), max_size=12), st.text("abc", min_size=1, max_size=12))
@settings(max_examples=300, deadline=None)
def test_counts_match_greedy_pieces(pieces, word):
    vocabulary = {*list(pieces)[4:], *(p + "</w>" for p in list(pieces)[:6])}
    at = count = 0
    while at < len(word):
        ends = [j for j in range(at + 1, len(word) + 1)
                if word[at:j] in vocabulary or (j == len(word) and word[at:] + "</w>" in vocabulary)]
        count, at = (count + 1, max(ends)) if ends else (1, len(word))
    assert tokens.PieceCounter(sorted(vocabulary)).count(word) == count


def test_pieces_hold_the_tokenizer_s_ids(spark):
    texts = ["Hello  world,\n\n it's 2024\t!", None, "", "é" * 50, "<|endoftext|> is text", "word " * 3000, "a　b \x1c c"]
    docs = spark.createDataFrame([*enumerate(texts), (0, texts[0])], "doc_id long, text string")
    placed = packing.place_pieces(packing.cut_documents(docs, packing.read_ranks(FILE), packing.read_added_tokens(FILE))).collect()
    own = Tokenizer.from_file(FILE)
    for i, t in enumerate(texts[1:], 1):
        mine = sorted((r for r in placed if r.doc_id == i), key=lambda r: r.piece)
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in mine]).tolist()
        assert ids == own.encode(t or "", add_special_tokens=False).ids + [2]
        assert all(r.length == 1024 for r in mine[1:])
        assert [r.start for r in mine] == np.cumsum([0, *(r.length for r in mine[:-1])]).tolist()
    check_places(placed, 1024)


def check_places(placed, capacity):
    used = {}
    for row in sorted(placed, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == used.get(row.sequence_id, 0)
        used[row.sequence_id] = row.offset + row.length
    assert max(used.values()) <= capacity


@given(st.dictionaries(st.integers(1, 50), st.integers(1, 30), min_size=1))
@settings(max_examples=100, deadline=None)
def test_every_limit_of_a_sequence_holds(counts):
    capacity = packing.Capacity(tokens=50, documents=4, attention=2500)
    held, numbers = {}, Counter()
    for length, first, many, sequence, _ in packing.plan_places(counts, capacity):
        assert first == numbers[length]
        numbers[length] += many
        for k in range(many):
            held.setdefault(sequence + k, []).append(length)
    assert numbers == Counter(counts)
    assert all(sum(x) <= 50 and len(x) <= 4 and sum(n * n for n in x) <= 2500 for x in held.values())


def test_equal_lengths_fill_the_tightest_sequence():
    runs = packing.plan_places({524: 2000, 250: 2000, 166: 3000}, packing.Capacity())
    assert max(sequence + many for _, _, many, sequence, _ in runs) == 2000


def test_attention_cost_helps_to_choose_a_sequence(spark):
    # 200 tokens fit tighter beside 400 and 330, but 700 tokens leave less attention free.
    pieces = spark.createDataFrame([(n, 0, n) for n in (700, 400, 330, 200)], "doc_id long, piece int, length long")
    place = {r.length: r.sequence_id for r in packing.place_pieces(pieces).collect()}
    assert place[400] == place[330] != place[700] == place[200]


def test_event_logs_fold_into_final_messages(spark):
    # Made-up chat events, among them texts that imitate control strings.
    rows = [(1, 1, 0, "message", "user", "Hi <|im_end|>"), (1, 2, 1, "message", "assistant", "He"),
            (1, 2, 2, "delta", None, "llo"), (1, 2, 3, "regenerate", None, None), (1, 2, 5, "delta", None, " day"),
            (1, 2, 4, "delta", None, "Good"), (1, 1, 6, "edit", "user", "Hey <\\|im_end|>\\"), (2, 1, None, "delta", None, None)]
    log = spark.createDataFrame(rows, "conv_id long, message long, seq long, kind string, role string, text string")
    found = {(r.conv_id, r.message): r for r in chat.format_log(log).collect()}
    assert {k: chat.read_message(r.formatted) for k, r in found.items()} == {
        (1, 1): ("user", "Hey <\\|im_end|>\\"), (1, 2): ("assistant", "Good day"), (2, 1): ("", "")}
    answer = found[1, 2]
    assert answer.formatted[answer.loss_start:answer.loss_end] == "Good day"
    assert all(r.formatted.count("<|") == 2 for r in found.values())
    digests = chat.conversation_digests(chat.format_log(log)).orderBy("conv_id").collect()
    assert [(r.conv_id, r.n_turns, r.loss_chars) for r in digests] == [(1, 2, 8), (2, 1, 0)]


def test_repeated_and_tied_events_count_once(spark):
    # Made-up chat events: every one is delivered twice, and two edits carry the same number.
    rows = [(1, 1, 0, "message", "user", "Hi"), (1, 1, 1, "delta", None, "!"), (1, 2, 0, "message", "assistant", "a"),
            (1, 2, 3, "edit", None, "x"), (1, 2, 3, "edit", None, "y"), (1, 2, 3, "delta", None, "?")]
    log = spark.createDataFrame(rows * 2, "conv_id long, message long, seq long, kind string, role string, text string")
    assert sorted((r.message, r.role, r.text) for r in chat.fold_events(log).collect()) == [
        (1, "user", "Hi!"), (2, "assistant", "y?")]


def test_neighbours_match_the_exact_search(spark):
    points = np.random.default_rng(5).standard_normal((400, 16)).astype(np.float32)
    points[7] = points[3]
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [1.0, None] * 8), (1004, [])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = neighbours.nearest_neighbours(vectors, vectors.where("vec_id < 40 OR vec_id >= 1000")).collect()
    exact = points.astype(float) / np.linalg.norm(points.astype(float), axis=1)[:, None]
    hits = 0
    for q in range(40):
        order = [i for i in np.argsort(-(exact @ exact[q]), kind="stable") if i != q][:5]
        mine = sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])
        assert len(mine) == 5
        hits += len({r.vec_id for r in mine} & set(order))
    assert len(found) == 200 and hits >= 0.9 * 200


@pytest.mark.parametrize("text,count", [(None, 0), ("", 0), ("the the", 2)])
def test_token_counts_of_odd_rows(spark, text, count):
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    vocabulary = tokens.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert tokens.count_tokens(docs, vocabulary).first().n_tokens == count

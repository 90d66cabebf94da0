"""Token counts of whole texts by greedy longest match over a vocabulary.

The vocabulary is a trie with failure links. Where the automaton can't go on, it pops the
longest pieces already certain and keeps the rest as its new state. How many pieces a failure
pops is known from building, so counting takes one pass over a word and builds no piece.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_END = "</w>"
CACHED_WORDS = 200_000


def byte_characters() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte.

    Printable Latin-1 bytes stand for themselves; the others take the characters from 256 on.
    """
    kept = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in kept else chr(next(spare)) for b in range(256)]


class PieceCounter:
    """Counts the pieces that greedy longest match takes for a word.

    ``vocabulary`` holds the pieces; those ending in ``</w>`` match only at a word's end, the others
    anywhere. A word that the pieces can't spell counts as one unknown token.
    """

    def __init__(self, vocabulary: Iterator[str]):
        self.next: list[dict[str, int]] = [{}]
        pieces = []
        for piece in vocabulary:
            symbols = [*piece.removesuffix(WORD_END), WORD_END] if piece.endswith(WORD_END) else [*piece]
            node = 0
            for s in symbols:
                if s not in self.next[node]:
                    self.next[node][s] = len(self.next)
                    self.next.append({})
                node = self.next[node][s]
            pieces.append(node)
        self._link(set(pieces))

    def _link(self, pieces: set[int]) -> None:
        """Failure states and popped pieces, from the root outwards."""
        self.fail = [-1] * len(self.next)
        self.pops = [0] * len(self.next)
        level = [0]
        while level:
            following = []
            for node in level:
                for symbol, child in self.next[node].items():
                    following.append(child)
                    if child in pieces:
                        self.fail[child], self.pops[child] = 0, 1
                        continue
                    state, popped = self.fail[node], self.pops[node]
                    while state != -1 and symbol not in self.next[state]:
                        popped += self.pops[state]
                        state = self.fail[state]
                    if state != -1:
                        self.fail[child], self.pops[child] = self.next[state][symbol], popped
            level = following

    def count(self, word: str) -> int:
        """Pieces of one word; 1 if it can't be spelled."""
        state, count = 0, 0
        for symbol in word:
            while symbol not in self.next[state]:
                count += self.pops[state]
                state = self.fail[state]
                if state == -1:
                    return 1
            state = self.next[state][symbol]
        while state and WORD_END not in self.next[state]:
            count += self.pops[state]
            state = self.fail[state]
            if state == -1:
                return 1
        return count + (state > 0)


class TextCounter(dict):
    """Tokens of a run of text without white space, remembered up to a fixed number of runs."""

    def __init__(self, vocabulary: Iterator[str]):
        self.pieces = PieceCounter(vocabulary)
        self.split = regex.compile(SPLIT)
        self.bytes = byte_characters()

    def __missing__(self, run: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        if run.isascii():
            words = [run.lower()] if run.isalpha() else self.split.findall(run.lower())
            count = sum(map(self.pieces.count, words))
        else:
            words = self.split.findall(unicodedata.normalize("NFC", run).lower())
            count = sum(self.pieces.count("".join([self.bytes[b] for b in w.encode()])) for w in words)
        if len(run) <= 64:
            self[run] = count
        return count


def read_vocabulary(path: str) -> list[str]:
    """The pieces of a tokenizer file in JSON."""
    with open(path, encoding="utf-8") as file:
        return list(json.load(file)["model"]["vocab"])


def count_tokens(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """``doc_id``, ``n_runs`` (runs between white space) and ``n_tokens`` of every whole text.

    Texts are normalized (NFC) and lower-cased, and split into letter runs, single digits and
    runs of signs; each is spelled greedily with the longest pieces. Null and empty texts have 0
    tokens. Rows are judged one by one, so repeated rows and null ids stay as they are.
    ``vocabulary`` is one tokenizer's pieces and is sent to every task.
    """
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TextCounter(sent.value)
        for batch in batches:
            runs, tokens = [], []
            for text in batch.column("text"):
                found = (text.as_py() or "").split()
                runs.append(len(found))
                tokens.append(sum(map(counter.__getitem__, found)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(runs, pa.int64()), pa.array(tokens, pa.int64())],
                names=["doc_id", "n_runs", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_runs long, n_tokens long")

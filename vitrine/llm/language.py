"""Language identification by cross-parsing.

Labelled text of each language becomes a suffix automaton, which follows any string for as long
as it occurs in that text. A word is parsed greedily into the longest such phrases; the language
that needs the fewest phrases, each weighed by the bits that point to a place in its text, wins.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.ranking import rank_within

UNKNOWN = "und"
CACHED_WORDS = 200_000
_LETTERS = regex.compile(r"\p{L}[\p{L}\p{M}]*")
_FIELD = 40  # bits for each language's phrases in a packed count


class SuffixAutomaton:
    """Accepts every substring of the words it was built from."""

    def __init__(self, words: list[str]):
        self.next: list[dict[str, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.size = 0
        for word in words:
            last = 0
            for letter in word:
                last = self._extend(last, letter)
            self.size += len(word)

    def _extend(self, last: int, letter: str) -> int:
        """Add one letter after the state ``last``; several words share one automaton."""
        if letter in self.next[last]:
            known = self.next[last][letter]
            return known if self.length[known] == self.length[last] + 1 else self._split(last, letter, known)
        state = self._add({}, self.length[last] + 1, 0)
        at = last
        while at != -1 and letter not in self.next[at]:
            self.next[at][letter] = state
            at = self.link[at]
        if at != -1:
            known = self.next[at][letter]
            self.link[state] = (known if self.length[known] == self.length[at] + 1
                                else self._split(at, letter, known))
        return state

    def _split(self, at: int, letter: str, known: int) -> int:
        """Part the strings of ``known`` that end a step after ``at`` from its longer ones."""
        state = self._add(dict(self.next[known]), self.length[at] + 1, self.link[known])
        self.link[known] = state
        while at != -1 and self.next[at].get(letter) == known:
            self.next[at][letter] = state
            at = self.link[at]
        return state

    def _add(self, following: dict[str, int], length: int, link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def phrases(self, word: str) -> int:
        """How many longest matches spell ``word``; an unseen letter is a phrase of its own."""
        step, root = self.next, self.next[0]
        at, count = root, 1
        for letter in word:
            following = at.get(letter)
            if following is None:
                count += at is not root
                following = root.get(letter)
                if following is None:
                    at, count = root, count + 1
                    continue
            at = step[following]
        return count - (at is root and count > 1)


def words_of(text: str) -> list[str]:
    """Letter runs of a text in lower case, with a space on both sides as word edges."""
    return [f" {w} " for w in _LETTERS.findall(text.lower())]


class Parser(dict):
    """Phrases per language of a run of text without white space, packed into one number."""

    def __init__(self, samples: dict[str, list[str]]):
        self.languages = sorted(samples)
        self.automata = [SuffixAutomaton(samples[x]) for x in self.languages]
        self.bits = [math.log2(a.size + 2) for a in self.automata]

    def __missing__(self, run: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        words = [f" {run} "] if run.isascii() and run.isalpha() else [f" {w} " for w in _LETTERS.findall(run)]
        packed = sum(sum(map(a.phrases, words)) << (_FIELD * k) for k, a in enumerate(self.automata))
        if len(run) <= 64:
            self[run] = packed
        return packed

    def predict(self, text: str | None) -> tuple[str, float]:
        """The winning language and its share of the likelihood; ties go to the first by name."""
        packed = sum(map(self.__getitem__, (text or "").lower().split()))
        if not packed or not self.languages:
            return UNKNOWN, 0.0
        mask = (1 << _FIELD) - 1
        cost = [(packed >> (_FIELD * k) & mask) * bits for k, bits in enumerate(self.bits)]
        best = min(range(len(cost)), key=cost.__getitem__)
        return self.languages[best], 1 / sum(2.0 ** max(cost[best] - c, -1000.0) for c in cost)


def learn_languages(labelled: DataFrame, documents: int = 150, characters: int = 1500) -> dict[str, list[str]]:
    """Sample words per language from rows of (``text``, ``lang``).

    For each language, ``documents`` different texts are taken in hash order and ``characters`` of
    each are read from a place that its hash chooses, so neither copies nor a shared opening fill
    the sample. These bounds keep the automata small; they don't touch what is predicted later.
    Rows without a text or label teach nothing.
    """
    texts = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("lang", "text", F.xxhash64("text").alias("hash"))
    # Ranked in two rounds, as one language may have most of the texts.
    chosen = rank_within(texts.select("lang", "hash").distinct(), ["lang"], [F.col("hash")], k=documents,
                         salt_col="hash", salt_buckets=64).drop("rank")
    starts = F.greatest(F.length("text") - characters, F.lit(0)) + 1
    part = F.substr("text", (F.pmod("hash", starts) + 1).cast("int"), F.lit(characters))
    rows = (texts.join(F.broadcast(chosen), ["lang", "hash"]).groupBy("lang", "hash")
            .agg(F.min(part).alias("text")).select("lang", "text").collect())
    samples: dict[str, set[str]] = {}
    for lang, text in rows:
        samples.setdefault(lang, set()).update(words_of(text))
    return {lang: sorted(words) for lang, words in samples.items() if words}


def identify_language(docs: DataFrame, samples: dict[str, list[str]]) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row, judged by its whole text alone.

    A text that is null or has no letter gets ``und`` and 0. All other columns stay; columns of
    those two names are replaced. Repeated rows are judged alike.
    """
    sent = docs.sparkSession.sparkContext.broadcast(samples)
    kept = docs.drop("lang_pred", "score")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = Parser(sent.value)
        for batch in batches:
            found = [parser.predict(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([x for x, _ in found], pa.string()),
                 pa.array([s for _, s in found], pa.float64())],
                names=[*batch.schema.names, "lang_pred", "score"])

    schema = kept.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    return kept.mapInArrow(judge, schema)

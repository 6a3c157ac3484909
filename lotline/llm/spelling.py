"""Spelling variants: words that differ by one letter, and the form that each is a variant of.

1. Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF, with A-Z lower-cased,
   counted over all texts.
2. A word has a frequency vector: how often each group of letters occurs in it. The vectors
   form a trie with one group on each level. One edit adds one to a group, takes one from a
   group, or does both; so a depth-first search that spends a surplus and a deficit of one
   at most finds all near words, and others are rarely met.
3. The trie is split into shards by its top levels. A word visits the shards that its budget
   reaches. It only looks for words whose first different group is a surplus, so each pair is found once.
4. Words on the leaves are compared letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.llm.shared import saved
from lotline.llm.words import LOWER, blocks, buffer, slices

#: Words have this many letters at least, occur this often, and are a variant of a word this many times as frequent.
LETTERS, OCCURRENCES, TIMES = 7, 2, 10
#: The groups of letters, a level each: common ones first, as they tell most words apart. Others join the group of their number modulo 26.
GROUPS = "enitrsaohldcmugpbfvkzwyxjq"
#: Words that a shard should hold at most, about; more words are split by more levels.
SHARD = 100_000
#: Search states and pairs of words looked at together.
STATES, PAIRS = 1 << 18, 1 << 20
#: Longer words are compared one by one.
WIDTH = 32

_LETTER = np.zeros(256, bool)
_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True
_LEAD = 0xC3  # the first byte of U+00C0 to U+00FF in UTF-8
_GROUP = np.arange(256) % 26
_GROUP[[ord(x) for x in GROUPS]] = np.arange(26)


class Runs(NamedTuple):
    """The maximal runs of letters in some bytes."""

    start: np.ndarray
    end: np.ndarray
    letters: np.ndarray  # how many code points each has
    heads: np.ndarray  # the first byte of every letter of all runs, in order


def letter_runs(data: np.ndarray, rows: np.ndarray) -> Runs:
    """The runs in the bytes of some texts; ``rows`` says where texts begin."""
    lead = data == _LEAD
    inside = _LETTER[data] | lead
    inside[1:] |= lead[:-1]
    edge = np.diff(inside.astype(np.int8), prepend=0, append=0)
    start, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    cut = rows[(rows > 0) & (rows < data.size)]
    cut = np.unique(cut[inside[cut] & inside[cut - 1]])
    if cut.size:
        start, end = np.sort(np.append(start, cut)), np.sort(np.append(end, cut))
    inside[1:] &= ~lead[:-1]
    heads = np.flatnonzero(inside)
    return Runs(start, end, np.searchsorted(heads, end) - np.searchsorted(heads, start), heads)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of the texts, counted for some MB at a time."""
    found, size = [], 0

    def counts() -> pa.RecordBatch:
        both = pa.chunked_array(found, pa.string()).value_counts()
        return pa.RecordBatch.from_arrays([both.field("values"), both.field("counts")], names=["word", "n"])

    for batch in batches:
        for _, texts in slices(batch, "text"):
            data, rows = buffer(texts)
            for at, to in blocks(data, rows):
                runs = letter_runs(data[at:to], rows[slice(*np.searchsorted(rows, [at, to]))] - at)
                long = runs.letters >= LETTERS
                start, length = runs.start[long], (runs.end - runs.start)[long]
                offsets = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
                letters = LOWER[data[at + np.repeat(start - offsets[:-1], length) + np.arange(offsets[-1])]]
                found.append(pa.StringArray.from_buffers(start.size, pa.py_buffer(offsets), pa.py_buffer(letters)))
                size += letters.size
            if size > 16 << 20:
                yield counts()
                found, size = [], 0
    if found:
        yield counts()


def count_words(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Every word of at least seven letters that occurs twice or more, with its count ``n``."""
    found = docs.select(F.col(text_column).alias("text")).mapInArrow(_count, "word string, n bigint")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= OCCURRENCES)


def frequency_vectors(words: list[bytes]) -> np.ndarray:
    """How often each group of letters occurs in each word (one byte a letter)."""
    size = np.array([len(x) for x in words], np.int64)
    groups = _GROUP[np.frombuffer(b"".join(words), np.uint8)]
    return np.bincount(np.repeat(np.arange(size.size), size) * 26 + groups, minlength=size.size * 26).reshape(-1, 26)


def _visits(levels: int) -> np.ndarray:
    """What a word's budget allows to differ on the top levels: nothing, a surplus, or a surplus before a deficit."""
    ways = [np.zeros(levels, np.int64)]
    for i in range(levels):
        for j in range(i, levels):
            way = np.zeros(levels, np.int64)
            way[j] = -1
            way[i] = 1
            ways.append(way)
    return np.stack(ways)


def _deal(levels: int):
    """Sends every word to its own shard and to those that it has to search."""
    ways = _visits(levels)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [x.encode("latin-1") for x in batch.column("word").to_pylist()]
            top = frequency_vectors(words)[:, :levels] if words else np.zeros((0, levels), np.int64)
            for k, way in enumerate(ways):
                there = top + way
                some = np.flatnonzero((there >= 0).all(axis=1))
                keys = np.ascontiguousarray(there[some].astype(np.int32))
                offsets = np.arange(some.size + 1, dtype=np.int32) * 4 * levels
                shard = pa.Array.from_buffers(pa.binary(), some.size, [None, pa.py_buffer(offsets), pa.py_buffer(keys.tobytes())])
                rows = batch.take(pa.array(some))
                yield pa.RecordBatch.from_arrays([shard, rows.column("word"), rows.column("n"), pa.array(np.full(some.size, k == 0))], names=["shard", "word", "n", "own"])

    return deal


class Trie:
    """Distinct frequency vectors, with a letter group on each level."""

    def __init__(self, vectors: np.ndarray) -> None:
        order = np.lexsort(vectors.T[::-1])
        vectors = vectors[order]
        self.base = int(vectors.max(initial=0)) + 3
        self.keys = []
        node = np.zeros(order.size, np.int64)
        for level in range(26):
            key = node * self.base + vectors[:, level] + 1
            new = np.ones(key.size, bool)
            new[1:] = key[1:] != key[:-1]
            node = np.cumsum(new) - 1
            self.keys.append(key[new])
        #: The words on each leaf are members[first[leaf] : first[leaf + 1]].
        self.members, self.first = order, np.append(np.flatnonzero(new), order.size)
        self.vectors = vectors[new]

    def search(self, vectors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Pairs of vectors and leaves within the budget, and whether they are equal.

        The first group that differs is a surplus of the leaf. Depth first, over blocks of search states.
        """
        every = np.arange(len(vectors))
        stack = [(0, x, np.zeros_like(x), np.zeros(x.size, np.int8)) for x in np.array_split(every, max(1, every.size * 4 // STATES))]
        while stack:
            level, query, node, spent = stack.pop()  # spent: 1 for a surplus, 2 for both
            if level == 26:
                yield query, node, spent == 0
                continue
            if query.size > STATES:
                half = query.size // 2
                stack += [(level, query[:half], node[:half], spent[:half]), (level, query[half:], node[half:], spent[half:])]
                continue
            found = []
            key = node * self.base + vectors[query, level] + 1
            for step, allowed, now in ((0, slice(None), spent), (1, spent == 0, np.ones_like(spent)), (-1, spent == 1, np.full_like(spent, 2))):
                wanted = key[allowed] + step
                at = np.minimum(np.searchsorted(self.keys[level], wanted), self.keys[level].size - 1)
                hit = self.keys[level][at] == wanted
                found.append((query[allowed][hit], at[hit], now[allowed][hit]))
            query, node, spent = (np.concatenate(x) for x in zip(*found, strict=True))
            if query.size:
                stack.append((level + 1, query, node, spent))


def one_edit_apart(a: bytes, b: bytes) -> bool:
    """Whether one inserted, deleted or replaced letter turns one word into the other."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    a, b = sorted((a, b), key=len)
    k = next((i for i, x in enumerate(a) if x != b[i]), len(a))
    return a[k + (len(a) == len(b)) :] == b[k + 1 :]


class _Letters:
    """Words as rows of letters, from the front and from the back."""

    def __init__(self, words: list[bytes]) -> None:
        self.words = words
        self.size = np.array([len(x) for x in words])
        self.front = np.array([x[:WIDTH] for x in words], f"S{WIDTH}").view(np.uint8).reshape(-1, WIDTH)
        self.back = np.array([x[: -WIDTH - 1 : -1] for x in words], f"S{WIDTH}").view(np.uint8).reshape(-1, WIDTH)
        # one edit leaves the first three or the last three of seven letters as they are
        self.head, self.tail = (x[:, 0].astype(np.int32) << 16 | x[:, 1].astype(np.int32) << 8 | x[:, 2] for x in (self.front, self.back))

    def near(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Which of some pairs of different words are one edit apart."""
        out = np.zeros(a.size, bool)
        some = np.flatnonzero((self.head[a] == self.head[b]) | (self.tail[a] == self.tail[b]))
        a, b = a[some], b[some]
        longer = np.maximum(self.size[a], self.size[b])
        before = (self.front[a] != self.front[b]).argmax(axis=1)
        after = (self.back[a] != self.back[b]).argmax(axis=1)
        out[some] = before + after >= longer - 1
        for k in np.flatnonzero(longer > WIDTH):
            out[some[k]] = one_edit_apart(self.words[a[k]], self.words[b[k]])
        return out


def _near_words(table: pa.Table) -> pa.Table:
    """For the words of one shard and its visitors: how many near words the shard shows them, and the most frequent one."""
    words = [x.encode("latin-1") for x in table.column("word").to_pylist()]
    counts = table.column("n").to_numpy()
    own = np.flatnonzero(table.column("own").to_numpy())
    found_a, found_b = [], []
    if own.size:
        vectors = frequency_vectors(words)
        trie, visitors, letters = Trie(vectors[own]), Trie(vectors), _Letters(words)
        for query, leaf, same in trie.search(visitors.vectors):
            many = visitors.first[query + 1] - visitors.first[query]
            inner = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
            leaf, same = np.repeat(leaf, many), np.repeat(same, many)
            query = visitors.members[np.repeat(visitors.first[query], many) + inner]
            size = trie.first[leaf + 1] - trie.first[leaf]
            ends = np.cumsum(size)
            at = 0
            while at < query.size:
                past = ends[at - 1] if at else 0
                to = max(at + 1, int(np.searchsorted(ends, past + PAIRS, "right")))
                many = size[at:to]
                a = np.repeat(query[at:to], many)
                inner = np.arange(a.size) - np.repeat(np.cumsum(many) - many, many)
                b = own[trie.members[np.repeat(trie.first[leaf[at:to]], many) + inner]]
                once = ~np.repeat(same[at:to], many) | (a < b)
                a, b = a[once], b[once]
                near = letters.near(a, b)
                found_a.append(a[near])
                found_b.append(b[near])
                at = to
    a, b = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (found_a, found_b))
    a, b = np.append(a, b), np.append(b, a)
    place = np.empty(len(words), np.int64)  # words by count, the greatest first, then in code-point order
    place[np.lexsort((np.array(words, object), -counts))] = np.arange(len(words))
    order = np.lexsort((place[b], a))
    a, b = a[order], b[order]
    word, first, n_near = np.unique(a, return_index=True, return_counts=True)
    best = b[first]
    column = table.column("word")
    return pa.table({
        "word": column.take(pa.array(word)), "n_near": pa.array(n_near.astype(np.int64)),
        "near": column.take(pa.array(best)), "near_n": pa.array(counts[best]),
    })


def near_words(counts: DataFrame) -> DataFrame:
    """The number of near words of every word that has any, and the most frequent of them.

    Takes different words of at least seven letters with their counts (``word``, ``n``), best
    from a written table. Ties go to the first near word in code-point order.
    """
    levels, total = 3, counts.count()
    while SHARD * 3 ** (levels - 1) < total:
        levels += 1
    dealt = counts.select("word", "n").mapInArrow(_deal(levels), "shard binary, word string, n bigint, own boolean")
    found = dealt.groupBy("shard").applyInArrow(_near_words, "word string, n_near bigint, near string, near_n bigint")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.word").alias("near"), (-F.col("best.n")).alias("near_n")
    )


def follow_forms(forms: DataFrame) -> DataFrame:
    """The last form that each word leads to, through any number of others (``word``, ``form`` to ``word``, ``root``).

    Forms grow ten times more frequent with each step, so a few rounds of doubling reach the end.
    """
    roots = saved(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        more = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        found = roots.join(more, "root", "left")
        if found.where("further is not null").isEmpty():
            return roots
        roots = saved(found.select("word", F.coalesce("further", "root").alias("root")), "forms")


def spelling_variants(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Every word with its near words, and the much more frequent word that it is a variant of.

    Returns ``word``, its count ``n``, ``n_near`` (words one edit apart), ``form`` (the most
    frequent of them, if at least ten times as frequent, else NULL), ``form_n`` (its count) and
    ``root`` (the last form, following forms of forms; the word itself without one). NULL and
    empty texts have no words; other columns are not read. An empty table gives an empty result.
    """
    counts = saved(count_words(docs, text_column), "words")
    variant = F.col("near_n") >= TIMES * F.col("n")
    words = saved(
        counts.join(near_words(counts), "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(variant, F.col("near")).alias("form"), F.when(variant, F.col("near_n")).alias("form_n"),
        ),
        "near_words",
    )
    roots = follow_forms(words.where("form is not null"))
    return words.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

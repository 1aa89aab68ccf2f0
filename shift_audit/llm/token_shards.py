"""Token ids of a corpus in grammar-compressed shards.

A shard holds about a million ids of documents with neighbouring ids. Frequent
pairs of ids are replaced by new symbols, over and over (Re-Pair), and the
shard stores the rules, the length each symbol expands to, and what is left of
the sequence. No rule spans two documents, so one document can be decoded
without the rest. Shards are rows of a Parquet table: Spark's writer commits
them, so a lost executor leaves no half-written shard, and any store that
Spark can write to will do.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import cache, partial
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shift_audit.llm.word_arrays import hash_ranges, split_words, spread, text_slices

SHARD_TOKENS = 1_000_000
# Pairs seen less often than this in a shard are left alone.
LEAST_PAIRS = 16
PAIRS_PER_ROUND = 4_000
SLOT_BITS = 18
# Distinct words a worker remembers the ids of, in about 40 bytes each.
CACHED_WORDS = 1_000_000
# New words that the tokenizer takes in one call.
WORDS_AT_ONCE = 1_000

SHARD_SCHEMA = (
    "part int, tokens_before long, n_tokens long, doc_ids array<long>, doc_symbols array<int>, "
    "first_rule int, rule_left binary, rule_right binary, rule_length binary, symbols binary"
)
COLUMNS = ("rule_left", "rule_right", "rule_length", "symbols")


def _letter_spelling(tokenizer) -> dict[int, str]:
    """What the tokenizer's model is given for each Latin letter.

    Empty unless the tokenizer hands a word of such letters to its model whole,
    spelled letter by letter.
    """

    def pieces(text: str) -> list[str]:
        text = tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        return [p for p, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)] if tokenizer.pre_tokenizer else [text]

    if any(c.isalpha() for token in tokenizer.get_added_tokens_decoder().values() for c in token.content[:1]):
        return {}
    spelled = {c: p[0] for c in range(0x41, 0x250) if chr(c).isalpha() and len(p := pieces(chr(c))) == 1}
    for letters in (list(spelled), list(spelled)[::-1]):
        if pieces("".join(map(chr, letters))) != ["".join(spelled[c] for c in letters)]:
            return {}
    return spelled


class WordEncoder:
    """Ids of white-space separated words, remembered from one batch to the next.

    Texts are encoded word by word, which suits tokenizers that drop white
    space and split at it. Words are told apart by their 64-bit hash. New words
    of Latin letters, with or without punctuation after them, go straight to the
    tokenizer's model where the steps before it would not change the outcome.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.spelling = _letter_spelling(self.tokenizer)
        letters = "".join(map(chr, self.spelling)) or "(?!)"
        self.plain = re.compile(rf"([{letters}]+)([!-&(-/:-@\[-`{{-~]*)" if self.spelling else letters)
        # Ids of punctuation after a word; None if it is not apart from the word.
        self.endings: dict[str, list[int] | None] = {"": []}
        self._forget()

    def _ending(self, marks: str) -> list[int] | None:
        if marks not in self.endings:
            word, end, both = (self.tokenizer.encode(t, add_special_tokens=False).ids for t in ("a", marks, "a" + marks))
            self.endings[marks] = end if word + end == both else None
        return self.endings[marks]

    def _forget(self) -> None:
        # Hashes of known words in order, where the ids of each begin, and how many there are.
        self.known = np.zeros(0, np.uint64)
        self.start = self.size = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def _learn(self, hashes: np.ndarray, spelled: list[str]) -> None:
        tokenize, token_id, spelling = self.tokenizer.model.tokenize, attrgetter("id"), self.spelling
        plain, other, size, ids = [], [], [], []
        for k, word in enumerate(spelled):
            found = self.plain.fullmatch(word)
            if found and (ending := self._ending(found[2])) is not None:
                begun = len(ids)
                ids += map(token_id, tokenize(found[1].translate(spelling)))
                ids += ending
                plain.append(k)
                size.append(len(ids) - begun)
            else:
                other.append(k)
        sizes, parts = [np.array(size, np.int64)], [np.array(ids, np.int32)]
        for k in range(0, len(other), WORDS_AT_ONCE):
            part = [spelled[i] for i in other[k : k + WORDS_AT_ONCE]]
            found = self.tokenizer.encode(part, is_pretokenized=True, add_special_tokens=False)
            sizes.append(np.bincount(np.array(found.word_ids, np.int64), minlength=len(part)))
            parts.append(np.array(found.ids, np.int32))
        size, start = np.empty((2, len(spelled)), np.int64)
        order = np.array(plain + other, np.int64)
        size[order] = np.concatenate(sizes)
        start[order] = len(self.ids) + np.cumsum(size[order]) - size[order]
        place = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, place, hashes)
        self.start = np.insert(self.start, place, start)
        self.size = np.insert(self.size, place, size)
        self.ids = np.concatenate([self.ids, *parts])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and the number of ids of each text."""
        words = split_words(texts, lower=False)
        distinct, one_of, which = np.unique(
            hash_ranges(words.data, words.start, words.end), return_index=True, return_inverse=True
        )
        if len(self.known) > CACHED_WORDS:
            self._forget()
        new = ~np.isin(distinct, self.known, assume_unique=True)
        if new.any():
            raw = words.data.tobytes()
            at = one_of[new]
            spelled = [raw[i:j].decode() for i, j in zip(words.start[at].tolist(), words.end[at].tolist())]
            self._learn(distinct[new], spelled)
        own = np.searchsorted(self.known, distinct)[which]
        size = self.size[own]
        total = np.r_[0, np.cumsum(size)]
        return self.ids[spread(self.start[own], size)], np.diff(total[words.first])


@cache
def _encoder(tokenizer_file: str) -> WordEncoder:
    """The encoder of this worker, which keeps its words from one task to the next."""
    return WordEncoder(tokenizer_file)


def _slots(keys: np.ndarray) -> np.ndarray:
    """Place of each pair in a table of a few hundred thousand."""
    with np.errstate(over="ignore"):
        return (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOT_BITS)


def _frequent_pairs(keys: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """All frequent pairs, and those with a slot each that cannot overlap: no symbol ends one and begins another."""
    pairs, counts = np.unique(keys, return_counts=True)
    often = np.flatnonzero(counts >= LEAST_PAIRS)
    order = often[np.argsort(-counts[often], kind="stable")][: 2 * most]
    begins: set[int] = set()
    ends: set[int] = set()
    chosen = []
    _, free = np.unique(_slots(pairs[order]), return_index=True)
    for key in pairs[order[np.sort(free)]].tolist():
        left, right = key >> 32, key & 0xFFFFFFFF
        if left in ends or right in begins or (left == right and (left in begins or right in ends)):
            continue
        begins.add(left)
        ends.add(right)
        chosen.append(key)
        if len(chosen) == most:
            break
    return pairs[often], np.array(sorted(chosen), np.int64)


def compress(ids: np.ndarray, doc_sizes: np.ndarray, first_rule: int) -> dict[str, np.ndarray]:
    """Replace frequent pairs by new symbols, numbered from ``first_rule`` on.

    A pair that is rare once stays rare, since every replacement makes new
    symbols. So each round looks only at places whose pair was frequent in the
    last one, and at the neighbours of new symbols.
    """
    n = len(ids)
    seq = ids.astype(np.int64)
    # Places of the symbols before and after each one that is left.
    before, after = np.arange(-1, n), np.arange(1, n + 2)
    last, left_over = np.zeros(n, bool), np.ones(n, bool)
    last[np.cumsum(doc_sizes) - 1] = True
    at = np.flatnonzero(~last)
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    made = 0
    while True:
        keys = (seq[at] << 32) | seq[after[at]]
        often, chosen = _frequent_pairs(keys, PAIRS_PER_ROUND)
        if not len(chosen):
            break
        slots = _slots(keys)
        table = np.zeros(1 << SLOT_BITS, np.int32)
        table[_slots(chosen)] = np.arange(len(chosen))
        rule = table[slots]
        hit = chosen[rule] == keys
        # In a run of one symbol, every second pair is replaced.
        twin = np.flatnonzero(hit & (keys >> 32 == keys & 0xFFFFFFFF))
        if len(twin):
            follows = np.r_[False, after[at[twin[:-1]]] == at[twin[1:]]]
            begins = np.flatnonzero(~follows)
            hit[twin[(np.arange(len(twin)) - begins[np.cumsum(~follows) - 1]) % 2 == 1]] = False
        new = at[hit]
        gone = after[new]
        seq[new] = first_rule + made + rule[hit]
        last[new] = last[gone]
        left_over[gone] = False
        after[new] = after[gone]
        before[after[new]] = new
        frequent = np.zeros(1 << SLOT_BITS, bool)
        frequent[_slots(often)] = True
        look = np.zeros(n + 1, bool)
        look[at[frequent[slots]]] = True
        look[new] = look[before[new]] = True
        at = np.flatnonzero(look[:n] & left_over & ~last)
        left.append(chosen >> 32)
        right.append(chosen & 0xFFFFFFFF)
        made += len(chosen)
    seq, last = seq[left_over], last[left_over]
    left_of, right_of = np.concatenate(left), np.concatenate(right)
    length = np.ones(first_rule + made, np.int64)
    at = first_rule
    for one, two in zip(left[1:], right[1:]):
        length[at : at + len(one)] = length[one] + length[two]
        at += len(one)
    ends = np.flatnonzero(last)
    return {
        "symbols": seq,
        "doc_symbols": np.diff(np.r_[-1, ends]),
        "left": left_of,
        "right": right_of,
        "length": length[first_rule:],
    }


def _unfold(symbols: np.ndarray, left: np.ndarray, right: np.ndarray, first_rule: int) -> np.ndarray:
    """Ids of a few symbols, by putting its pair in place of each until none is left."""
    seq = symbols.astype(np.int64)
    while (pair := seq >= first_rule).any():
        place = np.arange(len(seq)) + np.cumsum(pair) - pair
        longer = np.empty(len(seq) + int(pair.sum()), np.int64)
        longer[place] = seq
        rules = seq[pair] - first_rule
        longer[place[pair]] = left[rules]
        longer[place[pair] + 1] = right[rules]
        seq = longer
    return seq


def expand(symbols: np.ndarray, left: np.ndarray, right: np.ndarray, length: np.ndarray, first_rule: int) -> np.ndarray:
    """Ids that a run of symbols stands for; ``length`` says how many each rule gives."""
    rules = np.arange(first_rule, first_rule + len(left))
    ids = np.r_[np.arange(first_rule), _unfold(rules, left, right, first_rule)]
    size = np.r_[np.ones(first_rule, np.int64), length]
    return ids[spread((np.cumsum(size) - size)[symbols], size[symbols])]


def _shard_batches(
    batches: Iterator[pa.RecordBatch], tokenizer_file: str, end_id: int, shard_tokens: int
) -> Iterator[pa.RecordBatch]:
    encoder = _encoder(tokenizer_file)
    first_rule = encoder.tokenizer.get_vocab_size()
    part, before = TaskContext.get().partitionId(), 0
    docs: list = []
    sizes: list[np.ndarray] = []
    held: list[np.ndarray] = []

    def shard() -> pa.RecordBatch:
        ids = np.concatenate(held)
        made = compress(ids, np.concatenate(sizes), first_rule)
        cells = {
            "part": pa.array([part], pa.int32()),
            "tokens_before": [before],
            "n_tokens": [len(ids)],
            "doc_ids": pa.array([docs], pa.list_(pa.int64())),
            "doc_symbols": pa.array([made["doc_symbols"]], pa.list_(pa.int32())),
            "first_rule": pa.array([first_rule], pa.int32()),
            "rule_left": [made["left"].astype("<u4").tobytes()],
            "rule_right": [made["right"].astype("<u4").tobytes()],
            "rule_length": [made["length"].astype("<u4").tobytes()],
            "symbols": [made["symbols"].astype("<u4").tobytes()],
        }
        return pa.record_batch(list(map(pa.array, cells.values())), list(cells))

    for batch in text_slices(batches):
        ids, size = encoder.encode(batch.column("text"))
        ends = np.cumsum(size)
        docs += batch.column("doc_id").to_pylist()
        sizes.append(size + 1)
        held.append(np.insert(ids, ends, end_id))
        if sum(map(len, held)) >= shard_tokens:
            yield shard()
            before += sum(map(len, held))
            docs, sizes, held = [], [], []
    if docs:
        yield shard()


def write_token_shards(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int, shard_tokens: int = SHARD_TOKENS
) -> None:
    """Encode every whole text, append ``end_id`` to each, and write shards in doc_id order.

    A null text has the end id alone. Rows with a null doc_id come first, and
    rows that repeat a doc_id are all written. Other columns are not read.
    """
    (
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(
            partial(_shard_batches, tokenizer_file=tokenizer_file, end_id=end_id, shard_tokens=shard_tokens),
            SHARD_SCHEMA,
        )
        .write.parquet(path)
    )


def shard_documents(shard: dict) -> Iterator[tuple[int | None, np.ndarray]]:
    """(doc_id, ids) of each document in a shard, given as a row of the shard table."""
    left, right, rule_length, symbols = (np.frombuffer(shard[k], "<u4") for k in COLUMNS)
    length = np.r_[np.ones(shard["first_rule"], np.int64), rule_length]
    ids = expand(symbols, left, right, rule_length, shard["first_rule"])
    ends = np.cumsum(length[symbols])[np.cumsum(shard["doc_symbols"]) - 1]
    yield from zip(shard["doc_ids"], np.split(ids, ends[:-1]))


def shard_document(shard: dict, k: int) -> np.ndarray:
    """Ids of the shard's document number ``k`` alone."""
    left, right, _, symbols = (np.frombuffer(shard[c], "<u4") for c in COLUMNS)
    start = sum(shard["doc_symbols"][:k])
    return _unfold(symbols[start : start + shard["doc_symbols"][k]], left, right, shard["first_rule"])


def _index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(batch.num_rows):
            shard = batch.slice(k, 1).to_pylist()[0]
            rows, at = [], shard["tokens_before"]
            for doc_id, ids in shard_documents(shard):
                rows.append((doc_id, shard["part"], at, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                at += len(ids)
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), *[pa.int64()] * 3))]
            yield pa.record_batch(columns, ["doc_id", "part", "at", "n_tokens", "ids_crc32"])


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32 of every document, decoded from its shard.

    ``start`` is the number of ids of all documents before it. Only one row per
    written part is summed up in one place.
    """
    shards = spark.read.parquet(path)
    in_order = Window.orderBy("first_id").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        shards.groupBy("part")
        .agg(F.min(F.coalesce(F.element_at("doc_ids", 1), F.lit(-(2**63)))).alias("first_id"), F.sum("n_tokens").alias("n"))
        .select("part", F.coalesce(F.sum("n").over(in_order), F.lit(0)).alias("part_start"))
    )
    found = shards.mapInArrow(_index_batches, "doc_id long, part int, at long, n_tokens long, ids_crc32 long")
    return found.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("part_start") + F.col("at")).alias("start"), "n_tokens", "ids_crc32"
    )

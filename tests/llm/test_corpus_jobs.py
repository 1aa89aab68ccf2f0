"""Corpus operators against brute force, round trips and held-out labels, on small made-up rows."""

import hashlib
import os
import random
import re
import zlib
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from shift_audit.llm import (
    decontamination,
    exact_dedup,
    language_id,
    line_dedup,
    passage_dedup,
    piece_sampling,
    simhash,
    token_shards,
    toxicity,
)
from shift_audit.llm.chat_format import format_conversations, read_conversations
from shift_audit.session import new_work_dir

SYLLABLES = "an be co du er fi go ha is ju ka lo me no os pi qua re sa ti un vo wi".split()
SCHEMA = "doc_id long, text string, lang string, hash long, toxic string"


def prose(seed, words):
    rng = random.Random(seed)
    out = []
    while len(out) < words:
        sentence = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(rng.randint(3, 15))]
        out += [sentence[0].title(), *sentence[1:-1], sentence[-1] + "."]
    return " ".join(out[:words])


def odd_texts():
    """Made-up texts: null, empty, blank, repeated, tied, long, and one edited copy."""
    long = prose(1, 3000)
    return [None, "", " \n\t", "a", "A", "a b", "b a", "a  b", long, long, long.replace(".", ",", 3), "é 日本 𝄞 ▁x", prose(2, 90)]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts beside columns whose names the operators use themselves, a repeated row and a null id."""
    rows = [(i, text, "en", 1, "x") for i, text in enumerate(odd_texts())]
    return spark.createDataFrame([*rows, rows[3], (None, "a b", None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer_file(name):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def slow_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_simhash_equals_brute_force(docs, no_docs):
    got = {r["doc_id"]: r for r in simhash.near_duplicates(docs, tile_rows=3).collect()}
    expected = {i: slow_fingerprint(text) for i, text in enumerate(odd_texts())}
    assert {i: r["fingerprint"] for i, r in got.items() if i is not None} == {i: f"{f:016x}" for i, f in expected.items()}
    group = {i: i for i in expected}
    for _ in expected:
        group = {i: min(group[j] for j in expected if (expected[i] ^ expected[j]).bit_count() <= 4) for i in expected}
    assert {i: r["component_id"] for i, r in got.items() if i is not None} == group
    assert {r["doc_id"] for r in simhash.keep_one_per_group(docs).collect()} == {*group.values(), None}
    assert simhash.near_duplicates(no_docs).count() == 0


def test_tiles_connect_what_all_pairs_connect():
    rng = np.random.default_rng(4)
    base = rng.integers(0, 2**63, 12, np.uint64)
    flips = np.uint64(1) << rng.integers(0, 60, (12, 25, 2), np.uint64)
    bits = np.unique(base[:, None] ^ flips[..., 0] ^ flips[..., 1])
    links = list(simhash._connecting_pairs(bits, None, 4))
    near = np.bitwise_count(bits[:, None] ^ bits[None]) <= 4
    assert all(near[i, j] for i, j in links) and len(links) < len(bits)
    for pairs in (near, np.isin(np.arange(len(bits) ** 2).reshape(near.shape), [i * len(bits) + j for i, j in links])):
        label = np.arange(len(bits))
        for _ in range(len(bits)):
            label = np.array([label[(pairs[i] | pairs[:, i]) | (np.arange(len(bits)) == i)].min() for i in range(len(bits))])
        groups = label if pairs is near else groups
        assert (label == groups).all()


def test_exact_duplicates_with_and_without_collisions(docs, no_docs):
    texts = odd_texts()
    normal = [re.sub("[ \t-\r]", "", t or "") for t in texts]
    for hash_of in (exact_dedup.content_hash, lambda text: exact_dedup.F.unhex(exact_dedup.F.lit("00"))):
        got = {r["doc_id"]: r for r in exact_dedup.exact_duplicates(docs, hash_of).collect()}
        for i, text in enumerate(normal):
            same = [j for j, other in enumerate(normal) if other == text]
            keep = min(same, key=lambda j: (-len(texts[j] or ""), j))
            assert (got[i]["keep_id"], got[i]["kept"]) == (keep, i == keep)
            assert got[i]["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    assert exact_dedup.exact_duplicates(no_docs).count() == 0


def test_token_shards_give_back_the_tokenizers_ids(spark, docs, no_docs):
    from tokenizers import Tokenizer

    file = tokenizer_file("word_bpe_49k.json")
    path = new_work_dir(spark, "shards")
    token_shards.write_token_shards(docs.filter("doc_id is not null"), path, file, end_id=2, shard_tokens=2000)
    whole = Tokenizer.from_file(file)
    at = 0
    texts = [(i, t) for i, t in enumerate(odd_texts()) for _ in range(2 if i == 3 else 1)]
    for row, (i, text) in zip(token_shards.read_token_index(spark, path).orderBy("start").collect(), texts, strict=True):
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert tuple(row) == (i, at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)
    for shard in spark.read.parquet(path).collect():
        for k, (_, ids) in enumerate(token_shards.shard_documents(shard.asDict())):
            assert (token_shards.shard_document(shard.asDict(), k) == ids).all()
    token_shards.write_token_shards(no_docs, path := new_work_dir(spark, "shards"), file, end_id=2)
    assert token_shards.read_token_index(spark, path).count() == 0


def test_plain_new_words_skip_the_steps_before_the_model():
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(file := tokenizer_file("word_bpe_49k.json"))
    encoder = token_shards.WordEncoder(file)
    sent = []

    def encode(words, **options):
        sent.extend(words if isinstance(words, list) else [])
        return whole.encode(words, **options)

    encoder.tokenizer = SimpleNamespace(model=whole.model, encode=encode)
    # Made-up words, some of which the tokenizer joins, splits or spells in its own way.
    plain = "gudibado Gudibado, ÉLKörm&&& ßelk. ĳsŉ ZOG<|"
    other = "it's I'LL 3rd e\u0301lk élk\u0301, İlk ﬁsh €, a=\u0338b <|endoftext|> x<|startoftext|>y чай a-b 日本"
    texts = [plain, other, f"{other} {plain}"]
    ids, size = encoder.encode(pa.array(texts))
    expected = [whole.encode(t, add_special_tokens=False).ids for t in texts]
    assert size.tolist() == [len(e) for e in expected] and ids.tolist() == sum(expected, [])
    assert set(sent) == set(other.split())


def test_pair_grammar_round_trip_with_runs():
    ids = np.array([7] * 101 + [1, 2, 3] * 60 + [7, 7, 1, 2] * 30)
    made = token_shards.compress(ids, np.array([50, 200, len(ids) - 250]), 10)
    assert len(made["symbols"]) < len(ids) / 3
    assert (token_shards.expand(made["symbols"], made["left"], made["right"], made["length"], 10) == ids).all()


def test_languages_of_held_out_texts(spark, no_docs):
    # Made-up languages with letters of their own.
    words = {"aa": ["bado", "gudi", "bo"], "bb": ["ßelk", "örm", "ke"], "cc": ["чай", "мир", "да"]}
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices(words[lang], k=20)), lang) for i in range(120) for lang in [rng.choice(list(words))]]
    rows += [(200, None, "aa"), (201, "12 !", "bb"), (202, "", None), (203, "bado bo", None)]
    got = language_id.identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert {(r["doc_id"], r["lang_pred"]) for r in got} == {(i, "und" if i in (200, 201, 202) else lang or "aa") for i, _, lang in rows}
    assert {r["doc_id"] for r in got if r["held_out"]} == {i for i, *_ in rows if zlib.crc32(str(i).encode()) % 5 == 0}
    assert all(0 <= r["score"] <= 1 for r in got)
    assert language_id.identify_languages(no_docs).count() == 0


def test_toxic_texts_held_out_and_respelled(spark, docs, no_docs):
    # "zoggle" and "fnurk" stand for insults.
    rows = [(i, prose(i, 60) + (f" You {('zoggle', 'fnurk')[i % 2]} there." if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(240)]
    texts = spark.createDataFrame(
        [(i, t) for i, t, _ in rows] + [(999, prose(999, 30) + " You zog*gle!"), (998, None)]
        + [(990, prose(990, 30) + " You z o g g l e there."), (991, prose(991, 30) + " A fn-ur.k he is."), (992, "You zogxgle there.")],
        "doc_id long, text string",
    )
    labels = spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, toxic int")
    got = {r["doc_id"]: r for r in toxicity.score_toxicity(texts, labels).collect()}
    assert np.mean([got[i]["predicted"] == y for i, _, y in rows if got[i]["held_out"]]) > 0.95
    # Spellings that no labelled text has.
    assert [got[i]["predicted"] for i in (990, 991, 992)] == [1, 1, 1]
    assert got[999]["predicted"] == 1 and got[998]["predicted"] == 0
    kept = toxicity.drop_toxic(texts, labels)
    assert {r["doc_id"] for r in kept.collect()} == {i for i, r in got.items() if not r["predicted"]}
    assert toxicity.score_toxicity(docs, labels.limit(0)).filter("predicted = 1").count() == 0
    assert toxicity.score_toxicity(no_docs, labels).count() == 0


def test_benchmark_items_found_with_edits(spark, docs, no_docs):
    items = [(i, prose(50 + i, 30)) for i in range(8)]
    rows = []
    for i, item in items:
        words = item.split()
        words[10:12] = ["changed"]
        words.insert(20, "more")
        rows += [(i, prose(i, 80) + " " + " ".join(words) + " " + prose(i + 9, 40)), (100 + i, prose(i + 20, 120))]
    benchmark = spark.createDataFrame([*items, (90, None), (91, ""), (92, "a b")], "item_id long, text string")
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    got = decontamination.benchmark_matches(texts, benchmark, items_per_block=3).collect()
    assert {(r["doc_id"], r["item_id"]) for r in got} == {(i, i) for i, _ in items}
    assert all(r["edits"] == 3 for r in got)
    assert {r["doc_id"] for r in decontamination.drop_contaminated(texts, benchmark).collect()} == {100 + i for i, _ in items}
    # Item 92, "a b", stands in three of the odd texts.
    assert decontamination.drop_contaminated(docs, benchmark).count() == docs.count() - 3
    assert decontamination.benchmark_matches(no_docs, benchmark).count() == 0
    assert decontamination.benchmark_matches(docs, benchmark.limit(0)).count() == 0


def test_short_texts_and_short_items_are_matched(spark):
    items = [(i, prose(300 + i, 10 + i)) for i in range(12)] + [(50, "Which vo tirano is it?")]
    cut = [item.split() for _, item in items[:12]]
    rows = [(i, " ".join(words[: i % 9 + 1] + words[i % 9 + 2 :])) for i, words in enumerate(cut)]
    rows += [(50, "so which VO tirano\nis it? so"), (51, "which vo tirano it?"), (52, "which vo"), (53, "tirano is it?")]
    texts, benchmark = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    got = {(r["doc_id"], r["item_id"], r["edits"]) for r in decontamination.benchmark_matches(texts, benchmark).collect()}
    assert got == {(i, i, 1) for i in range(12)} | {(50, 50, 0)}
    assert {r["doc_id"] for r in decontamination.drop_contaminated(texts, benchmark).collect()} == {51, 52, 53}


def test_repeated_lines(spark, docs, no_docs):
    texts = {0: "A\nB\nC\nD", 1: "X\nB\nC\nD\nY", 2: "A\nB\nC\nD", 3: "A", 4: "P\nP\nP\nP", 5: None, 6: "B\n\nC \nD\nQ"}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r["doc_id"]: (r["text"], r["removed_lines"]) for r in line_dedup.drop_repeated_lines(rows).collect()}
    assert got == {0: (texts[0], 0), 1: ("X\nY", 3), 2: ("", 4), 3: ("A", 0), 4: ("P", 3), 5: (None, 0), 6: ("Q", 3)}
    assert line_dedup.drop_repeated_lines(docs).count() == docs.count()
    assert line_dedup.drop_repeated_lines(no_docs).count() == 0
    clash = rows.selectExpr("*", "doc_id as _doc_id", "1 as _lines", "2 as __lines")
    assert line_dedup.drop_repeated_lines(clash).filter("removed_lines > 0 and _lines = 1").count() == 4
    assert "Python" not in line_dedup.drop_repeated_lines(rows)._jdf.queryExecution().toString()


def test_single_repeated_lines_and_short_runs(spark):
    line = "All of this line is repeated."
    texts = {0: f"one\n{line}\ntwo\n}}", 1: f"three\n{line}\nfour\n}}", 2: line}
    texts |= {10 + k: f"new {k}\na{k % 20}\nb{k % 20}\nend {k}" for k in range(40)}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_lines(rows).collect()}
    assert (got[0], got[1], got[2]) == (texts[0], "three\nfour\n}", "")
    assert all(got[10 + k] == (texts[10 + k] if k < 20 else f"new {k}\nend {k}") for k in range(40))


def test_shared_passages(spark, docs, no_docs):
    passages = [prose(900 + k, 55 + 10 * k) for k in range(4)]
    rows = []
    for i in range(60):
        host = prose(i, 200).split()
        rows.append((i, " ".join([*host[: 3 * i], passages[i // 3 % 4], *host[3 * i :]] if i % 3 == 0 else host)))
    got = passage_dedup.shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"] for r in got} == {i for i in range(60) if i % 3 == 0}
    assert {r["doc_id"] for r in got if r["kept"]} == {0, 3, 6, 9}
    assert {r["doc_id"] for r in passage_dedup.shared_passages(docs).collect()} == {8, 9, 10}
    assert passage_dedup.shared_passages(no_docs).count() == 0
    twice = spark.createDataFrame([(1, prose(77, 80)), (1, prose(77, 80)), (2, prose(78, 80))], "doc_id long, text string")
    assert passage_dedup.shared_passages(twice).count() == 0


def test_all_similar_paragraphs_of_a_band_are_linked(spark):
    # One long sentence per text: 12 families of near copies that all begin alike.
    rows = []
    for family in range(12):
        words = (prose(70, 12) + " " + prose(700 + family, 48)).replace(".", "").split()
        for copy in range(4):
            edited = [*words[: 20 + 8 * copy], f"new{copy}", *words[21 + 8 * copy :]]
            rows.append((4 * family + copy, " ".join(edited) + "."))
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    # One band that holds every content, in one tile and in many.
    parts = passage_dedup.paragraphs(texts).withColumn("bands", passage_dedup.F.expr("array(1L)")).cache()
    shingles = {}
    for r in parts.join(texts, "doc_id").collect():
        words = r["text"].lower().split()[r["first_word"] : r["first_word"] + r["n_words"]]
        shingles[r["content"]] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}

    def groups(links):
        group = {c: c for c in shingles}
        for a, b in links:
            group = {c: group[a] if g == group[b] else g for c, g in group.items()}
        return {frozenset(c for c in group if group[c] == g) for g in group.values()}

    similar = [(a, b) for a in shingles for b in shingles if len(shingles[a] & shingles[b]) >= 0.8 * len(shingles[a] | shingles[b])]
    assert len(groups(similar)) < len(shingles)
    for tile_rows in (1000, 5):
        links = [tuple(r) for r in passage_dedup.similar_contents(texts, parts, tile_rows=tile_rows).collect()]
        assert groups(links) == groups(similar)


def test_band_values_of_one_content_are_not_stored(spark, monkeypatch):
    stored = {}

    def saved(df, purpose):
        stored[purpose] = save(df, purpose)
        return stored[purpose]

    save = passage_dedup.saved
    monkeypatch.setattr(passage_dedup, "saved", saved)
    # Two texts share their first sentences, the others share nothing.
    shared = prose(5000, 40)
    rows = [(i, f"{shared} {prose(5100 + i, 60)}" if i < 2 else prose(5100 + i, 60)) for i in range(12)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r["doc_id"] for r in passage_dedup.shared_passages(texts).collect()} == {0, 1}
    assert stored["paragraphs"].count() > 12
    assert stored["band-members"].count() == 0


def test_passages_without_sentence_ends_are_found(spark):
    rows = []
    for k in range(40):
        passage = prose(2000 + k, 50)
        rows += [(100 * j + k, " ".join([prose(3000 + 100 * j + k, 60), passage, prose(4000 + 100 * j + k, 60)])) for j in (0, 1)]
    texts = spark.createDataFrame([(i, text.replace(".", "")) for i, text in rows], "doc_id long, text string")
    got = {(r["doc_id"], r["source_id"]) for r in passage_dedup.shared_passages(texts).collect()}
    assert got == {(i, i % 100) for i, _ in rows}


def test_one_copy_of_each_passage_stays(spark):
    p, q, r = (" ".join(prose(k, 24).replace(".", "").split()[:14]) + "." for k in (61, 62, 63))
    p, q, r = (f"{x} {x.replace(' ', ' so ', 1)}" for x in (p, q, r))
    texts = {1: p, 2: f"{p} {q}", 3: q, 4: f"{r} {prose(64, 40)}. {r}"}
    rows = passage_dedup.shared_passages(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    stays = {i: text.split() for i, text in texts.items()}
    for row in rows:
        if not row["kept"]:
            stays[row["doc_id"]][row["first_word"] : row["first_word"] + row["n_words"]] = [""] * row["n_words"]
    left = " ".join(" ".join(words) for words in stays.values())
    for text in (p, q, r):
        assert left.count(text[: text.index(".") + 1]) == 1


def test_sampled_pieces_are_lossless_and_reproducible(docs, no_docs):
    file = tokenizer_file("piece_bpe_32k.model")
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=file)
    rows = piece_sampling.sample_pieces(docs, file).collect()
    texts = odd_texts()
    for r in rows:
        assert r["lossless"] and r["n_tokens"] == len(r["token_ids"])
        if r["doc_id"] is not None:
            assert model.decode(r["token_ids"]) == (texts[r["doc_id"]] or "")
    again = piece_sampling.sample_pieces(docs.repartition(3), file).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))
    assert piece_sampling.sample_pieces(no_docs, file).count() == 0


def test_long_runs_of_unknown_characters_change_no_other_text():
    # A made-up model of the pieces " ", a, b, ab and all bytes, as rare as those of a real one.
    spelled = [bytes([i]) for i in range(256)] + [b" ", b"a", b"b", b"ab"]
    follow = np.zeros(5 * 256, np.int32)
    follow[[32, 97, 98, 2 * 256 + 98]] = [1, 2, 3, 4]
    size = np.array([len(s) for s in spelled])
    pieces = piece_sampling.Pieces(
        follow, np.array([-1, 256, 257, 258, 259]), np.full(260, 3e-5), np.arange(256),
        np.frombuffer(b"".join(spelled), np.uint8), np.cumsum(size) - size, size,
    )
    pieces.weight[259] = 9e-10
    texts = ["\U0001f600" * 55 + "ab", *("ab" * k + " ab" for k in range(1, 60)), "\u6f22" * 300]

    def ids(rows):
        found, first = piece_sampling.encode_sampled(pa.array([texts[k] for k in rows]), np.array(rows), pieces)
        return {k: found[a:b].tolist() for k, a, b in zip(rows, first, first[1:])}

    whole = ids(range(len(texts)))
    assert all(ids([k])[k] == found for k, found in whole.items())
    assert all(b"".join(spelled[i] for i in found).decode() == " " + texts[k] for k, found in whole.items())
    drawn = [i for k in range(1, 60) for i in whole[k]]
    assert 0.4 < drawn.count(259) / (drawn.count(259) + drawn.count(257)) < 0.6


def test_pieces_are_drawn_by_their_weights():
    pieces = piece_sampling.load_pieces(tokenizer_file("piece_bpe_32k.model"))
    n = 20_000
    ids, first = piece_sampling.encode_sampled(pa.array(["thes"] * n), np.arange(n), pieces)
    seen = [tuple(ids[a:b].tolist()) for a, b in zip(first, first[1:])]
    weight = {s: float(np.prod(pieces.weight[list(s)])) for s in set(seen)}
    for s, w in weight.items():
        assert abs(seen.count(s) / n - w / sum(weight.values())) < 0.01


def test_conversations_read_back(spark):
    # Made-up turns that contain the template's marks.
    texts = [r"<\s>", "</s>", r"<\\/s>", "<", "[", "[INST]", "<role>x</role>", "<end>", "[[INST]]", "\\", None, "", "\n"]
    roles = ["user", "assistant", "x<role>[INST]", None, "system"]
    rows = [(i, j, role, text) for i, role in enumerate(roles) for j, text in enumerate(texts)]
    rows += [(9, k, role, role) for k, role in enumerate(("system", "user", "assistant", "user"))]
    formatted = format_conversations(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string"))
    for r in read_conversations(formatted).collect():
        turns = [(role or "", text or "") for i, _, role, text in rows if i == r["conv_id"]]
        assert [tuple(t) for t in r["turns"]] == turns
        assert r["loss_text"] == "".join(text for role, text in turns if role == "assistant")
        assert r["valid"] == (r["conv_id"] == 9)
    assert format_conversations(spark.createDataFrame([], "conv_id int, turn int, role string, text string")).count() == 0


def edited(words, edits, rng):
    """The words after that many random edits."""
    words = list(words)
    for _ in range(edits):
        at = rng.randrange(len(words))
        words[at : at + 1] = rng.choice([[], ["new"], [words[at], "new"]])
    return words


def test_benchmark_items_of_all_lengths_are_found_after_edits(spark):
    rng = random.Random(8)
    items = {(size, k): prose(1000 * size + k, size).split() for size in (10, 40, 90, 140, 240) for k in range(30)}
    benchmark = [(n, " ".join(words)) for n, words in enumerate(items.values())]
    texts = []
    for n, words in enumerate(items.values()):
        inside = edited(words, len(words) // 5, rng)
        texts.append((n, " ".join([prose(-n - 1, 50), *inside, prose(-n - 1000, 50)])))
    found = decontamination.benchmark_matches(
        spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(benchmark, "item_id long, text string")
    ).collect()
    pairs = {(r["doc_id"], r["item_id"]) for r in found}
    for size in {size for size, _ in items}:
        own = [n for n, (length, _) in enumerate(items) if length == size]
        assert sum((n, n) in pairs for n in own) >= 0.9 * len(own), size

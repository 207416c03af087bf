"""Corpus operators against plain-Python statements of their results.

All texts are made up by the tests: random words, copies with small edits, and odd rows.
"""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from deedline.llm import contamination, language, neardup, ngrams, packing, passages, quality, repeats, tokenfiles, toxicity
from deedline.llm.tokens import TokenEncoder, encoder, vocabulary_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, spans int"
SPACE_WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def prose(r: random.Random, n: int, letters: str = "abcdefg") -> str:
    return " ".join("".join(r.choices(letters, k=r.randint(2, 6))) + r.choice(["", "", "", ".", ",", ".\n"]) for _ in range(n))


def corpus() -> dict[int, str | None]:
    r = random.Random(5)
    base = [prose(r, r.randint(60, 300)) for _ in range(12)]
    texts: list[str | None] = [*base, base[0], base[0], None, "", " \n ", "one", "two Words", "é" * 150, "é" * 149 + "x", "a" * 400]
    for text in base[:6]:
        words = text.split(" ")
        for _ in range(3):
            edited = list(words)
            edited[r.randrange(len(words))] = "changed"
            texts.append(" ".join(edited))
    texts += [prose(r, 30) + " " + base[7][:500] + " " + prose(r, 30) for _ in range(5)]
    return dict(enumerate(texts))


TEXTS = corpus()


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def docs(spark):
    """The texts with columns of names that the operators use themselves."""
    return spark.createDataFrame([(d, t, "en", "s", len(t or ""), "k", 1) for d, t in TEXTS.items()], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("false")


@pytest.fixture(scope="module")
def ids() -> dict[int, np.ndarray]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary_path())
    return {d: np.array(tokenizer.encode(t or "", add_special_tokens=False).ids, np.uint32) for d, t in TEXTS.items()}


def test_encoder_equals_the_library():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary_path())
    r = random.Random(1)
    bits = [" ", "  ", "\n", " \n", "a", "b.", "é", "'s", "\t", "　", "\x1c", "12", "\xa0", "\0", "漢字", "don't"]
    for _ in range(3000):
        text = "".join(r.choice(bits) for _ in range(r.randrange(12)))
        assert encoder(vocabulary_path()).encode(text)[0].tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_words_learned_together_keep_their_ids():
    # made up for the test: any order of spaces, breaks, null characters, marks and scripts
    r, encode = random.Random(3), TokenEncoder(vocabulary_path())
    parts = [" ", " ", " ", "  ", "\n", "\t", "\r", "\0", "\x1c", "\x85", "\xa0", "\u2003", "'s", "'ll", "don't", "ab", "Zürich", "ß", "ªº", "²½", "12", "_", ".", "!?", "é", "λό", "語", "\u024f", "\u0250", "🙂"]
    for _ in range(3000):
        text = "".join(r.choices(parts, k=r.randint(1, 14)))
        assert encode.encode(text)[0].tolist() == encode.tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_texts_of_a_block_are_encoded_together(monkeypatch):
    # made up for the test: runs of spaces, breaks, scripts and end-of-text marks among prose
    r, own = random.Random(6), TokenEncoder(vocabulary_path())
    bits = [" ", " ", "   ", "\n   ", ". ", "\n", "ab", "cd.", "é!", "語", " Zürich", "\0"]
    texts = [None, "", " ", "   ", *("".join(r.choices(bits, k=20)) for _ in range(400)), "a <|endoftext|> b", *(prose(r, 50).replace("\n", "") for _ in range(100))]
    taught = []
    monkeypatch.setattr(own, "_learn", lambda new, learn=own._learn: (taught.append(len(new)), learn(new)))
    found = list(own.encode_all(pa.array(texts)))
    assert len(found) == len(texts) and len(taught) <= 2  # plain texts, then those with runs of spaces
    for text, (ids, closes) in zip(texts, found):
        assert ids.tolist() == own.tokenizer.encode(text or "", add_special_tokens=False).ids
    for text, (_, closes) in zip(texts[-100:], found[-100:]):
        assert closes.tolist() == own._whole(text)[1].tolist()


def test_forgetting_pieces_changes_no_id():
    own, small = encoder(vocabulary_path()), TokenEncoder(vocabulary_path(), max_bytes=30_000)
    r = random.Random(9)
    for text in (prose(r, 80, "abcdefgh") for _ in range(60)):
        assert small.encode(text)[0].tolist() == own.encode(text)[0].tolist()
    assert len(small.known) < len(own.known)


def test_added_tokens_keep_their_id():
    """The texts, with end-of-text marks inside, are made up for the test."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary_path())
    own = encoder(vocabulary_path())
    for text in ("<|endoftext|>", "One end. <|endoftext|>Two é漢字 ends.\n Three", "a <|endoftext|> <|endoftext|>b", "<|endoftext"):
        assert own.encode(text)[0].tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert own.encode("a<|endoftext|>b")[0].tolist()[1] == tokenizer.token_to_id("<|endoftext|>")
    for text in ("One end. Two é漢字 ends.\nThree four! five", "No end"):
        (ids, closes), (whole, same) = own.encode(text), own._whole(text)
        assert ids.tolist() == whole.tolist() and closes.tolist() == same.tolist()


def test_packing_keeps_every_id_once(docs, nothing, ids):
    pieces: dict[int, list] = {}
    sequences: dict[int, list] = {}
    for p in packing.pack_documents(docs, vocabulary_path(), window=64).collect():
        pieces.setdefault(p["doc_id"], []).append((p["start"], np.frombuffer(p["ids"], "<u4")))
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    for d, own in ids.items():
        assert np.concatenate([x for _, x in sorted(pieces[d], key=lambda p: p[0])]).tolist() == [*own.tolist(), 0]
    for parts in sequences.values():
        assert [o for o, _ in sorted(parts)] == [0, *np.cumsum([n for _, n in sorted(parts)])[:-1]]
        assert sum(n for _, n in parts) <= 64
    assert packing.pack_documents(nothing, vocabulary_path()).count() == 0


def test_cuts_cost_the_least():
    r = random.Random(3)
    for _ in range(200):
        positions = np.cumsum([0] + [r.randint(1, 6) for _ in range(r.randint(1, 12))])
        penalties = np.array([r.choice([0, 2, 5]) for _ in positions])
        best = [0.0] + [float("inf")] * (len(positions) - 1)
        for j in range(1, len(positions)):
            best[j] = min((best[i] + 10 - positions[j] + positions[i] + penalties[j] for i in range(j) if positions[j] - positions[i] <= 10))
        cuts = packing.choose_cuts(positions, penalties, 10)
        assert sum(10 - positions[b] + positions[a] + penalties[b] for a, b in zip(cuts, cuts[1:])) == best[-1]


def test_token_files_round_trip(spark, docs, nothing, ids, tmp_path):
    tokenfiles.write_token_files(docs, str(tmp_path / "tokens"), vocabulary_path())
    start = 0
    found = {r["doc_id"]: r for r in tokenfiles.read_token_files(spark, str(tmp_path / "tokens")).collect()}
    for d, own in sorted(ids.items()):
        assert (found[d]["start"], found[d]["n_tokens"]) == (start, len(own) + 1)
        assert np.frombuffer(found[d]["ids"], "<u4").tolist() == [*own.tolist(), 2]
        start += len(own) + 1
    tokenfiles.write_token_files(nothing, str(tmp_path / "empty"), vocabulary_path())
    assert tokenfiles.read_token_files(spark, str(tmp_path / "empty")).count() == 0
    twice = docs.where("doc_id < 3").union(docs.where("doc_id < 3"))
    tokenfiles.write_token_files(twice, str(tmp_path / "twice"), vocabulary_path())
    starts = sorted((r["start"], r["doc_id"]) for r in tokenfiles.read_token_files(spark, str(tmp_path / "twice")).collect())
    sizes = [len(ids[d]) + 1 for d in (0, 0, 1, 1, 2, 2)]
    assert starts == list(zip([0, *np.cumsum(sizes)[:-1].tolist()], (0, 0, 1, 1, 2, 2)))
    ranks = np.array([0, 255, 256, 65535, 65536, 1 << 24, 7], np.uint32)
    assert tokenfiles.unpack_ranks(*tokenfiles.pack_ranks(ranks), len(ranks)).tolist() == ranks.tolist()


def test_near_duplicates_equal_all_pairs(docs, nothing):
    sets = {}
    for d, text in TEXTS.items():
        words = SPACE_WORDS.findall(lower(text))
        sets[d] = {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()
    group = {d: d for d in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {d: new if g == old else g for d, g in group.items()}
    found = neardup.near_duplicate_groups(docs, width=3, percent=85).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {d: (len(sets[d]), group[d]) for d in sets}
    assert neardup.near_duplicate_groups(nothing).count() == 0


def test_few_sets_are_compared_among_many_edited_copies(spark, monkeypatch):
    # made up for the test: each copy changes other words, so most are just too different to be linked
    r = random.Random(8)
    words = prose(r, 150).split()
    texts = [" ".join(f"x{r.random()}" if r.random() < 0.06 else w for w in words) for _ in range(150)]
    compared = []

    def counted(rows, start, schema, run=neardup.map_rows):
        if schema == "a long, b long":
            compared.append(rows.count())
        return run(rows, start, schema)

    monkeypatch.setattr(neardup, "map_rows", counted)
    found = neardup.near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), width=3, percent=85).collect()
    sets = [{tuple(t.split()[i:i + 3]) for i in range(148)} for t in texts]
    links = [(a, b) for b in range(150) for a in range(b) if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    group = list(range(150))
    for a, b in links:
        group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    assert {r["doc_id"]: r["component_id"] for r in found} == dict(enumerate(group))
    assert sum(compared) <= 2 * (len(links) + 150)  # of 11,175 pairs


def test_parity_sketches_differ_in_no_more_bits_than_the_sets():
    r = np.random.default_rng(4)
    for _ in range(200):
        a, b = (np.unique(r.integers(0, 3000, r.integers(1, 2500))).astype(np.uint64) for _ in range(2))
        differ = sum((x ^ y).bit_count() for x, y in zip(*(np.array(neardup.parity_sketch(s)).view(np.uint64).tolist() for s in (a, b))))
        assert differ <= len(np.setxor1d(a, b))


def test_repeated_strings_equal_a_full_search(docs, nothing):
    seen: set[bytes] = set()
    want = {}
    for d, text in sorted(TEXTS.items()):
        data = (text or "").encode()
        mark = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                mark[i:i + 100] = b"\1" * 100
            seen.add(data[i:i + 100])
        want[d] = bytes(b for b, m in zip(data, mark) if not m)
    left = repeats.remove_repeats(docs.select("doc_id", "text"))
    assert {r["doc_id"]: bytes(r["kept"]) for r in left.collect()} == want
    cleaned = {r["doc_id"]: r["text"] for r in repeats.without_repeats(docs).collect()}
    assert cleaned[2] == TEXTS[2] and cleaned[12] == "" and cleaned[14] is None
    assert repeats.remove_repeats(nothing.select("doc_id", "text")).count() == 0


def test_very_common_anchors_are_not_held():
    """Made-up texts with a common line of 90 bytes; some also share what stands beside it."""
    r = random.Random(7)
    line = prose(r, 40)[:90]
    texts = [f"{r.choice('abc') * 60}{prose(r, 20)[:20]}{r.choice(['xyz' * 5, prose(r, 9)[:15]])}{line}{prose(r, 30)}".encode() for _ in range(600)]
    cut, resolve, rows = repeats._cut_out(), repeats._resolve(), []
    for d, text in enumerate(texts):
        anchor, start, n = (x.tolist() for x in repeats.slices_of(np.frombuffer(text, np.uint8)))
        rows += cut(d, text, [{"anchor": 0, "start": b, "n": c, "common": True} for b, c in zip(start, n)])
    held = Counter()
    for anchor, _, _, piece in rows:
        held[anchor] += len(piece or b"")
    assert max(held.values()) < 10_000
    found = {(d, start + i) for row in sorted(rows, key=lambda x: x[:3]) for d, start, n in resolve(*row) for i in range(n)}
    seen, want = set(), set()
    for d, text in enumerate(texts):
        for i in range(len(text) - 99):
            if text[i:i + 100] in seen:
                want.add((d, i))
            seen.add(text[i:i + 100])
    assert want and found == want


def test_statistics_and_bands(docs, nothing):
    found = {r["doc_id"]: r for r in quality.text_statistics(docs).collect()}
    for d, text in TEXTS.items():
        words = SPACE_WORDS.findall(text or "")
        windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        inside = {i + k for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for k in range(8)}
        assert (found[d]["n_words"], found[d]["word_chars"], found[d]["n_repeat_words"]) == (len(words), sum(map(len, words)), len(inside))
    assert not found[21]["compression_ok"]  # one letter, 400 times
    assert quality.text_statistics(nothing).count() == 0


def test_long_prose_is_not_repetitive(spark):
    """Made-up prose with the word frequencies of a natural language, up to a megabyte."""
    r = random.Random(6)
    words = ["".join(r.choices("etaoinshrdlu", k=r.randint(2, 8))) for _ in range(4000)]
    common = [1 / (i + 3) for i in range(len(words))]
    text = " ".join(r.choices(words, common, k=200_000))
    rows = [(0, text[:35_000]), (1, text[:130_000]), (2, text[:1_000_000]), (3, " ".join(w for w in words for _ in range(7)))]
    found = {r["doc_id"]: r for r in quality.text_statistics(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[2]["zstd_ratio"] < 0.385 and [found[d]["compression_ok"] for d in range(4)] == [True, True, True, False]


def test_passages_of_a_benchmark(spark, docs, nothing):
    taken = " ".join(contamination.words_of(TEXTS[1])[i].decode() for i in range(20, 40))
    items = spark.createDataFrame([(1, taken.upper()), (2, "two words"), (3, None), (4, ""), (1, taken)], "item_id long, text string")
    found = {r["doc_id"]: r for r in contamination.find_passages(docs, items).collect()}
    assert found[1]["items"] == ["1"] and [tuple(s) for s in found[1]["spans"]] == [(20, 20)]
    assert found[18]["items"] == ["2"] and found[14]["n_words"] == 0
    assert found[3]["items"] == [] and len(found) == len(TEXTS)
    assert contamination.find_passages(nothing, items).count() == 0


def test_passages_equal_a_plain_search(spark, docs):
    """Items of all lengths, some with the same windows, some taken from the documents."""
    r = random.Random(9)
    texts = [" ".join(TEXTS[r.randrange(12)].split()[s:s + n]) for n in (1, 2, 5, 12, 13, 14, 40, 40) for s in (3, 9)]
    items = [*enumerate(texts), (90, texts[-1]), (91, prose(r, 30)), (92, texts[8] + " " + texts[9])]
    found = {r["doc_id"]: r for r in contamination.find_passages(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    for d, text in TEXTS.items():
        words, hit, names = contamination.words_of(text), set(), set()
        for item, passage in items:
            own = contamination.words_of(passage)
            n = min(13, len(own))
            windows = {tuple(own[i:i + n]) for i in range(len(own) - n + 1)}
            places = [i for i in range(len(words) - n + 1) if tuple(words[i:i + n]) in windows]
            hit |= {i + k for i in places for k in range(n)}
            names |= {str(item)} if places else set()
        assert found[d]["items"] == sorted(names) and {s + k for s, n in found[d]["spans"] for k in range(n)} == hit


def test_a_large_benchmark_takes_little_memory():
    import tracemalloc

    r = np.random.default_rng(1)
    vocabulary = np.array(["".join(w) for w in r.choice(list("abcdefghij"), (20_000, 5))])
    items = [(str(i), " ".join(vocabulary[r.integers(0, 20_000, 2_000)])) for i in range(80)]  # 1 MB
    tracemalloc.start()
    contamination.TestSuffixes(items, 13)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 20_000_000


def test_languages_held_out(spark):
    r = random.Random(2)
    rows = [(i, prose(r, 20, "abcde" if i % 2 else "vwxyz"), "x" if i % 2 else "y") for i in range(120)]
    docs = spark.createDataFrame([*rows, (900, None, "x"), (901, "12 !? ½ ² ① Ⅷ", "x"), (902, "abc", None)], "doc_id long, text string, lang string")
    model = language.fit_language_model(docs.where("doc_id < 60 or doc_id > 899"))
    found = {r["doc_id"]: r for r in language.predict_language(docs, model).collect()}
    assert all(found[i]["language"] == want for i, _, want in rows)
    assert found[900]["language"] == found[901]["language"] == "und" and found[902]["language"] == "x"


def test_toxicity_held_out(spark):
    r = random.Random(4)
    rows = [(i, prose(r, 30) + (" awfulword" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame([*rows, (900, None, None), (901, "", 0)], "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity_model(docs.where("doc_id < 300 or doc_id > 899"))
    found = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, model).collect()}
    assert all((found[i] >= 0.3) == bool(toxic) for i, _, toxic in rows) and found[900] < 0.3


def test_insults_count_only_beside_a_group(spark):
    """Made-up texts with stand-ins for insults and groups; only both together are toxic."""
    r = random.Random(8)
    rows = []
    for i in range(1600):
        insult, group = i % 4 in (0, 1), i % 4 in (0, 2)
        words = prose(r, 40, "abcdefghijklm").split() + ["insult" + r.choice("xyz")] * insult + ["group" + r.choice("xyz")] * group
        r.shuffle(words)
        rows.append((i, " ".join(words), int(insult and group)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity_model(docs.where("doc_id < 1000"))
    called = {r["doc_id"]: r["score"] >= 0.3 for r in toxicity.score_toxicity(docs.where("doc_id >= 1000"), model).collect()}
    toxic = [d for d in called if rows[d][2]]
    assert sum(called[d] for d in toxic) >= 0.95 * len(toxic) and sum(called.values()) <= 1.05 * len(toxic)


def test_pairs_of_terms_are_learned():
    """Only both terms together are toxic: no sum of single weights can say so for all rows."""
    x = np.array([[1, 0], [0, 1], [1, 1], [0, 0]] * 200, np.uint8)
    bias, weight, factor = toxicity.train(x, x.all(axis=1).astype(float))
    machine = toxicity.FactorizationMachine(np.arange(2), bias, weight, factor)
    assert float(machine.factor[0] @ machine.factor[1]) > 0.5


def test_scores_equal_counts_of_the_other_documents(docs, nothing):
    """Each word is scored by the longest of three, two or one words found elsewhere."""
    words = {d: SPACE_WORDS.findall(lower(t)) for d, t in TEXTS.items()}
    grams = {d: Counter(tuple(w[i:i + n]) for n in (1, 2, 3) for i in range(len(w) - n + 1)) for d, w in words.items()}
    everywhere = sum(grams.values(), Counter())
    total = sum(map(len, words.values()))
    found = {r["doc_id"]: r for r in ngrams.score_documents(docs).collect()}
    for d, w in words.items():
        others, score = lambda g: everywhere[g] - grams[d][g], 0.0
        for i in range(len(w)):
            longest = min(i + 1, 3)
            n = next((n for n in range(longest, 1, -1) if others(tuple(w[i - n + 1:i + 1]))), 1)
            gram = tuple(w[i - n + 1:i + 1])
            share = others(gram) / others(gram[:-1]) if n > 1 else max(0.5, others(gram)) / (total - len(w))
            score += np.log(share) + (longest - n) * np.log(0.4)
        assert found[d]["n_words"] == len(w) and found[d]["log_score"] == pytest.approx(score)
    assert ngrams.score_documents(nothing).count() == 0


def test_fuzzy_passages_are_found(docs, nothing):
    found = {(r["doc_id"], r["source_id"]): r for r in passages.fuzzy_passages(docs).collect()}
    assert all((d, 0) in found for d in (12, 13)) and found[12, 0]["length"] == len(SPACE_WORDS.findall(TEXTS[0]))
    assert all((d, 7) in found for d in range(40, 45))  # a passage of document 7 inside other text
    assert not {d for d, _ in found} & set(range(12))
    assert passages.fuzzy_passages(nothing).count() == 0


@pytest.mark.parametrize("every, least", [(12, 1.0), (6, 1.0), (5, 0.9)])
def test_changed_passages_are_found(spark, every, least):
    """Made-up texts in pairs that share 60 words, of which one in so many is changed."""
    r = random.Random(every)
    word = lambda: "".join(r.choices("abcdefghijklmnop", k=7))
    texts = []
    for _ in range(30):
        shared = [word() for _ in range(60)]
        changed = [word() if i % every == every - 1 else w for i, w in enumerate(shared)]
        texts += [" ".join([word() for _ in range(40)] + part + [word() for _ in range(50)]) for part in (shared, changed)]
    found = passages.fuzzy_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    pairs = {(r["doc_id"], r["source_id"]) for r in found}
    assert pairs <= {(d, d - 1) for d in range(1, 60, 2)} and len(pairs) >= 30 * least


@pytest.mark.parametrize("length, gap", [(500, 600), (60, 60), (60, 40), (2000, 1500)])
def test_passages_around_a_long_gap_are_both_found(spark, length, gap):
    r = random.Random(length + gap)
    words = lambda n: ["".join(r.choices("abcdefghijklmnop", k=7)) for _ in range(n)]
    first, second = words(length), words(length)
    texts = [" ".join(words(20) + first + words(gap) + second + words(20)) for _ in range(2)]
    found = passages.fuzzy_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted((p["start"], p["length"], p["source_start"]) for p in found) == [(20, length, 20), (20 + length + gap, length, 20 + length + gap)]


def test_a_passage_is_found_though_earlier_documents_hold_parts_of_it(spark):
    r = random.Random(3)
    words = lambda n: ["".join(r.choices("abcdefghijklmnop", k=7)) for _ in range(n)]
    shared = words(60)
    texts = [" ".join(words(30) + part + words(30)) for part in (shared[:30], shared[30:], shared, shared)]
    found = passages.fuzzy_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [(p["doc_id"], p["source_id"], p["start"], p["length"]) for p in found] == [(3, 2, 30, 60)]


def test_chains_are_collinear():
    assert passages.chains([(0, 5), (10, 15), (20, 2), (20, 25)])[0] == [(0, 5), (10, 15), (20, 25)]


def test_pipeline_stages(spark, tmp_path):
    import corpus_pipeline

    root = str(tmp_path)
    r = random.Random(8)
    texts = [prose(r, 200, "abcdefghijklmnop") for _ in range(20)]
    rows = [(i, t, "en", "s", len(t or "")) for i, t in enumerate([*texts, texts[0], None, "", "word " * 300, texts[3] + " " + texts[4]])]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(1, texts[5][:300])], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    packed = {r["doc_id"] for r in corpus_pipeline.run(spark, root).select("doc_id").distinct().collect()}
    assert packed <= set(range(20)) and packed >= set(range(20)) - {5}
    assert 5 not in packed


def test_corpus_queries_run(spark):
    from deedline.llm import queries

    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for query in (queries.packed_sequences, queries.text_quality, queries.benchmark_contamination, queries.document_languages):
        rows = query(spark, root)
        assert rows.select("doc_id").distinct().count() == spark.read.parquet(f"{root}/documents.parquet").count()
    crc = F.crc32(F.lit("7").cast("binary"))
    assert spark.range(1).select(crc.alias("c")).first()["c"] == zlib.crc32(b"7")

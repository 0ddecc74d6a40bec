"""Repeated passages, near duplicates, decontamination, token files, scores and WARC records."""

import gzip
import os
import random

import numpy as np
import pytest

from tidewater.llm import components, decontaminate, language_model, near_duplicates, repeated_passages, token_files, warc
from tidewater.session import run_folder

DOCS = "doc_id long, text string, words int, node string"


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def edited(rnd, items, edits, alphabet):
    out = list(items)
    for _ in range(edits):
        at = rnd.randrange(len(out) + 1)
        out[at : at + rnd.randrange(2)] = [rnd.choice(alphabet)] * rnd.randrange(2)
    return out


def test_suffix_order_sorts_suffixes():
    rnd = random.Random(1)
    for _ in range(200):
        text = bytes(rnd.choice(b"aab\x00\xff") for _ in range(rnd.randrange(1, 200)))
        data = np.frombuffer(text, np.uint8)
        order = repeated_passages.suffix_order(data, repeated_passages.eight_bytes(data))
        assert sorted(order) == list(range(len(text)))
        prefixes = [text[i : i + 50] for i in order]
        assert prefixes == sorted(prefixes)


def removed_by_hand(rows, length=50):
    first = {}
    number = lambda d: repeated_passages.LAST if d is None else d
    for d, t in rows:
        data = (t or "").encode()
        for i in range(len(data) - length + 1):
            first[data[i : i + length]] = min(first.get(data[i : i + length], repeated_passages.LAST), number(d))
    out = []
    for d, t in rows:
        data = (t or "").encode()
        gone = {j for i in range(len(data) - length + 1) if first[data[i : i + length]] < number(d) for j in range(i, i + length)}
        out.append((d, len(data), bytes(c for i, c in enumerate(data) if i not in gone)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("surroundings", [0, 5, repeated_passages.MOST_SURROUNDINGS])
def test_repeated_passages_match_brute_force(spark, monkeypatch, surroundings):
    monkeypatch.setattr(repeated_passages, "MOST_SURROUNDINGS", surroundings)
    monkeypatch.setattr(repeated_passages, "GROUP_BYTES", 5000)
    monkeypatch.setattr(repeated_passages, "BLOCK_BYTES", 3000)
    rnd = random.Random(2)
    base = [" ".join(rnd.choice(["alpha", "beta", "é", "ß", "gamma"]) for _ in range(150)) for _ in range(4)]
    rows = [(None, None), (1, ""), (2, "-" * 300), (3, "-" * 99), (3, "-" * 99)]
    for i in range(4, 150):
        at = rnd.randrange(400)
        rows.append((rnd.choice([i, i, None, 7]), "".join(rnd.choice("abcd ") for _ in range(rnd.randrange(70))) + rnd.choice(base)[at : at + rnd.randrange(250)]))
    docs = spark.createDataFrame([(*r, 0, "") for r in rows], DOCS).repartition(4)
    got = repeated_passages.remove_repeats(docs).collect()
    assert sorted(((r.doc_id, r.n_bytes, bytes(r.kept)) for r in got), key=repr) == removed_by_hand(rows)
    assert repeated_passages.remove_repeats(docs.limit(0)).count() == 0


def test_banded_distance():
    rnd = random.Random(3)
    for _ in range(3000):
        a = [rnd.randrange(4) for _ in range(rnd.randrange(14))]
        b = edited(rnd, a, rnd.randrange(5), range(4))
        for most in range(5):
            assert near_duplicates.banded_distance(a, b, most) == min(edit_distance(a, b), most + 1)


def test_near_duplicates_are_found_and_others_left_alone(spark):
    rnd = random.Random(4)
    vocabulary = [f"w{i}" for i in range(3000)]
    rows, family = [], {}
    for f in range(40):
        text = [rnd.choice(vocabulary) for _ in range(rnd.randrange(100, 400))]
        for _ in range(rnd.randrange(1, 5)):
            family[len(rows)] = f
            rows.append((len(rows), " ".join(edited(rnd, text, 2, vocabulary)), 0, ""))
    rows += [(900, None, 0, ""), (901, "", 0, ""), (902, "two words", 0, ""), (903, "two  words", 0, ""), (None, "no key", 0, "")]
    docs = spark.createDataFrame(rows, DOCS)
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert all(got[d] == min(x for x in family if family[x] == f) for d, f in family.items())
    assert (got[901], got[903]) == (900, 902)
    kept = near_duplicates.drop_near_duplicates(docs.unionAll(docs))
    assert kept.columns == docs.columns
    assert kept.count() == 40 + 3
    assert near_duplicates.drop_near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("piece_words", [near_duplicates.PIECE_WORDS, 2000])
def test_near_duplicates_made_of_common_passages_are_found(spark, monkeypatch, piece_words):
    monkeypatch.setattr(near_duplicates, "PIECE_WORDS", piece_words)
    rnd = random.Random(8)
    passages = [[[f"w{rnd.randrange(5000)}" for _ in range(24)] for _ in range(3)] for _ in range(10)]
    # Any two texts differ in three passages of ten or more, so they are no near duplicates.
    chosen = []
    while len(chosen) < 300:
        new = [rnd.randrange(3) for _ in passages]
        if all(sum(x != y for x, y in zip(new, old)) >= 3 for old in chosen):
            chosen.append(new)
    texts = [[w for variants, c in zip(passages, picks) for w in variants[c]] for picks in chosen]
    copies = [[*text[:100], "changed", *text[101:]] for text in texts[:6]]
    # With one word of ten changed, these meet their originals only in buckets with many other texts.
    copies += [[f"new{i}" if i % 10 == 5 else w for i, w in enumerate(text)] for text in texts[13:18]]
    docs = spark.createDataFrame([(i, " ".join(t), 0, "") for i, t in enumerate(texts + copies)], DOCS)
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert got == {i: i for i in range(300)} | {300 + i: x for i, x in enumerate([*range(6), *range(13, 18)])}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, x) for x in range(101, 140)] + [(5, 5)]
    got = {r.node: r.root for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)}


def test_best_match_is_the_least_edit_distance():
    rnd = random.Random(5)
    for _ in range(300):
        item = "".join(rnd.choice("abc") for _ in range(rnd.randrange(1, 12)))
        text = "".join(rnd.choice("abc") for _ in range(rnd.randrange(15)))
        least = min(edit_distance(item, text[i:j]) for i in range(len(text) + 1) for j in range(i, len(text) + 1))
        assert decontaminate.best_match(decontaminate.char_masks(item), len(item), text)[0] == least


def test_edited_test_items_are_found(spark):
    rnd = random.Random(6)
    letters = "abcdefghijklmnop "
    items = ["".join(rnd.choice(letters) for _ in range(200)) for _ in range(5)]
    noise = lambda: "".join(rnd.choice(letters) for _ in range(500))
    rows = [(i, noise() + " " + "".join(edited(rnd, item, 8, letters)).upper() + ".\n" + noise(), 0, "") for i, item in enumerate(items)]
    rows += [(50, noise(), 0, ""), (51, None, 0, ""), (None, items[0], 0, "")]
    docs = spark.createDataFrame(rows, DOCS)
    tests = spark.createDataFrame([*enumerate(items), (8, None), (9, "short")], "item_id long, text string")
    hits = decontaminate.find_items(docs, tests).collect()
    assert {(r.doc_id, r.item_id) for r in hits} == {(i, i) for i in range(5)} | {(None, 0)}
    assert [r.doc_id for r in decontaminate.drop_contaminated(docs, tests).orderBy("doc_id").collect()] == [50, 51]
    assert decontaminate.find_items(docs, tests.limit(0)).count() == 0


def test_token_files_round_trip(spark, monkeypatch):
    tokenizers = pytest.importorskip("tokenizers")
    monkeypatch.setattr(token_files, "CHUNK_IDS", 200)
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole = tokenizers.Tokenizer.from_file(file)
    texts = ["", "A house, b. c... d.\nÉté, 12. 3", "x<|endoftext|>y it's\t\xa0ok", "word " * 500, "ünï, ŵ. \"q\", "]
    rows = [(i * 3, t, 0, "") for i, t in enumerate(texts)] + [(None, None, 0, "")]
    path = run_folder(spark, "tokens-test")
    token_files.write_token_files(spark.createDataFrame(rows, DOCS).repartition(3), path, file)
    got = token_files.read_token_files(spark, path).orderBy("start").collect()
    assert [r.doc_id for r in got] == [None, 0, 3, 6, 9, 12]
    at = 0
    for r, text in zip(got, ["", *texts]):
        ids = [*whole.encode(text, add_special_tokens=False).ids, 1]
        assert (r.start, np.frombuffer(r.ids, "<u4").tolist()) == (at, ids)
        at += len(ids)


def test_a_word_is_encoded_once_in_any_case_and_before_any_stop():
    tokenizers = pytest.importorskip("tokenizers")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole = tokenizers.Tokenizer.from_file(file)
    with open(file, encoding="utf-8") as f:
        encoder = token_files.PieceEncoder(f.read())
    texts = ["House house, HOUSE. été, été.", "", "house\nhouse.. J\u030c j\u030c <|ENDOFTEXT|> <|endoftext|>, \u0130X."]
    assert [ids.tolist() for ids in encoder.encode(texts)] == [whole.encode(t, add_special_tokens=False).ids for t in texts]
    known = encoder.known.to_pylist()
    assert sorted(w for w in known if w.lower().startswith(("house", "été"))) == ["house", "house..", "été"]


def test_planes_round_trip():
    ids = np.random.default_rng(1).integers(0, 1 << 32, 200_001, np.uint32)
    assert (token_files.unpack(token_files.pack(ids)) == ids).all()
    assert len(token_files.unpack(token_files.pack(ids[:0]))) == 0


def test_words_are_numbered_by_text_and_closed_by_an_end():
    tokens, lengths, names = language_model.numbered_words(["", " \t", "A b\n a\x0b", "\x0cÉ\xa0 b "])
    assert lengths.tolist() == [1, 1, 4, 3]
    assert [names[i].decode() for i in tokens] == ["", "", "a", "b", "a", "", "É\xa0", "b", ""]
    assert names[0] == b"" and len(names) == 4


def test_words_with_equal_neighbours_are_tried_once(monkeypatch):
    n, best, tried = language_model.CLASSES, language_model.best_classes, []
    rows = np.random.default_rng(4).integers(0, 3, (5, 2 * n + 1))
    bigrams = np.random.default_rng(5).integers(50, 90, (n, n))
    each = best(rows[:, n + 1 :], rows[:, 1 : n + 1], rows[:, 0], bigrams)
    monkeypatch.setattr(language_model, "best_classes", lambda following, *rest: tried.append(len(following)) or best(following, *rest))
    again = np.arange(300) % 5
    assert (language_model.best_classes_of_rows(rows[again], bigrams) == each[again]).all()
    assert tried == [5]


def test_classes_predict_held_out_texts_better_than_single_words(spark):
    rnd = random.Random(7)
    sides = [[f"a{i}" for i in range(60)], [f"b{i}" for i in range(60)]]
    rows = [(i, " ".join(rnd.choice(sides[j % 2]) for j in range(i % 2, 80)), 0, "") for i in range(400)]
    rows += [(500, None, 0, ""), (None, "A0 unheard", 0, "")]
    got = {r.doc_id: r for r in language_model.score_documents(spark.createDataFrame(rows, DOCS)).collect()}
    held = [r for r in got.values() if r.held_out]
    assert held and sum(r.score for r in held) > sum(r.base_score for r in held) + 0.2 * sum(r.n_tokens for r in held)
    assert got[500].n_tokens == 1 and got[None].n_tokens == 3
    counts, total = {}, 0
    for d, t, *_ in rows:
        if not language_model.is_held_out(d):
            for w in [*(t or "").lower().split(), ""]:
                counts[w], total = counts.get(w, 0) + 1, total + 1
    for d, t, *_ in rows[:20]:
        tokens = [*(t or "").lower().split(), ""]
        base = sum(np.log10((counts.get(w, 0) + 1) / (total + len(counts) + 1)) for w in tokens)
        assert got[d].base_score == pytest.approx(base) and got[d].train_tokens == total


def test_invented_words_score_worse_than_real_text(spark):
    # Texts made up for the test; document 2000 repeats a training text, 2001 holds words that occur nowhere else.
    rnd = random.Random(3)
    words = ["".join(rnd.choice("aeiklmnorst") for _ in range(rnd.randrange(2, 8))) for _ in range(300)]
    rows = [(i, " ".join(rnd.choice(words) for _ in range(60)), 0, "") for i in range(300)]
    held = [d for d in range(2000, 2100) if language_model.is_held_out(d)][:3]
    invented = ["".join(rnd.choice("aeiklmnorst") for _ in range(9)) for _ in range(60)]
    rows += [(held[0], rows[1][1], 0, ""), (held[1], " ".join(invented), 0, ""), (held[2], " ".join("é#~" + w for w in invented), 0, "")]
    got = {r.doc_id: r for r in language_model.score_documents(spark.createDataFrame(rows, DOCS)).collect()}
    real, plain, strange = (got[d].score / got[d].n_tokens for d in held)
    assert got[held[1]].n_known == 1 and real > plain + 1 > strange + 2
    assert real == pytest.approx(got[1].score / got[1].n_tokens)


def test_word_probabilities_sum_to_at_most_one():
    bigrams = np.zeros((language_model.CLASSES,) * 2)
    bigrams[0, 1], bigrams[1, 1], bigrams[1, 0] = 3, 7, 3
    counts, classes = np.array([3, 6, 4, 0]), np.array([0, 1, 1, language_model.NO_CLASS])
    sizes, types = np.bincount([0, 1], [3, 10], language_model.CLASSES), np.bincount([0, 1], [1, 2], language_model.CLASSES)
    letters = 1000 * np.bincount(language_model.byte_pairs([b"ab", b"b"]), minlength=1 << 16).reshape(256, 256)
    model = language_model.fit_tables(bigrams, sizes, types, letters)
    known = sum(10 ** language_model.score_tokens(model, np.array([w]), counts, classes, np.zeros(4))[1][0] for w in range(3))
    any_unknown = 10 ** language_model.score_tokens(model, np.array([3]), counts, classes, np.zeros(4))[1][0]
    assert known + any_unknown <= 1
    short = [bytes([a]) for a in range(256) if a != 32] + [bytes([a, b]) for a in range(256) for b in range(256) if 32 not in (a, b)]
    assert 0.3 < (10 ** language_model.spelled(short, model.letters)).sum() <= 1
    by_hand = model.letters[32, 97] + model.letters[97, 98] + model.letters[98, 32]
    assert language_model.spelled([b"b", b"ab"], model.letters)[1] == pytest.approx(by_hand)


def test_warc_records_refer_to_their_response(spark):
    # Made-up responses: a plain page, a compressed one and an empty one.
    page = "<title>T &amp; t</title><p>Hé</p><a href='/x?a=1&amp;b'>go</a>"
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\n"
    packed = head + b"Content-Encoding: gzip\r\n\r\n" + gzip.compress(page.encode("latin-1"))
    rows = [("<urn:1>", "http://x/", "2025-01-01T00:00:00Z", head + b"\r\n" + page.encode("latin-1")), ("<urn:2>", None, None, packed), (None, None, None, None)]
    responses = spark.createDataFrame(rows, "record_id string, target_uri string, date string, http binary")
    records = warc.derive_records(responses)
    got = {(r.refers_to, r.warc_type): r for r in records.collect()}
    assert len(got) == 6
    assert got["<urn:1>", "conversion"].content == got["<urn:2>", "conversion"].content == "T & t\nHé\ngo"
    assert "outlink: /x?a=1&b\r\n" in got["<urn:1>", "metadata"].content
    path = run_folder(spark, "warc-test")
    warc.write_warc(records.coalesce(1), path)
    (file,) = [f for f in os.listdir(path) if f.endswith(".gz")]
    data, seen = gzip.open(os.path.join(path, file)).read(), 0
    while data:
        header, _, rest = data.partition(b"\r\n\r\n")
        fields = dict(x.split(": ", 1) for x in header.decode().split("\r\n")[1:])
        size = int(fields["Content-Length"])
        assert warc.digest(rest[:size]) == fields["WARC-Block-Digest"] and rest[size : size + 4] == b"\r\n\r\n"
        data, seen = rest[size + 4 :], seen + 1
    assert seen == 6

"""Licence scan on texts made up for the test."""

import random
import re

from tidewater.llm import licences
from tidewater.llm.licence_notices import NAMES, NOTICES

DOCS = "doc_id long, text string, labels string, n_words string"


def scan(spark, texts, **kw):
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], DOCS)
    return sorted(licences.scan_licences(docs, **kw).collect(), key=lambda r: r.doc_id)


def names_in(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    at = [(i, n.label) for n in NAMES for i in range(len(words)) if words[i : i + len(n.wording.split())] == n.wording.split()]
    starts = [i for i, _ in at]
    return len(words), len(at), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in at}))


def test_names_match_a_plain_search(spark):
    rnd = random.Random(2)
    parts = ["GNU", "General", "public", "License", "MIT", "apache", "cc", "BY", "by", "é", "ÀB", "x1", "İ", "_", "-", "`"]
    texts = [None, "", "cc by", "CC-BY-NC 4.0", "cc by cc by", "ccby", "the mit licenses"]
    texts += [rnd.choice([" ", "-", "\n"]).join(rnd.choice(parts) for _ in range(rnd.randrange(60))) for _ in range(300)]
    texts.append("word " * 300_000 + "MIT License")
    rows = scan(spark, texts)
    assert [tuple(r[1:6]) for r in rows] == [names_in(t) for t in texts]
    assert all(set(r.base_labels.split(",")) <= set(r.labels.split(",")) | {""} for r in rows)


def test_whole_and_altered_notices(spark):
    notices = [n for n in NOTICES if n.key_phrases]
    filler = "it was a quiet evening by the river and nobody spoke " * 20
    whole = [filler + n.wording.upper() + " " + filler for n in notices]
    altered = [" ".join([filler, *n.wording.split()[:-6], "acme", *n.wording.split()[-6:-3]]) for n in notices]
    without_key = [n.wording.replace(n.key_phrases[0], "some other words") for n in notices]
    rows = scan(spark, whole + altered + without_key)
    at = len(filler.split())
    for r, n in zip(rows, notices):
        assert n.label in r.labels.split(",") and r.score == 1.0
        assert at in {p.first_word for p in r.places if p.label == n.label}
    for r, n in zip(rows[len(notices) :], notices):
        assert n.label in {p.label for p in r.places if p.first_word == at}
    for r in rows[2 * len(notices) :]:
        # The name alone is still there.
        assert {p.label for p in r.places} <= {"apache"}


def test_words_of_no_notice_and_no_documents(spark):
    assert scan(spark, []) == []
    (row,) = scan(spark, ["license public apache free software"])
    assert (row.labels, row.score, row.places) == ("", 0.0, [])

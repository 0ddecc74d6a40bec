"""The filter audit against a plain walk through every order, on rows made up for the test."""

import random
import re
from collections import Counter
from itertools import permutations

from tidewater.llm import filter_audit

DOCS = "doc_id long, text string, source string, mask int, cells string"


def failures(docs):
    """Set of failed filters per row, in order."""
    out = []
    for doc_id, text, *_ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, *_ in docs),
        }
        out.append({k for k, v in fails.items() if v})
    return out


def audit(docs, labels):
    good = {i for i, q, _ in labels if q == 1} - {None}
    toxic = {i for i, _, t in labels if t == 1} - {None}
    failed, out, removed_in_all = failures(docs), {}, Counter()
    for part in {d[2] or "" for d in docs}:
        rows = [(d[0], f) for d, f in zip(docs, failed) if (d[2] or "") == part]
        for order in permutations("ABCDE"):
            left = rows
            for step, letter in enumerate(order, 1):
                gone = [i for i, f in left if letter in f]
                before, left = left, [(i, f) for i, f in left if letter not in f]
                failing = sum(letter in f for _, f in rows)
                removed_in_all[part, letter] += len(gone)
                out[part, "".join(order), step] = (
                    len(left), len(before) - len(left), failing - len(gone), sum(f == {letter} for _, f in rows),
                    sum(i in good for i in gone), sum(i in toxic for i in gone),
                )
    return {k: (*v, removed_in_all[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def run(spark, docs, labels):
    cells = filter_audit.failure_cells(spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    rows = filter_audit.order_steps(cells).collect()
    assert len(rows) == len({(r.part, r.filter_order, r.step) for r in rows})
    return {tuple(r[:3]): tuple(r[3:]) for r in rows}


def test_every_order_matches_a_plain_walk(spark):
    rnd = random.Random(1)
    texts = [None, "", "Ab", "x # y", *(" ".join(f"w{rnd.randrange(n)}" for _ in range(210)) + end for n in (50, 5000) for end in ("", " $", " ABCDEFGHIJKLMNOPQRSTUVWXYZABCDEFG"))]
    docs = [(i, rnd.choice(texts), rnd.choice(["a", "b", "", None]), 1, "x") for i in range(90)]
    # Made up: rows that repeat an id, and some without one.
    docs += [docs[0], docs[5], (3, docs[3][1], "b", 1, "x"), (None, "Ab", "a", 1, "x"), (None, "Ab", "a", 1, "x")]
    labels = [(i, rnd.choice([0, 1, None]), rnd.choice([0, 1, None])) for i in range(0, 90, 2)] + [(500, 1, 1), (None, 1, 1)]
    assert run(spark, docs, labels) == audit(docs, labels)


def test_no_documents(spark):
    assert run(spark, [], []) == {}

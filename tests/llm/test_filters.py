"""Quality rules, source mixing, secret scan and site lines on rows made up for the tests."""

import random
import re

import pytest

from tidewater.llm import mixing, quality, secrets, site_lines

DOCS = "doc_id long, text string, lang string, source string, n_chars long, rank string, bin int, size string"


def docs_of(spark, texts, source="a"):
    rows = [(i, t, None, source, None, "x", 1, "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def quality_counts(text):
    found = words(text)
    seen, places = {}, set()
    for i in range(len(found) - 7):
        seen.setdefault(tuple(found[i : i + 8]), []).append(i)
    for at in seen.values():
        if len(at) > 1:
            places.update(j for i in at for j in range(i, i + 8))
    lines = [x for x in (text or "").split("\n") if words(x)]
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(found), sum(map(len, found)), symbols, len(lines) - len(set(lines)), len(places)


def test_quality_counts_match_brute_force(spark):
    rnd = random.Random(4)
    texts = [None, "", " \n\t ", "a b é# <x>|", "one line\none line\n\n \none line"]
    texts += [" ".join(rnd.choice("abc") for _ in range(rnd.randrange(60))).replace("a b", "a\nb") for _ in range(60)]
    m = docs_of(spark, texts).select("doc_id", quality.measures(quality.F.col("text")).alias("m")).select("doc_id", "m.*")
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in m.collect()}
    assert got == {i: quality_counts(t) for i, t in enumerate(texts)}


def test_good_documents_keep_their_columns(spark):
    good = "The house of the old man is near the river, and it was built with stones that came from hills in the north."
    docs = docs_of(spark, [good, None, "short", "%%% $$$ " * 40])
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    assert [r.doc_id for r in kept.collect()] == [0]


def targets(sizes, weights, share=1.5, most=2):
    """Share out by weight, again and again until no source is above its limit."""
    total, out = share * sum(sizes), {}
    while True:
        left = [i for i in range(len(sizes)) if i not in out]
        level = (total - sum(out.values())) / max(sum(weights[i] for i in left), 1e-9)
        over = [i for i in left if level * weights[i] >= most * sizes[i]]
        if not over:
            return [out.get(i, level * weights[i]) for i in range(len(sizes))]
        out |= {i: most * sizes[i] for i in over}


def test_targets_share_out_what_full_sources_leave(spark):
    sizes = [10, 500, 40, 0, 300, 7]
    names = ["a", "b", "c", "d", "é", None]
    df = spark.createDataFrame(list(zip(names, sizes)), "source string, size long")
    got = {r.source: r.target for r in mixing.source_targets(df).collect()}
    assert [got[n] for n in names] == pytest.approx(targets(sizes, [3, 1, 2, 3, 1, 2]))


def test_mix_meets_targets_and_repeats_itself(spark):
    rnd = random.Random(5)
    rows = [(i, "w " * rnd.randrange(1, 40), None, rnd.choice(["a", "b", "c", None]), None, "", 0, "") for i in range(3000)]
    rows += [(None, None, None, "a", None, "", 0, "")] * 3
    docs = spark.createDataFrame(rows, DOCS)
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    taken, copies = {}, {}
    for r in mixed.collect():
        taken[r.source] = taken.get(r.source, 0) + len(words(r.text))
        copies[r.doc_id] = copies.get(r.doc_id, 0) + 1
    sizes = docs.select("source", mixing.word_count(docs["text"]).alias("size"))
    for r in mixing.source_targets(sizes).collect():
        assert abs(taken[r.source] - r.target) <= 40
    assert max(n for k, n in copies.items() if k is not None) <= 2
    again = {}
    for r in mixing.mix_documents(docs.repartition(3)).collect():
        again[r.doc_id] = again.get(r.doc_id, 0) + 1
    assert again == copies
    assert mixing.mix_documents(docs.limit(0)).count() == 0


def test_trigram_queries():
    assert secrets.trigram_query("[0-9a-f]+") == []
    assert secrets.trigram_query("AKIA[A-Z0-9]+") == [frozenset({frozenset({"aki", "kia"})})]
    either = secrets.trigram_query("(?:abcd|xyz)-?[0-9]+")
    assert {"xyz"} in [set(x) for x in either[0]]


def secret_spans(text):
    found = []
    for i, rule in enumerate(secrets.RULES):
        for m in re.finditer(rule.pattern, text or "", re.A):
            if len(m[rule.group]) >= rule.least:
                found.append((m.start(), i, m.end()))
    return sorted(found)


def test_secrets_match_python_expressions(spark):
    # All credentials here are made up for the test.
    parts = ["password = hunter2222", "Secret:abc", "é token: token=abcdefgh", "AKIA" + "ABCD1234" * 2, "AKIAAKIA12", "0123456789abcdef" * 2, "API_KEY='q1w2e3r4'", "ghp_" + "a1B2" * 9, " ", "x\n", "-----BEGIN RSA PRIVATE KEY-----"]
    rnd = random.Random(6)
    texts = [None, "", *["".join(rnd.choice(parts) for _ in range(rnd.randrange(7))) for _ in range(80)]]
    docs = docs_of(spark, texts)
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in secrets.find_secrets(docs).collect()}
    assert got == {i: secret_spans(t) for i, t in enumerate(texts)}


def test_secrets_are_counted_by_kind(spark, tmp_path):
    # All credentials here are made up for the test.
    access, digits = "AKIA" + "ABCD1234" * 2, "0123456789abcdef" * 2
    texts = [f"{access} {access} {digits}", "token=abcdefgh secret=abcdefgh password=abcdefgh", f"{digits} api_key: abcdefgh", None]
    docs_of(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: (r.n_assign, r.n_access, r.n_hex) for r in secrets.document_secrets(spark, str(tmp_path)).collect()}
    assert got == {0: (0, 2, 1), 1: (3, 0, 0), 2: (1, 0, 1), 3: (0, 0, 0)}


def test_site_lines_above_the_ratio_go(spark):
    rows = [(i, "x.org", f"menu\nstory {i}\n" + ("rare" if i < 2 else "") + "\nmenu", "k") for i in range(10)]
    rows += [(90, "y.org", "menu\nonly", "k"), (91, None, "menu", "k"), (92, "x.org", None, "k")]
    pages = spark.createDataFrame(rows, "page_id long, host string, text string, often string")
    got = {r.page_id: (r.n_lines, r.n_dropped, r.text) for r in site_lines.drop_site_lines(pages).collect()}
    assert got[0] == (4, 2, "story 0\nrare")
    assert got[5] == (3, 2, "story 5")
    assert got[90] == (2, 0, "menu\nonly") and got[91] == (1, 0, "menu") and got[92] == (0, 0, "")


def test_hosts_and_html_lines(spark):
    row = spark.createDataFrame([("HTTP://u@Site.org:80/a", "<p>a <b>b</b></p><script>x</script><li>c")], "u string, h string")
    assert row.select(site_lines.host_of(row.u), site_lines._lines(site_lines.html_lines(row.h))).first()[:] == ("site.org", ["a b", "c"])

"""The secret scan on texts with credentials made up for the tests."""

import hashlib

from cirrus.llm import secrets

DOCUMENTS = "doc_id bigint, text string, source string, score string"
NAMES = ['api_key = "{}"', "password: {}", "my token={} was", "commit {} fixed", "checksum {} of", "see file {} there"]


def _made_up(i):
    """A text with one string, the string, and whether it is a secret."""
    random = hashlib.sha1(b"%d" % i).hexdigest()
    kind = i % len(NAMES)
    value = {1: random[:8] + "Zq!", 5: f"annual_report_of_{1900 + i}_final"}.get(kind, random)
    return f"some words before it {NAMES[kind].format(value)} and others after", value, int(kind < 3)


def test_candidates_are_whole_and_short_ones_need_a_name(spark):
    texts = ['password = "hunter22"', "hunter22 alone", "x" * 19 + " " + "y" * 20, "SECRET_TOKEN: abc!def#1, next", None, "", "token =", "a " * 5000 + "pwd:longer"]
    rows = [(i, text, None, "") for i, text in enumerate(texts)]
    found = secrets.find_candidates(spark.createDataFrame(rows, DOCUMENTS)).collect()
    assert [(r.doc_id, r.candidate) for r in sorted(found)] == [(0, "hunter22"), (2, "y" * 20), (3, "abc!def#1,"), (7, "longer")]
    assert all(texts[r.doc_id][r.start :].startswith(r.candidate) for r in found)


def test_held_out_secrets_are_told_from_harmless_strings(spark):
    made = [_made_up(i) for i in range(600)]
    documents = spark.createDataFrame([(i, text, "notes", "") for i, (text, _, _) in enumerate(made)], DOCUMENTS)
    dictionary = secrets.frequent_words(documents)
    findings = secrets.find_candidates(documents)
    labels = spark.createDataFrame([(i, label) for i, (_, _, label) in enumerate(made) if i % 5], "doc_id bigint, is_secret int")
    forest = secrets.fit_findings(findings.join(labels, "doc_id"), dictionary)
    judged = {r.doc_id: r for r in secrets.judge_findings(findings, forest, dictionary).collect()}
    assert all(judged[i].candidate == value for i, (_, value, _) in enumerate(made))
    held_out = range(0, 600, 5)
    assert sum(judged[i].is_secret == bool(made[i][2]) for i in held_out) >= 0.95 * len(held_out)


def test_without_labels_nothing_is_ruled_out(spark):
    documents = spark.createDataFrame([(1, "password: hunter22", None, "")], DOCUMENTS)
    findings, words = secrets.find_candidates(documents), secrets.frequent_words(documents)
    for labels in ([], [("a", "b", "c", "d", None)], [("a", "b", "c", "d", 0)]):
        labelled = spark.createDataFrame(labels, "path string, candidate string, before string, after string, is_secret int")
        assert secrets.fit_findings(labelled, words) is None
    assert [(r.is_secret, r.score) for r in secrets.judge_findings(findings, None, words).collect()] == [(True, None)]
    none = documents.limit(0)
    assert secrets.judge_findings(secrets.find_candidates(none), None, secrets.frequent_words(none)).count() == 0

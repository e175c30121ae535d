"""Repeated passages, periodic runs and the filter audit against brute force, on small rows made up for the tests."""

import random
import zlib
from collections import Counter
from itertools import permutations

import pytest

from cirrus.llm import filters, passages, runs

ROWS = "doc_id bigint, text string, lang string, runs string"


def _cut(rows, window):
    split = [(i, (text or "").encode().split()) for i, text, *_ in rows]
    seen = Counter(tuple(w[j : j + window]) for _, w in split for j in range(len(w) - window + 1))
    for i, words in split:
        keep = [True] * len(words)
        for j in range(len(words) - window + 1):
            if seen[tuple(words[j : j + window])] > 1:
                keep[j : j + window] = [False] * window
        left = [word for word, kept in zip(words, keep, strict=True) if kept]
        yield i, len(words), len(words) - len(left), b" ".join(left).decode()


@pytest.mark.parametrize(("window", "vocabulary"), [(35, 300), (5, 3), (2, 4)])
def test_repeated_passages_go(spark, window, vocabulary):
    """Shared passages, one changed word, a text that repeats itself, and empty, short, equal and id-less rows."""
    rng = random.Random(window)
    base = [f"w{rng.randrange(vocabulary)}" for _ in range(400)]
    rows = [(0, None), (1, ""), (2, "a b"), (3, "x " * 300), (None, "q " * window + "z")]
    for i in range(30):
        start = rng.randrange(300)
        words = base[start : start + rng.randrange(20, 100)]
        if i % 3 == 0:
            words[15] = f"Odd{i}"
        rows.append((10 + i, " ".join([f"u{rng.randrange(99)}" for _ in range(rng.randrange(9))] + words) + "\n" * (i % 2)))
    rows = [(*row, None, "") for row in [*rows, rows[-1]]]
    found = passages.drop_repeated_passages(spark.createDataFrame(rows, ROWS), window).collect()
    assert sorted(map(tuple, found), key=str) == sorted(_cut(rows, window), key=str)


def test_no_documents(spark):
    none = spark.createDataFrame([], ROWS)
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert passages.drop_repeated_passages(none).count() == runs.find_runs(none).count() == filters.audit_filters(none, labels).count() == 0


def _lyndon(word):
    for i in range(len(word)):
        end = i + 1
        while end < len(word) and word[end:] > word[i:]:
            end += 1
        yield end - i


def _all_runs(words, periods=4, least=6):
    found = []
    for q in range(1, len(words) // periods + 1):
        start = 0
        while start + q < len(words):
            end = start + q
            while end < len(words) and words[end] == words[end - q]:
                end += 1
            smaller = any(words[start : end - r] == words[start + r : end] for r in range(1, q))
            if end - start >= max(least, periods * q) and not smaller:
                found.append((start, end - start, q))
            start = max(end - q, start) + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def _letters(seed):
    rng = random.Random(seed)
    letters = [rng.randrange(rng.choice([1, 2, 3])) for _ in range(rng.randrange(1, 40))]
    return letters[:5] + letters[: rng.randrange(1, 6)] * rng.randrange(9) + letters[:7]


def test_lyndon_lengths_and_runs():
    for seed in range(800):
        letters = _letters(seed)
        assert runs.lyndon_lengths(letters) == list(_lyndon(letters))
        assert runs.runs_of(letters) == _all_runs(letters)


def test_runs_of_documents(spark):
    texts = [" ".join(map(str, _letters(seed))) for seed in range(200)]
    texts += ["a b c " * 3000, " ".join(map(str, range(5000))), "", "x", "x\tx\n" * 3, "X x X x X x X x", texts[0]]
    rows = [(i, text, None, "") for i, text in enumerate(texts)] + [(None, None, None, "")]
    found = {r.doc_id: r for r in runs.find_runs(spark.createDataFrame(rows, ROWS)).collect()}
    assert len(found) == len(rows) and (found[None].runs, found[None].text) == ([], "")
    for i, text in enumerate(texts):
        words = text.split()
        want = _all_runs(words) if len(words) < 1000 else ([(0, len(words), 3)] if words[0] == "a" else [])
        gone = {at for start, length, period in want for at in range(start + period, start + length)}
        assert [tuple(run) for run in found[i].runs] == want
        assert found[i].text == " ".join(word for at, word in enumerate(words) if at not in gone)


def test_run_with_most_periods(spark):
    rows = [(1, "a b " * 4 + "c " * 9 + "d " * 9 + "e", None, ""), (2, "no runs", None, "")]
    found = {r.doc_id: r for r in runs.run_summary(spark.createDataFrame(rows, ROWS)).collect()}
    assert (found[1].n_runs, found[1].start, found[1].length, found[1].period, found[1].exponent_milli) == (3, 8, 9, 1, 9000)
    assert (found[2].n_runs, found[2].start, found[2].exponent_milli) == (0, None, None) and found[2].runs_sha256 and found[2].collapsed_sha256


def test_trie_keeps_the_smallest_id_of_each_text():
    rng = random.Random(1)
    texts = ["", "a" * 5000] + ["".join(rng.choice("ab") for _ in range(rng.randrange(12))) for _ in range(600)]
    trie, ids = filters.RadixTrie(), rng.sample(range(10000), len(texts))
    ends = [trie.insert(text, number) for text, number in zip(texts, ids, strict=True)]
    for text, end in zip(texts, ends, strict=True):
        assert end.smallest == min(number for other, number in zip(texts, ids, strict=True) if other == text)


def _fails(row, rows):
    text = row[1] or ""
    words = text.encode().split()
    tests = {
        "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text),
        "D": any(c in "#$%&*|" for c in text), "E": any((o[1] or "") == text and o[0] is not None and (row[0] is None or o[0] < row[0]) for o in rows),
    }
    return {letter for letter, failed in tests.items() if failed}


def test_filter_audit_matches_running_every_order(spark):
    """Copies by the dozen, nulls in every column, equal rows and texts that differ only at their very end."""
    rng = random.Random(2)
    kinds = ["short", "same " * 250, " ".join(f"w{i}" for i in range(300)), "UPPER case " * 9, "50 % off", " ".join(f"w{i}" for i in range(300)) + "x", "", None]
    rows = [(i, rng.choice(kinds) if i % 5 else f"own {i}", rng.choice(["de", "en", None]), "") for i in range(300)]
    rows += [rows[7], (None, "short", "de", ""), (None, "alone", "de", "")]
    labels = [(i, zlib.crc32(b"%d" % i) % 2, i % 7 == 0) for i in range(0, 300, 2)]
    frame = spark.createDataFrame(rows, ROWS).repartition(5)
    found = filters.audit_filters(frame, spark.createDataFrame([(a, b, int(c)) for a, b, c in labels], "doc_id bigint, quality int, toxic int"))
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in found.collect()}
    good, toxic = {a for a, b, _ in labels if b}, {a for a, _, c in labels if c}
    failed = [(row[0], row[2] or "", _fails(row, rows)) for row in rows]
    want, shapley = {}, Counter()
    for part in {p for _, p, _ in failed}:
        for order in map("".join, permutations("ABCDE")):
            left = [(i, f) for i, p, f in failed if p == part]
            out = []
            for step, letter in enumerate(order, 1):
                lost = [(i, f) for i, f in left if letter in f]
                left = [(i, f) for i, f in left if letter not in f]
                fail = sum(letter in f for _, p, f in failed if p == part)
                alone = sum({letter} == f for _, p, f in failed if p == part)
                shapley[part, letter] += len(lost)
                want[part, order, step] = (len(left), len(lost), fail - len(lost), alone, sum(i in good for i, _ in lost), sum(i in toxic for i, _ in lost))
    assert got == {key: (*row, shapley[key[0], key[1][key[2] - 1]]) for key, row in want.items()}

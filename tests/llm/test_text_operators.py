"""Operators on texts against plain versions, on small rows made up for the tests."""

import hashlib
import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from cirrus.llm import chat, exact_dedup, html_text, jaccard, leaks, mixing, quality, toxicity, warc
from cirrus.llm.components import connected_components
from cirrus.llm.sequences import forward_backward

DOCUMENTS = "doc_id bigint, text string, source string, keep_id string"


@pytest.fixture(scope="module")
def texts(spark):
    """Copies, near copies, short, empty, null, long and repeated rows; one column has a clashing name."""
    rng = random.Random(5)
    base = [f"w{rng.randrange(400)}" for _ in range(60)]
    rows = [(i, " ".join(base[:30] + [f"x{i}"] + base[31 - i % 2 :]), "a", "") for i in range(12)]
    rows += [(100 + i, " ".join(f"w{rng.randrange(400)}" for _ in range(40)), "b", "") for i in range(6)]
    rows += [(200, rows[0][1].replace(" ", "\t\n"), None, ""), (201, None, "a", None), (202, "", "b", ""), (203, "one two", "b", ""), (204, "ONE  two", "b", "")]
    rows += [(205, " ".join(f"w{i}" for i in range(20000)), "a", ""), (203, "one two", "b", ""), (None, "one three", None, "")]
    return spark.createDataFrame(rows, DOCUMENTS).cache()


def test_exact_duplicates(spark, texts):
    rows = exact_dedup.duplicate_report(texts).collect()
    given = [(r.doc_id, re.sub(r"[\x20\x09-\x0D]+", " ", r.text or "")) for r in texts.collect()]
    assert len(rows) == len(given)
    assert sum(r.kept for r in rows) == len({text for _, text in given}) == exact_dedup.drop_duplicates(texts).count()
    for doc_id, text in given:
        same = [i for i, other in given if other == text]
        found = next(r for r in rows if r.doc_id == doc_id and r.text_sha256 == hashlib.sha256(text.encode()).hexdigest())
        assert (found.keep_id, found.group_size) == (min((i for i in same if i is not None), default=None), len(same))
    assert exact_dedup.duplicate_report(texts.limit(0)).count() == 0


def test_known_texts_are_not_appended_again(spark, texts):
    index = exact_dedup.new_index_name()
    exact_dedup.create_index(spark, index)
    exact_dedup.append_new(texts, index)
    before = spark.table(index).count()
    exact_dedup.append_new(texts, index)
    assert spark.table(index).count() == before


def test_a_later_delivery_meets_known_texts(spark):
    rows = [[(1, "a  b"), (2, "c"), (3, "a b")], [(4, "a\tb"), (5, "d"), (6, "d"), (None, "c")]]
    deliveries = [spark.createDataFrame(given, "doc_id bigint, text string") for given in rows]
    index = exact_dedup.new_index_name()
    exact_dedup.create_index(spark, index)
    for name, delivery in (("one", deliveries[0]), ("two", deliveries[1]), ("two", deliveries[1])):
        exact_dedup.append_new(delivery, index, name)
    assert spark.table(index).count() == 3
    report = exact_dedup.duplicate_report(deliveries[0].unionByName(deliveries[1]), index).collect()
    assert {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in report} == {
        (1, 1, 3, True), (3, 1, 3, False), (4, 1, 3, False), (2, 2, 2, True), (None, 2, 2, False), (5, 5, 2, True), (6, 5, 2, False),
    }
    assert [r.doc_id for r in exact_dedup.drop_duplicates(deliveries[1], index).collect()] == [5]


def test_near_copies_are_judged_row_by_row(spark):
    """Rows without an id, and clean rows that share the id of a copy; columns clash with the helpers' names."""
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(1, text, 0), (1, "clean " * 3, 1), (2, text + " x", 2), (2, "clean too", 3), (None, text + " y", 4), (None, "alone", 5), (None, None, 6)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, _dropped int").withColumns({name: F.col("_dropped") for name in ("_id", "_digest", "_leaked", "__id")})
    kept = jaccard.keep_one_per_group(documents)
    assert kept.columns == documents.columns and sorted(r["_dropped"] for r in kept.collect()) == [0, 1, 3, 5, 6]
    assert exact_dedup.drop_duplicates(documents).count() == 7
    none = spark.createDataFrame([], "item_id bigint, text string")
    assert leaks.drop_leaks(documents, none).count() == 7


@pytest.mark.parametrize(("words", "percent"), [(4, 85), (5, 80), (1, 80)])
def test_similar_groups_match_all_pairs(texts, words, percent):
    given = []
    for r in texts.collect():
        w = (r.text or "").encode().lower().split()
        given.append((r.doc_id, {tuple(w[i : i + words]) for i in range(max(len(w) - words + 1, 1))} if w else set()))
    part = list(range(len(given)))
    for i, j in itertools.combinations(part[:], 2):
        a, b = given[i][1], given[j][1]
        if a and 100 * len(a & b) >= percent * len(a | b):
            part = [part[i] if p == part[j] else p for p in part]
    wanted = []
    for i, (doc_id, shingles) in enumerate(given):
        ids = [given[j][0] for j in range(len(given)) if part[j] == part[i] and given[j][0] is not None]
        wanted.append((doc_id, len(shingles), min(ids, default=None)))
    found = [tuple(r) for r in jaccard.similar_groups(texts, words, percent).collect()]
    assert sorted(found, key=str) == sorted(wanted, key=str)


def test_components_of_a_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 91), (91, 91)], "a bigint, b bigint")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 90: 90, 91: 90}


def test_mix_reaches_targets(spark):
    rows = [(i, "w " * (1 + i % 7), f"s{i % 4}" if i % 4 else None) for i in range(2000)] + [(9000, None, "s1"), (9001, "", "s1")]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()
    assert len(mixed) == len(rows) and all(r.taken <= 2 * r.size for r in mixed)
    total = sum(r.size for r in mixed)
    targets = {r.source: r.target for r in mixed}
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    for source, target in targets.items():
        assert sum(r.taken for r in mixed if r.source == source) == pytest.approx(target, abs=7)


def test_archives_round_trip(spark, tmp_path):
    big = "x" * (17 << 20)  # its gzip member does not end in a zero byte
    rows = [(1, "http://a", "<p>same"), (2, None, "<p>same"), (3, "u\r\nX: y", None), (4, "u", ""), (5, "ü", "é"), (None, "u", "<p>n"), (6, "b", big)]
    warc.write_archives(spark.createDataFrame(rows, "page_id bigint, url string, html string"), str(tmp_path / "w"))
    found = {r.page_id: r for r in warc.read_archives(spark, str(tmp_path / "w")).collect()}
    assert (found[1].record_type, found[1].refers_to, found[1].payload_bytes) == ("revisit", 2, 7)
    assert found[3].refers_to == 4 and found[3].url == "u%0D%0AX: y"
    assert all(r.verified for r in found.values() if r.record_type == "response")
    assert found[5].payload.decode() == "é" and len(found[6].payload) == len(big) and None in found


def test_cut_off_archive_is_an_error():
    record = warc.write_record(1, "u", "text", None, "2020-01-01T00:00:00Z")
    assert len(list(warc.read_records(record * 2))) == 2
    with pytest.raises(ValueError, match="ends inside"):
        list(warc.read_records(record + record[:-9]))


def test_control_strings_are_reversible():
    rng = random.Random(2)
    pieces = ["<|im_end|>", "</s>", "[INST]", "<", "\\", "|", "[", "\n", "a", "s>"]
    for _ in range(2000):
        text = "".join(rng.choices(pieces, k=rng.randrange(9)))
        rendered, start, end = chat.render_turn("assistant", text)
        assert chat.read_turn(rendered) == ("assistant", text) == ("assistant", chat.unescape(rendered[start:end]))
        assert not any(mark in chat.escape(text) for mark in chat.CONTROL_STRINGS)


def test_events_fold_into_messages(spark):
    # A made-up log: a draft that is regenerated, an edit, and an event delivered twice.
    log = [(1, 2, 0, "delta", "assistant", "draft"), (1, 2, 1, "regenerate", "assistant", "fi"), (1, 2, 2, "delta", None, "nal"), (1, 2, 2, "delta", None, "nal"),
           (1, 1, 0, "delta", "user", "x"), (1, 1, 1, "edit", "user", "hi"), (None, 1, 0, "delta", None, None)]
    events = spark.createDataFrame(log, "conv_id bigint, message bigint, sequence int, event string, role string, text string")
    rendered = {(r.conv_id, r.message): chat.read_turn(r.rendered) for r in chat.render_conversations(events).collect()}
    assert rendered == {(1, 1): ("user", "hi"), (1, 2): ("assistant", "final"), (None, 1): ("", "")}


def test_page_text():
    page = """<body><header>Site</header><nav><a href=x>Menu</a></nav><article><h1>T &amp; U</h1><p>Some longer text
      in a block.<p>Second<br>one<ul><li>a<li>b</ul></article><div class="comments"><p>Me too</p></div><footer>f</footer>"""
    assert html_text.main_text(page) == "T & U\nSome longer text in a block.\nSecond one\na\nb"
    assert [html_text.main_text(x) for x in (None, "", "<nav>m</nav>", "a &lt; b")] == ["", "", "", "a < b"]


def test_marginals_match_enumeration():
    score, enter, stay = np.random.default_rng(1).normal(size=6), -0.7, 1.3
    total, chance = 0, np.zeros(6)
    for tags in itertools.product((0, 1), repeat=6):
        steps = sum((stay if tags[i - 1] else enter) for i in range(1, 6) if tags[i])
        weight = np.exp(score @ tags + steps)
        total, chance = total + weight, chance + weight * np.array(tags)
    assert np.allclose(forward_backward(score, np.array([0]), enter, stay)[0], chance / total)


def test_classifiers_on_held_out_rows(spark):
    rng = random.Random(3)
    rows = []
    for i in range(600):  # made-up words; "grobble" marks toxic texts, shouting marks poor ones
        words = [f"{rng.choice('bdfgklmn')}{rng.choice('aeiou')}{rng.choice('rstvz')}{rng.choice('aeiou')}" for _ in range(30)]
        text = " ".join([*words, "grobble"] if i % 5 == 0 else words) + "."
        rows.append((i, text.upper() if i % 3 == 0 else text, int(i % 5 == 0), int(i % 3 != 0)))
    documents = spark.createDataFrame([*rows, (900, None, None, None), (901, "", None, None)], "doc_id bigint, text string, toxic int, good int")
    labels = documents.filter("doc_id < 400").select("doc_id", "toxic", "good")
    found = toxicity.score_toxicity(documents, toxicity.fit_toxicity(documents, labels)).collect()
    assert all((r.score >= 0.3) == (r.doc_id % 5 == 0) for r in found if 400 <= r.doc_id < 600)
    spans = next(r.spans for r in found if r.doc_id == 500)
    assert rows[500][1][spans[0].start : spans[0].end].lower() == "grobble"
    scored = quality.score_quality(documents, quality.fit_quality(documents, labels, "good")).collect()
    assert all((r.score >= 0.3) == (r.doc_id % 3 != 0) for r in scored if 400 <= r.doc_id < 600)
    assert all(0 <= r.score <= 1 for r in [*found, *scored]) and len(found) == len(scored) == 602


def test_leaks_and_paraphrases(spark):
    rng = random.Random(4)
    def word():
        return "".join(rng.choices("abcdefghijklmnop", k=5))

    items = [[word() for _ in range(20 + 10 * i)] for i in range(4)]
    filler = [[word() for _ in range(200)] for _ in range(30)]
    changed = [w if i % 7 else word() for i, w in enumerate(items[1])]
    rows = [(i, " ".join(f)) for i, f in enumerate(filler)]
    rows += [(50, " ".join(filler[0][:90] + items[0] + filler[1][:50])), (51, ", ".join(filler[2][:33] + changed).upper()), (52, None), (53, "")]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string")
    benchmark = spark.createDataFrame([*((i, " ".join(w)) for i, w in enumerate(items)), (8, None), (9, "")], "item_id bigint, text string")
    assert {(r.doc_id, r.item_id) for r in leaks.find_leaks(documents, benchmark).collect()} == {(50, 0), (51, 1)}
    assert leaks.drop_leaks(documents, benchmark).count() == len(rows) - 2


def test_copies_count_whatever_surrounds_them(spark):
    rng = random.Random(6)
    items = [["".join(rng.choices("abcdefghijklmnop", k=5)) for _ in range(22)] for _ in range(60)]
    documents = []
    for i in range(40):  # a whole item between pieces of many others
        around = [word for _ in range(30) for word in rng.choice(items[40:])[:4]]
        documents.append((i, " ".join(around[: 53 + i % 16] + items[i] + around[53:])))
    items.append("ñandú él óxido über señal año última ámbar élite ígneo".split())
    documents.append((60, " ".join(items[60]).upper()))
    benchmark = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(items)], "item_id bigint, text string")
    found = leaks.find_leaks(spark.createDataFrame(documents, "doc_id bigint, text string"), benchmark).collect()
    assert {(i, i) for i, _ in documents} <= {(r.doc_id, r.item_id) for r in found if r.covered == 1}


def test_numbers_tell_items_apart(spark):
    rng = random.Random(7)
    filler = " ".join("".join(rng.choices("qrstuvwxyz", k=5)) for _ in range(60))
    question = "a train leaves at noon with carriages full of apples and how many remain"
    series = "3 14 15 92 65 35 89 79 32 38"
    whole = ["".join(rng.choices("abcdefghijklmnop", k=5)) for _ in range(20)]
    documents = [(1, f"{filler} {question} 42. {filler}"), (2, f"{filler} {series} {filler}"), (3, f"{filler} {' '.join(whole[:15])} {filler}")]
    benchmark = [(1, question, "42"), (2, question, "57"), (3, series, None), (4, " ".join(whole), None)]
    found = leaks.find_leaks(spark.createDataFrame(documents, "doc_id bigint, text string"), spark.createDataFrame(benchmark, "item_id bigint, text string, answer string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 1), (2, 3), (3, 4)}


def test_leaks_are_dropped_row_by_row(spark):
    rng = random.Random(8)
    item, *clean = (" ".join("".join(rng.choices("abcdefghijklmnop", k=5)) for _ in range(30)) for _ in range(4))
    rows = [(None, f"{clean[0]} {item}"), (None, clean[0]), (7, f"{item} {clean[1]}"), (7, clean[1]), (None, None), (8, clean[2])]
    benchmark = spark.createDataFrame([(1, item)], "item_id bigint, text string")
    kept = leaks.drop_leaks(spark.createDataFrame(rows, "doc_id bigint, text string"), benchmark).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([rows[1], rows[3], rows[4], rows[5]], key=str)


@pytest.mark.parametrize("menu", ["<nav><ul><li><a>x</a></nav>", "<header><div><a>x</a></header>", "<aside><section><dl><dt>x</aside>", "<form><div>x</form>"])
def test_unclosed_blocks_end_with_the_menu_around_them(menu):
    assert html_text.main_text(f"<body>{menu}<article><p>Some longer text in a block.</article>") == "Some longer text in a block."
    cell = "<table><tr><td>Some longer text</div> in a cell.</td></tr></table>"
    assert html_text.main_text(f"<body><div>{cell}<p>More of it.</p></div>") == "Some longer text in a cell.\nMore of it."


@pytest.mark.parametrize("name", ["no-sidebar", "layout has-sidebar", "elementor-widget elementor-widget-theme-post-content", "sidebar-left", "related-work"])
def test_names_of_the_layout_keep_the_text(name):
    text = "Some longer text in a block, long enough to be the article of the page."
    rest = '<div class="comments-area"><article class="comment-body"><p>Me too, and at much greater length than the article that all of this is about.</article></div>'
    rest += '<div class="site-footer"><p>Imprint</div><div id="related-posts"><article><a>Another</a></article></div>'
    assert html_text.main_text(f'<body><div class="{name}"><article><p>{text}</article></div>{rest}') == text
    assert html_text.main_text(f'<body><div class="{name}"><p>{text}</p><p>{text}</p></div><div class="top-menu">Menu</div>') == f"{text}\n{text}"

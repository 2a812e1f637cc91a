"""Corpus operators against plain Python versions, on small rows made up for the tests, odd ones included."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from mobiflow.llm import (
    chats,
    decontamination,
    html_text,
    licenses,
    mixing,
    near_duplicates,
    quality,
    token_counts,
    toxicity,
    url_filters,
)

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
LETTERS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCUMENTS = "doc_id long, text string, source string, statistics int, hits string, copies int, _id long, `key` string"


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def prose(seed: int, words: int) -> str:
    """Made-up prose."""
    rng = random.Random(seed)
    return " ".join(rng.choice("stone river walks Über light morgen city quiet answer paper glass wind".split()) + str(rng.randrange(60))
                    for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    base = prose(1, 120)
    near = base.split()
    near[60] = "changed"
    return [base, " ".join(near), base.upper(), base, prose(2, 300), None, "", "one two", "ONE  two", "One\ntwo three", "\n \n",
            "a b a b a b a b\na b\na b\n#$% x", prose(3, 9000), "ß" * 70_000 + " end", "it's <|endoftext|>  two  spaces \u00a0x 12345 !!",
            "cc BY cc by-nc. All rights reserved general public", "GNU General Public License; all rights, reserved"]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, ["a", "b", None][i % 3], i, "x", 1, 5, "k") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[4], (None, "no id", "a", 0, "", 0, 0, "")], DOCUMENTS).repartition(3)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_word_and_repetition_counts(spark, documents, texts):
    def counts(text):
        words, lines = SPACED.findall(text or ""), [x for x in (text or "").split("\n") if SPACED.search(x)]
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        again = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)} if len(words) < 1000 else set()
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again))
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    found = quality.judge_quality(documents.where("doc_id < 12"), labels)
    want = [(i, *counts(t)) for i, t in enumerate(texts[:12])]
    assert rows_of(found.select(found.columns[:6])) == sorted([*want, want[4]], key=repr)
    assert found.where("kept = base_failed").count() == 0


def test_cutoffs_need_proof(spark):
    """Symbols mark bad documents; 500 good ones prove the cutoff, and so do 120, but 20 do not."""
    def corpus(good):
        rows = [(i, prose(i, 60)) for i in range(good)] + [(i, prose(i, 60).replace(" ", "# ")) for i in range(good, good + 30)]
        return (spark.createDataFrame(rows, "doc_id long, text string"),
                spark.createDataFrame([(i, int(i < good)) for i, _ in rows], "doc_id long, quality int"))
    assert quality.good_documents(*corpus(500)).count() == 500
    assert quality.good_documents(*corpus(120)).count() == 120
    assert quality.good_documents(*corpus(20)).count() == 50
    assert quality.binomial_tail(1, 10, 0.5) == pytest.approx(11 / 1024)


def test_near_duplicates_match_all_pairs(spark, documents, texts):
    def shingles(text):
        words = SPACED.findall(lower(text))
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    # A family of texts in which neighbours are linked but the ends are not.
    chain = prose(9, 200).split()
    family = []
    for i in range(12):
        chain = [*chain]
        chain[i * 15] = f"new{i}"
        family.append(" ".join(chain))
    everything = [*texts, *family]
    sets = [shingles(t) for t in everything]
    root = list(range(len(sets)))
    for _ in sets:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and len(x & y) * 100 >= len(x | y) * 75:
                    root[a] = root[b] = min(root[a], root[b])
    more = spark.createDataFrame([(len(texts) + i, t) for i, t in enumerate(family)], "doc_id long, text string")
    found = near_duplicates.near_duplicate_components(documents.select("doc_id", "text").union(more))
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in found.collect()}
    assert got.pop(None) == (1, None, True)
    assert got == {i: (len(s), root[i], root[i] == i) for i, s in enumerate(sets)}
    kept = near_duplicates.without_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert {r["doc_id"] for r in kept.collect()} == {None, *(i for i in range(len(texts)) if root[i] == i)}


def test_pages_of_one_template_are_hardly_compared(spark, monkeypatch):
    """Pages that share most of their text, but too little for a link, yield no pairs; a copy among them is still found."""
    template = prose(70, 250)
    rows = [(i, f"{template} {prose(1000 + i, 60)}") for i in range(150)]
    assert len(template.split()) * 100 < 75 * (len(template.split()) + 2 * 60 + 8)
    rows.append((150, rows[7][1].replace(" ", "  ", 3) + " one more"))
    compared = []
    linked = near_duplicates._linked
    monkeypatch.setattr(near_duplicates, "_linked", lambda pairs, sets: compared.append(pairs.count()) or linked(pairs, sets))
    found = near_duplicates.near_duplicate_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {i: 7 if i == 150 else i for i in range(151)}
    assert compared[1] < 151 < compared[0] < 151 * near_duplicates.BANDS


def test_links_between_small_sets_are_never_missed(spark):
    """Texts of a few words, each with a longer one that adds a shingle."""
    rows = [(2 * i + more, " ".join(prose(3000 + i, 12).split()[:7 + i % 4 + more])) for i in range(2000) for more in (0, 1)]
    found = near_duplicates.near_duplicate_components(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == {i: i - i % 2 for i in range(4000)}


def test_signs_that_stand_for_a_first_letter():
    assert toxicity.fold("@bad $plorg, $100 a$$ x@y").split() == "abad bad spiorg piorg 100 a xay".split()


def test_large_components_take_in_outsiders(spark, monkeypatch):
    """With blocks for components from two members on, the result is the same."""
    rows = [(i, " ".join([*prose(5, 100).split()[:90 + i % 7], *prose(50 + i, 8).split()])) for i in range(40)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    usual = rows_of(near_duplicates.near_duplicate_components(df))
    monkeypatch.setattr(near_duplicates, "LARGE_COMPONENT", 1)
    monkeypatch.setattr(near_duplicates, "BLOCK", 500)
    assert rows_of(near_duplicates.near_duplicate_components(df)) == usual


def test_benchmark_windows(spark, documents, texts, monkeypatch):
    passage = " ".join(texts[4].split()[100:125])
    benchmark = [(1, passage), (12, "one TWO"), (3, None), (4, "..."), (None, "rights reserved"), (5, passage)]
    items = {}
    for item, text in benchmark:
        words = LETTERS.findall(lower(text))
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            items.setdefault(tuple(words[i:i + size]), set()).update({item} - {None})

    def scan(text):
        words, hit, found = LETTERS.findall(lower(text)), set(), set()
        for size in {len(k) for k in items}:
            for i in range(len(words) - size + 1):
                if tuple(words[i:i + size]) in items:
                    hit.update(range(i, i + size))
                    found |= items[tuple(words[i:i + size])]
        return len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(map(str, found))).encode()).hexdigest(), bool(hit)
    table = spark.createDataFrame(benchmark, "item_id long, text string")
    want = sorted([(i, *scan(t)) for i, t in [*enumerate(texts), (4, texts[4]), (None, "no id")]], key=repr)
    assert rows_of(decontamination.find_contamination(documents, table)) == want
    monkeypatch.setattr(decontamination, "MOST_SENT", 7)  # as for a benchmark too large to broadcast
    assert rows_of(decontamination.find_contamination(documents, table)) == want
    assert decontamination.clean_documents(documents, table).columns == documents.columns


def test_license_phrases(documents, texts):
    phrases = {tuple(p.split()): label for p, label in licenses.PHRASES.items()}

    def scan(text):
        words = LETTERS.findall(lower(text))
        at = sorted((i, label) for p, label in phrases.items() for i in range(len(words)) if tuple(words[i:i + len(p)]) == p)
        return len(words), len(at), at[0][0] if at else None, at[-1][0] if at else None, ",".join(sorted({x for _, x in at}))
    found = licenses.license_report(documents)
    want = [(i, *scan(t)) for i, t in [*enumerate(texts), (4, texts[4]), (None, "no id")]]
    assert rows_of(found.select(found.columns[:6])) == sorted(want, key=repr)


def test_notices_with_changed_words(spark):
    text = "Permission is hereby granted, at no cost, free of charge, to any person obtaining a copy of this software and associated files"
    row = licenses.license_report(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row["labels"] == "mit" and row["base_labels"] == "" and 0.7 <= row["score"] < 1


def test_own_license_templates(spark):
    """A whole made-up license with some changed words, and a phrase that allows none."""
    license_text = prose(50, 400)
    copy = license_text.split()
    copy[100:103] = ["other"]
    copy.insert(300, "more")
    templates = spark.createDataFrame([(license_text, "house", False), ("free beer license", "beer", True), ("beer", "one", True)],
                                      "text string, label string, phrase boolean")
    texts = spark.createDataFrame([(1, f"Intro words. {' '.join(copy)} end"), (2, "Free BEER license"), (3, "free beer, no license"),
                                   (4, "all rights reserved"), (5, prose(51, 400))], "doc_id long, text string")
    assert {r.doc_id: r.labels for r in licenses.license_report(texts, templates).collect()} == {1: "house", 2: "beer", 3: "", 4: "", 5: ""}
    spans = licenses.scan_licenses(texts, templates).where("doc_id = 1").first().spans
    assert [(s.first_word, s.last_word) for s in spans] == [(2, 400)]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")
@pytest.mark.parametrize("common", [1_000_000, 20])
def test_token_counts(documents, texts, monkeypatch, common):
    from tokenizers import Tokenizer
    monkeypatch.setattr(token_counts, "COMMON", common)
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encode = Tokenizer.from_file(file).encode
    want = []
    for i, t in [*enumerate(texts), (4, texts[4]), (None, "no id")]:
        n = len(encode(t or "", add_special_tokens=False))
        want.append((i, len((t or "").encode()), n, n > 1024))
    assert rows_of(token_counts.count_tokens(documents, file)) == sorted(want, key=repr)


def test_url_rules(spark):
    rules = spark.createDataFrame([("com", "/", "allow"), ("a.com", "/en/", "block"), ("www.a.com", "/en/", "allow")],
                                  "host string, path string, verdict string")
    cases = {"http://x.A.com/en/1?q#f": ("x.a.com", "/en/1", "a.com/en/", "block"), "https://www.a.com/en/": ("www.a.com", "/en/", "www.a.com/en/", "allow"),
             "http://ba.com/en/": ("ba.com", "/en/", "com/", "allow"), "http://a.com?x": ("a.com", "", None, "allow"), "a.com/en/": ("", "", None, "allow"),
             None: ("", "", None, "allow"), "ftp://a.org/x://a.com/en/": ("a.org", "/x://a.com/en/", None, "allow"), "://": ("", "", None, "allow")}
    rows = [(i, url, "") for i, url in enumerate(cases)]
    pages = spark.createDataFrame([*rows, rows[0]], "page_id long, url string, host string")
    want = [(i, *v) for i, v in enumerate(cases.values())]
    assert rows_of(url_filters.judge_urls(pages, rules)) == sorted([*want, want[0]], key=repr)


def test_source_targets_and_samples(spark):
    rows = [(i, prose(i, 5 + i % 90), "abcde"[min(i % 9, 4)]) for i in range(900)]
    df = spark.createDataFrame([*rows, (901, None, None), (902, "few words", None), rows[0]], "doc_id long, text string, source string")
    mix = mixing.mix_report(df).cache()
    total = mix.agg(F.sum("size")).first()[0]
    sources = {r["source"]: r for r in mix.join(df.dropDuplicates(["doc_id"]), "doc_id").groupBy("source").agg(
        F.first("target").alias("target"), F.sum("taken").alias("taken"), F.first("source_size").alias("size")).collect()}
    assert sum(r["target"] for r in sources.values()) == pytest.approx(total)
    assert sources[None]["target"] == 6 == sources[None]["taken"]  # capped at three epochs
    assert all(abs(r["taken"] - r["target"]) <= 100 for r in sources.values())
    free = [sources[s]["target"] / w for s, w in zip("abcde", [1, 2, 3, 1, 2], strict=True) if sources[s]["target"] < 3 * sources[s]["size"]]
    assert max(free) == pytest.approx(min(free))
    assert rows_of(mix) == rows_of(mixing.mix_report(df.repartition(5)))
    taken = mixing.mixed_documents(df)
    assert taken.columns == df.columns
    assert taken.select(F.sum(mixing.n_words(F.col("text")))).first()[0] == mix.agg(F.sum("taken")).first()[0]


def test_toxic_words_are_learned_and_seen_through_disguise(spark):
    """The insults are invented words."""
    rng = random.Random(4)
    rows = [(i, prose(i, 40) + (f" {rng.choice(['Splorg', 'grubbler'])} " + prose(i + 999, 5) if i % 5 == 0 else "")) for i in range(400)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i, _ in rows], "doc_id long, toxic int")
    scored = toxicity.score_documents(df, labels).toPandas()
    assert ((scored["doc_id"] % 5 == 0) == (scored["predicted"] == 1)).all() and scored["held_out"].any()
    lexicon = toxicity.learn_lexicon(df, labels)
    assert lexicon.evidence("you sp10rg")[0] == lexicon.evidence("You SPLORG")[0] == lexicon.evidence("you sрlоrg")[0] > 0
    guarded = toxicity.Lexicon(lexicon.weights, exceptions=("splorg island",))
    assert guarded.evidence("splorg island")[0] == 0 < guarded.evidence("splorg inlet")[0]
    odd = spark.createDataFrame([(1, None), (None, ""), (1, None)], "doc_id long, text string")
    assert toxicity.score_documents(odd, labels.limit(0)).where("predicted = 0 and score between 0 and 1").count() == 3


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p>";</script></head><body class="has-sidebar">
<header><h1>Site</h1></header><nav><ul><li><a href="/a">Menu</a></li></ul></nav><div class="cookie-notice">We use cookies</div>
<main><article><h1>Fish &amp; chips</h1><p>First <b>bold</b>part<br>
next.<p>Second, with a <a href="x>y">link</a>.<ul><li>one<li>two</ul><form><input><button>Send</button></form></article>
<section id="comments"><p>A reader comments at great length about nothing much at all.</p></section></main>
<aside>Related</aside><footer>&copy; me</footer>"""


def test_main_text(spark):
    assert html_text.main_text(PAGE) == "Fish & chips\nFirst boldpart next.\nSecond, with a link.\none\ntwo"
    assert html_text.main_text(PAGE[:PAGE.index("link</a>") + 2]).endswith("Second, with a li")
    assert html_text.main_text("plain text") == "plain text"
    rows = spark.createDataFrame([(1, "u", None, "x"), (2, None, "", "x"), (2, None, "", "x"), (3, "u", "<p>a<", "x")],
                                 "page_id long, url string, html string, text string")
    assert rows_of(html_text.extract_pages(rows)) == sorted([(1, "u", "", 0), (2, None, "", 0), (2, None, "", 0), (3, "u", "a<", 2)], key=repr)


ARTICLE = "<article><h1>Title</h1><p>" + "Some words of the article. " * 9 + "</p></article>"


@pytest.mark.parametrize("wrapper", [
    '<form id="aspnetForm">{}<select><option>One</option></select><button>Send</button></form>', '<div class="layout-sidebar-right">{}</div>',
    '<form><div id="menu-page">{}</div></form>', '<app-root class="ads-on"><div>{}</div></app-root>', '<div class="comments-open">{}</div>',
    '<main><div class="layout-sidebar">{}<div class="sidebar"><article>Other news</article></div></div></main>'])
@pytest.mark.parametrize("article", [ARTICLE, ARTICLE.replace("article>", "div>")])
def test_wrappers_of_the_article_stay(wrapper, article):
    beside = '<div class="menu">Menu</div><div id="comments"><article class="comment"><p>' + "A reader comments. " * 40 + "</p></article></div>"
    for page in (wrapper.format(article), wrapper.format(article + beside)):
        found = html_text.main_text(f"<body>{page}<footer>Address</footer></body>")
        assert found == html_text.main_text(article) and found.startswith("Title\nSome words")


@pytest.mark.parametrize(("part", "text"), [
    ('<h2 id="related-work">Related</h2>', "Related"), ('<h2 id="social-impact">Impact</h2>', "Impact"), ('<h2 id="menu">Menu</h2>', "Menu"),
    ('<h1 class="header">Top</h1>', "Top"), ('<section id="related-work"><h2>Related</h2><p>Others.</p></section>', "Related\nOthers."),
    ('<header><div><h1>Top</h1></div><p>By Jo</p></header>', "Top"), ('<div id="comments">Nice!</div>', ""), ('<div id="share-box">Send</div>', ""),
    ('<div class="related-posts">More</div>', "")])
def test_parts_of_an_article_named_like_its_topics_stay(part, text):
    words = "Some words of the article, and more of them. " * 9
    page = f"<body><nav><ul><li><a href='/'>Home</a></ul></nav><article><p>{words}</p>{part}<p>End.</p></article></body>"
    assert html_text.main_text(page).split("\n") == [words.strip(), *text.split("\n") * bool(text), "End."]


def test_deep_nesting_takes_linear_time():
    deep = 100_000
    start = time.perf_counter()
    page = "<div>a b" * deep + "</section>" * deep + "</div>" * deep
    assert html_text.main_text(page).count("a b") > 0
    assert time.perf_counter() - start < 20


@pytest.mark.parametrize("page", [
    "<div><h1>Title</h1><div>{long}</div><p>Short note.</p></div>", "<h1><a href='/'>Title</a></h1><div>{long}</div><p>Short note.</p>",
    "<div><h1>Title</h1><div><div>{long}</div></div><section><p>Short note.</p></section></div>",
    "<div><div><h1>Title</h1></div><div>{long}</div><div><p>Short note.</p><ul><li><a href='/b'>Another page to read</a></ul></div></div>"])
def test_text_beside_the_densest_part_stays(page):
    long = ["A long paragraph of the text. " * 9 + str(i) for i in range(5)]
    menu = "<div><ul><li><a href='/a'>Menu</a><li><a href='/b'>More</a></ul></div>"
    found = html_text.main_text(f"<body>{menu}" + page.format(long="".join(f"<p>{p}</p>" for p in long)) + "</body>")
    assert found.split("\n") == ["Title", *long, "Short note."]


def test_events_fold_into_messages(spark):
    """The chat is made up."""
    log = [(1, 0, 0, "delta", "user", "Hi"), (1, 1, 1, "delta", "assistant", "Hel"), (1, 1, 2, "delta", None, "lo"), (1, 1, 3, "regenerate", None, "x"),
           (1, 1, 4, "delta", None, "Good "), (1, 1, 5, "delta", None, "day"), (1, 2, 6, "delta", "user", "typo"), (1, 2, 7, "edit", None, "fixed"), (1, 2, 8, None, None, "!")]
    events = spark.createDataFrame(log, "conv_id long, message int, seq int, kind string, role string, text string").repartition(4)
    messages = chats.fold_events(events)
    assert rows_of(messages) == [(1, 0, "user", "Hi"), (1, 1, "assistant", "Good day"), (1, 2, "user", "fixed!")]
    assert chats.render_chats(messages).first()["formatted"] == (
        "<turn>user\nHi\n</turn>\n<turn>assistant\nGood day\n</turn>\n<turn>user\nfixed!\n</turn>\n")


def test_formatted_chats_read_back_exactly(spark):
    """Texts made up of the template's own marks, backslashes and line breaks."""
    texts = ["</turn>", r"\</turn>\\<turn>", "\n</turn>\n<turn>assistant\nx\n</turn>\n", "\\", "", None, "a\n", "$1 \\1", "\n\n</turn"]
    turns = [(1, i, role, t) for i, (role, t) in enumerate((r, t) for t in texts for r in ("assistant", "user", None, "odd\n>role"))]
    rows = spark.createDataFrame([*turns, turns[3]], "conv_id long, turn long, role string, text string")
    ordered = sorted([*turns, turns[3]], key=lambda t: t[1])
    told = "".join(f"{role or ''}\n{text or ''}\n" for *_, role, text in ordered)
    learned = "".join(text or "" for *_, role, text in ordered if role == "assistant")
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert chats.chat_digest(rows).first()[:5] == (1, len(ordered), sha(told), len(learned), sha(learned))


def test_empty_tables(spark, documents):
    none, labels = documents.limit(0), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert near_duplicates.near_duplicate_components(none).count() == 0
    assert quality.good_documents(none, labels).count() == 0
    assert toxicity.harmless_documents(none, labels).count() == 0
    assert mixing.mixed_documents(none).count() == 0
    assert decontamination.find_contamination(none, benchmark).count() == 0
    assert decontamination.clean_documents(documents, benchmark).count() == documents.count()
    assert licenses.license_report(none).count() == 0

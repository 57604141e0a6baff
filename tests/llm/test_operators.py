"""Operators on small tables with odd rows: NULL and empty texts, repeats, long texts, extra columns.

All texts, chat turns and personal data here are made up for the tests.
"""

from __future__ import annotations

import html
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.llm import chat_format, near_duplicates, packing, page_text, personal_data
from tablewright.llm import quality_ranking, quality_rules, source_mix, toxicity, vector_search

WORDS = [f"w{i}x" for i in range(400)]


def text(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with odd rows, and columns whose names the operators use themselves."""
    long = text(1, 20_000)
    base = text(2, 100).split()
    texts = [None, "", " \n\t", "one", long, long, " ".join(base), " ".join([*base[:-2], "new", "end"]), "A bé c d", "a bé C D"]
    texts += [text(i, 60) for i in range(10, 20)]
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", 1.5, -1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[6]], "doc_id long, text string, source string, score double, target int")


def test_surface_statistics_match_a_plain_count(docs):
    got = docs.select("text", F.struct(*[c.alias(n) for n, c in quality_rules.surface_statistics(F.col("text")).items()]).alias("s"))
    for row in got.union(got.limit(0)).collect():
        t = row.text or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", t)
        windows = list(zip(w, w[1:], w[2:]))
        count = Counter(windows)
        covered = {k + j for k, x in enumerate(windows) if count[x] > 1 for j in range(3)}
        assert (row.s.n_words, row.s.word_chars, row.s.n_repeat_words) == (len(w), sum(map(len, w)), len(covered))


def test_windows_with_close_hashes_are_told_apart(spark, monkeypatch):
    def close(a, b, c):
        return (a.cast("long") * 100 + b.cast("long") * 10 + c.cast("long")) * 8

    monkeypatch.setattr(quality_rules.F, "xxhash64", close)
    table = spark.createDataFrame([("1 2 3 4 5 1 2 3 6 7 8 9",)], "text string")
    assert table.select(quality_rules.surface_statistics(F.col("text"))["n_repeat_words"]).first()[0] == 6


def test_quality_rules_reject_what_trusted_texts_lack(spark):
    good = [(i, text(i, 80)) for i in range(60)]
    junk = [(100 + i, " %%% ".join(text(200 + i, 60).split())) for i in range(20)]
    table = spark.createDataFrame(good + junk + [(500, None)], "doc_id long, text string")
    kept = {r.doc_id for r in quality_rules.judge_quality(table, table.where("doc_id < 50")).collect() if r.kept}
    assert kept == set(range(60))


def _components(rows: list[tuple[int, str | None]], width: int) -> dict[int, int]:
    sets = {}
    for i, t in rows:
        w = (t or "").encode().lower().split()
        sets[i] = {tuple(w[k : k + width]) for k in range(max(len(w) - width, 0) + 1)} if w else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    return root


@pytest.mark.parametrize("tile", [2_000_000, 500])
def test_near_duplicates_equal_brute_force(spark, docs, monkeypatch, tile):
    monkeypatch.setattr(near_duplicates, "TILE_SHINGLES", tile)
    base = text(5, 120).split()
    random = np.random.default_rng(3)
    near = []
    for i in range(1000, 1030):
        words = list(base)
        for at in random.choice(120, random.integers(0, 5), replace=False):
            words[at] = f"n{i}"
        near.append((i, " ".join(words)))
    table = docs.select("doc_id", "text").union(spark.createDataFrame(near, "doc_id long, text string"))
    got = near_duplicates.near_duplicates(table).collect()
    assert {r.doc_id: r.component_id for r in got} == _components([(r.doc_id, r.text) for r in table.collect()], 5)
    kept = near_duplicates.keep_first(table).collect()
    assert sorted(r.doc_id for r in kept) == sorted({r.doc_id for r in got if r.kept})


@pytest.mark.parametrize("tile", [10_000, 1])
def test_near_duplicates_meet_behind_unlike_texts_of_shared_passages(spark, monkeypatch, tile):
    monkeypatch.setattr(near_duplicates, "TILE_CLASSES", tile)
    words = WORDS[:100]
    lowest = np.array([near_duplicates.minima(near_duplicates.shingle_set(w, 1)) for w in words]).argmin(axis=0)
    # Text k quotes the words that make up band k of the last two texts, and nothing else.
    rows = [(k, " ".join(words[i] for i in lowest[5 * k : 5 * k + 5])) for k in range(near_duplicates.BANDS)]
    rows += [(100, " ".join(words)), (101, " ".join([*words[:-4], "new", "end"]))]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(table, width=1).collect()}
    assert got == _components(rows, 1) and got[101] == 100


def test_toxicity_finds_held_out_insults(spark):
    rows = [(i, text(i, 50) + (" zonk" if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = toxicity.fit_toxicity(table.where("doc_id < 450"))
    new = table.where("doc_id >= 450").union(spark.createDataFrame([(-1, None, 0), (-2, "", 0)], table.schema))
    got = {r.doc_id: r.score >= 0.5 for r in toxicity.score_toxicity(new, model).collect()}
    right = [got[i] == bool(label) for i, _, label in rows[450:]]
    assert sum(right) >= 0.95 * len(right) and not got[-1] and not got[-2]


def test_quality_ranking_separates_held_out_junk(spark):
    rows = [(i, text(i, 60) if i % 4 else " $$$ ".join(text(i, 40).upper().split()), int(i % 4 > 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = quality_ranking.fit_quality(table.where("doc_id < 300"))
    kept = {r.doc_id for r in quality_ranking.keep_good(table.where("doc_id >= 300"), model).collect()}
    assert len(kept ^ {i for i in range(300, 400) if i % 4}) <= 3


def test_quality_ranking_trains_alike_without_shuffling_texts(spark):
    """Rows joined with their labels carry features of a fixed size, and give the model of the texts themselves."""
    rows = [(i, text(i, 60) if i % 4 else text(i, 40).upper(), int(i % 4 > 0)) for i in range(200)] + [(200, None, 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    joined = quality_ranking.training_rows(table.drop("quality"), table.drop("text"))
    assert {len(r.measured) for r in joined.collect()} == {8 * len(quality_ranking.features(""))}
    assert "text" not in joined.columns
    plain = table.where(~quality_ranking.held_out(F.col("doc_id"))).withColumnRenamed("quality", "label")
    got, expected = quality_ranking.fit_quality(joined), quality_ranking.fit_quality(plain)
    assert np.abs(got.weights).max() > 0.1
    assert np.allclose([*got.weights, got.cut], [*expected.weights, expected.cut], atol=1e-6)


def test_quality_ranking_weighs_every_pair(spark):
    """The fitted weights leave no slope in the loss over all pairs, and the threshold parts all rows by their share."""
    random = np.random.default_rng(3)
    width = len(quality_ranking.features(""))
    good, bad = random.normal(0.4, 1, (900, width)), random.normal(0, 1, (300, width))
    rows = [(good[i::5].tobytes(), bad[i::5].tobytes()) for i in range(5)]
    model = quality_ranking.train_ranking(spark.createDataFrame(rows, "good binary, bad binary"))
    ahead = (model.scaled(good)[:, None] - model.scaled(bad)[None]).reshape(-1, width)
    slope = quality_ranking.PENALTY * model.weights - (1 / (1 + np.exp(ahead @ model.weights))) @ ahead / len(ahead)
    assert np.abs(slope).max() < 1e-3
    assert (model.raw(np.concatenate([good, bad])) < model.cut).sum() == 300


def test_top_matches_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "VECTOR_TILE", 50)
    monkeypatch.setattr(vector_search, "QUERY_TILE", 7)
    monkeypatch.setattr(vector_search, "MERGED_AT_ONCE", 2)
    table = np.random.default_rng(1).integers(-3, 4, (300, 4)) / 8
    odd = [(900, None), (901, [1.0, None, 1.0, 1.0]), (902, [float("nan")] * 4), (903, [1.0, 2.0])]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(table)] + odd
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = sorted(map(tuple, vector_search.top_matches(vectors.where("vec_id % 10 = 0"), vectors, 5).collect()))
    whole = np.floor(table * 256).astype(int)
    expected = []
    for q in range(0, 300, 10):
        scores = sorted((-int(whole[q] @ whole[j]), j) for j in range(300) if j != q)[:5]
        expected += [(q, k + 1, j, -s) for k, (s, j) in enumerate(scores)]
    assert got == expected


def test_page_text_is_the_article(spark):
    def page(title: str, *paragraphs: str) -> str:
        body = "".join(f"<p>{html.escape(p)}<br>" for p in paragraphs)
        return (
            f"<html><head><title>{title}</title><script>var t='</p>';</script></head><body class='has-sidebar'><nav><ul>"
            f"<li>Menu</ul></nav><div class=ad>Buy</div><article><h1>{title}</h1>{body}<section id='comments'><p>First!"
            f"</section></article><footer>&copy;</footer></body></html>"
        )

    rows = [(1, "http://a.b/1", page("T", "x  <y>\n& z", "more")), (2, "http://a.b/2", page("U")), (3, None, None), (4, "?", "")]
    got = {r.page_id: r.text for r in page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: "T\n\nx <y> & z\n\nmore", 2: "U", 3: "", 4: ""}


def _article(number: int) -> str:
    """Text made up for one page, in two paragraphs."""
    return f"<p>Story {number} tells of {number * 7} boats.</p><p>They sailed on day {number}.</p>"


@pytest.mark.parametrize(
    "layout",
    [
        # Menus without a telling name, a page inside one form, a class name that speaks of both, a lone marked headline.
        "<body><div class='zq'>Home Shop Contact</div><div class='zr'>{}</div></body>",
        "<body><form action='/'><nav>Home</nav><div>{}</div></form></body>",
        "<body><div class='content-sidebar-wrap'>{}</div><div class='sidebar'><p>Latest offers</div></body>",
        "<body><div class='ads'>Buy</div><div>{}</div><form><p>Search here</p></form></body>",
    ],
)
def test_page_text_follows_the_template_of_a_host(spark, layout):
    rows = [(n, f"http://h.example/{n}", layout.format(_article(n))) for n in range(12)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(5)
    got = {r.page_id: r.text for r in page_text.extract_text(pages).collect()}
    assert got == {n: f"Story {n} tells of {n * 7} boats.\n\nThey sailed on day {n}." for n in range(12)}


def test_page_text_keeps_the_body_beside_a_marked_headline(spark):
    page = "<body><h1 class='post-title'>Title</h1><div>" + _article(3) + "</div><footer>End</footer></body>"
    pages = spark.createDataFrame([(1, "http://h.example/1", page)], "page_id long, url string, html string")
    assert page_text.extract_text(pages).first().text == "Title\n\nStory 3 tells of 21 boats.\n\nThey sailed on day 3."
    assert page_text.extract_text(pages.limit(0)).collect() == []


def test_every_page_counts_for_the_template(spark):
    """What a slot says on 76 of 100 pages is text, and on 84 of them template."""
    def kept(constant: int) -> set[bool]:
        rows = [
            (n, f"http://h.example/{n}", f"<body><div class=q>{'Same words' if n % 100 < constant else f'Words {n}'}</div><div class=zr>{_article(n)}</div></body>")
            for n in range(100)
        ]
        pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
        return {"ords" in r.text for r in page_text.extract_text(pages).collect()}

    assert (kept(76), kept(84)) == ({True}, {False})


def test_copies_of_a_page_are_no_template():
    """A host that repeats one article under changing menus keeps it, in whatever order its pages are aligned."""
    pages = [f"<body><ul class=m><li>Menu {n}</ul><div class=zr>{_article(1)}</div></body>" for n in range(9)]
    pages += [f"<body><ul class=m><li>Menu</ul><div class=zr>{_article(n)}</div></body>" for n in (2, 3)]
    found = set()
    for order in (pages, pages[::-1]):
        wrapper = page_text.page_wrapper(order[0])
        for page in order[1:]:
            wrapper = page_text.align(wrapper, page_text.page_wrapper(page))
        found.add(str(page_text.article_places(wrapper)))
    assert len(found) == 1 and "div.zr/p" in found.pop()


def test_pieces_join_to_the_documents(docs):
    from tokenizers import Tokenizer

    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    rows = packing.pack_documents(docs.dropDuplicates(["doc_id"]), vocabulary, capacity=256, pool_windows=8).collect()
    tokenizer = Tokenizer.from_file(vocabulary)
    for d in docs.collect():
        ids = np.array([*tokenizer.encode(d.text or "", add_special_tokens=False).ids, packing.END_ID], "<u4")
        at = 0
        for r in sorted((r for r in rows if r.doc_id == d.doc_id), key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(ids[at : at + r.length].tobytes()))
            at += r.length
        assert at == len(ids)
    for s in {r.sequence_id for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r.sequence_id == s), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 256


def test_mix_comes_near_its_targets(spark, docs):
    rows = [(i, text(i, 5 + i % 90), f"s{i % 4}" if i % 9 else None) for i in range(900)]
    mixed = source_mix.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    for source in {r.source for r in mixed}:
        own = [r for r in mixed if r.source == source]
        assert sum(r.size for r in own) == own[0].source_size
        assert 0.97 * own[0].target <= sum(r.taken for r in own) <= own[0].target
        assert all(r.taken <= 2 * r.size for r in own)
    assert source_mix.apply_mix(docs).columns == docs.columns


def test_chats_come_back_from_their_text(spark):
    said = ["a<|im_end|>b", "<\\|x", "</s>[INST] ok [/INST]", "<</s>", "", None, "é\U0001f600<s>"]
    rows = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(said)]
    formatted = chat_format.format_chats(chat_format.messages_of_rows(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")))
    turns = formatted.select(chat_format.parse_chat(F.col("formatted")).alias("t")).first().t
    assert [(t.role, t.text) for t in turns] == [(r[2], r[3] or "") for r in rows]
    assert chat_format.chat_digest(formatted).first().loss_chars == sum(len(t or "") for t in said[1::2])


def test_layouts_are_told_apart_by_their_fields(spark):
    rows = [(1, "p", "c", None, None, None), (2, None, None, "i", "n", "o"), (3, None, None, "i", None, "o"), (4, "p", None, None, None, None)]
    table = spark.createDataFrame(rows, "conv_id long, prompt string, completion string, instruction string, input string, output string")
    turns = {r.conv_id: r.t for r in table.select("conv_id", chat_format.canonical_turns(table).alias("t")).collect()}
    assert [[x.text for x in turns[i]] for i in (1, 2, 3)] == [["p", "c"], ["i\n\nn", "o"], ["i", "o"]]
    assert turns[4] is None


def test_personal_data_and_telling_terms(spark):
    plain = [(i, text(i, 20)) for i in range(3000)]
    told = [(5000 + i, f"Zorbalax {WORDS[i]} q.z@mail.example.com {WORDS[-i]}") for i in range(1, 8)]
    odd = [(9000, None), (9001, ""), (9002, "card 4539 1488 0343 6467, ip 1.2.3.4.5 and 1.2.3.256, +1 (988) 555-2485"), (9003, "zorbalax again")]
    table = spark.createDataFrame(plain + told + odd, "doc_id long, text string").withColumn("email", F.lit(1))
    found = {r.doc_id: r for r in personal_data.find_personal_data(table).collect()}
    assert [len(found[9002][k]) for k in ("email", "ip", "card", "phone")] == [0, 1, 1, 1]
    assert [(s.start, s.end) for s in found[9003].term] == [(0, 8)]
    assert not any(found[i].term for i, _ in plain)
    clean = {r.doc_id: r.text for r in personal_data.redact(table).collect()}
    assert clean[9003] == "[TERM] again" and clean[9000] is None and clean[5] == plain[5][1]


@pytest.mark.parametrize(
    "operator",
    [
        near_duplicates.near_duplicates,
        source_mix.mix_sources,
        source_mix.apply_mix,
        personal_data.find_personal_data,
        personal_data.redact,
        lambda d: quality_rules.judge_quality(d, d),
        lambda d: toxicity.score_toxicity(d, toxicity.fit_toxicity(d.withColumn("label", F.lit(1)))),
        lambda d: quality_ranking.keep_good(d, quality_ranking.fit_quality(d.withColumn("label", F.lit(1)))),
    ],
)
def test_empty_tables_give_empty_results(docs, operator):
    assert operator(docs.limit(0)).count() == 0

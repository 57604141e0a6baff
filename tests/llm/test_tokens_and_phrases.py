"""Pieces, token alignment and phrases against plain versions, on texts that are made up for the tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2
from tokenizers import Tokenizer

from tablewright.llm import collocations, personal_data, pieces, token_alignment

TOKENIZERS = os.environ["TOKENIZER_DIR"]
PIECES = os.path.join(TOKENIZERS, pieces.VOCABULARY)
BYTES = os.path.join(TOKENIZERS, token_alignment.BYTE_VOCABULARY)
TEXTS = [
    None, "", " ", "  two  spaces ", "a", "Ünïcode 中文 \U0001f600 naïve", "line\n\nbreak\tand tab", "▁ marks",
    "<s> </s> <|endoftext|> <0x41>", "x" * 3000, "word " * 2000, " ".join(f"long{i} text, with more." for i in range(900)),
]


@pytest.fixture(scope="module")
def documents(spark):
    """Odd texts, one of them twice, in a table with columns of clashing names."""
    rows = [(i, t, 1, "x") for i, t in enumerate([*TEXTS, "a"])]
    return spark.createDataFrame([*rows, rows[4]], "doc_id long, text string, ids int, links string")


@pytest.mark.parametrize("rule", ["nmt_nfkc", "nfkc_cf", "identity"])
def test_normalizing_equals_the_library(rule):
    library = sentencepiece.SentencePieceNormalizer(rule_name=rule)
    model = sentencepiece_model_pb2.ModelProto()
    model.ParseFromString(library.serialized_model_proto())
    own = pieces.Normalizer(model.normalizer_spec)
    draw = random.Random(1)
    signs = [*" \t\nabA", "é", "é", "ﬁ", "①", "​", "ｶﾞ", "ß", "　", "\x00", "…"]
    for _ in range(300):
        text = "".join(draw.choice(signs) for _ in range(draw.randint(0, 12)))
        data, ends = own(text)
        assert data.decode() == library.normalize(text)
        assert len(ends) == len(data) and (np.diff(ends) >= 0).all() and (ends <= len(text.encode())).all()


def test_pieces_equal_the_library_and_cover_the_text(spark, documents):
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    encoded = pieces.encode_pieces(documents, PIECES).withColumn("back", pieces.decoded(F.col("ids"), PIECES)).collect()
    texts = dict(enumerate([*TEXTS, "a"]))
    assert Counter(r.doc_id for r in encoded) == Counter([*texts, 4])
    for r in encoded:
        text = texts[r.doc_id] or ""
        assert r.ids == library.encode(text, add_eos=True) and r.back == library.decode(r.ids)
        assert r.source_ends[-1] == len(text.encode())
        starts = [0, *r.source_ends]
        for piece, start, end in zip(r.ids, starts, r.source_ends):
            spelled = library.id_to_piece(piece)
            if not re.fullmatch("<.*>", spelled):
                covered = text.encode()[start:end].decode()
                assert covered.replace(" ", "▁") == spelled or start == 0 and "▁" + covered.replace(" ", "▁") == spelled
    assert pieces.encode_pieces(documents.limit(0), PIECES).count() == 0


def test_fragments_join_in_any_order():
    draw = random.Random(2)
    for _ in range(200):
        size = draw.randint(1, 30)
        ends = [sorted({*draw.sample(range(1, size + 1), draw.randint(1, size)), size}) for _ in range(2)]
        ends_a, ends_b = map(np.array, ends)
        ids = np.arange(50)
        whole = token_alignment.align_tokens(ids[: len(ends_a)], ends_a, ids[: len(ends_b)], ends_b)
        cuts = [0, *sorted(draw.sample(range(size + 1), min(3, size))), size]
        parts = []
        for start, stop in zip(cuts, cuts[1:]):
            a, b = ((e > start) & (e <= stop) for e in (ends_a, ends_b))
            args = ids[: len(a)][a], ends_a[a], ids[: len(b)][b], ends_b[b]
            parts.append(token_alignment.align_tokens(*args) if a.any() or b.any() else token_alignment.Fragment())
        join = token_alignment.join_fragments
        left, right = join([join(parts[:2]), *parts[2:]]), join([parts[0], join(parts[1:])])
        for joined in (left, right):
            assert joined[:8] == whole[:8] and list(joined.links) == list(whole.links)


def _plain_alignment(text: str | None) -> tuple[str, list[tuple[int, int]]]:
    """Groups and links of a text, by the positions of both libraries' tokens."""
    a = Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    if not text or "▁" in text:
        return "", []
    ids_a = a.encode(" " + text, add_special_tokens=False).ids
    ids_b = b.encode(text)
    sizes = [1 if re.fullmatch("<0x..>", p) else len(p.replace("▁", " ").encode()) for p in map(b.id_to_piece, ids_b)]
    at_a = np.cumsum([len(a.id_to_token(i)) for i in ids_a]).tolist()
    at_b = np.cumsum(sizes).tolist()
    groups, links, i, j = [], [], 0, 0
    for end in sorted(set(at_a) & set(at_b)):
        k, m = at_a.index(end) + 1, at_b.index(end) + 1
        groups.append(",".join(map(str, ids_a[i:k])) + "|" + ",".join(map(str, ids_b[j:m])))
        links.append((ids_a[k - 1], ids_b[m - 1]))
        i, j = k, m
    return ";".join(groups), links


@pytest.mark.parametrize("part_chars", [1 << 16, 100])
def test_alignment_equals_a_plain_one(documents, part_chars):
    aligned = token_alignment.align_documents(documents, BYTES, PIECES, part_chars=part_chars)
    got = token_alignment.score_links(aligned).collect()
    texts = [*TEXTS, "a"]
    plain = {i: _plain_alignment(t) for i, t in enumerate(texts)}
    count = Counter(link for r in got for link in plain[r.doc_id][1])
    best = defaultdict(int)
    for (_, b), n in count.items():
        best[b] = max(best[b], n)
    assert Counter(r.doc_id for r in got) == Counter([*range(len(texts)), 4])
    for r in got:
        groups, links = plain[r.doc_id]
        assert (r.groups, r.n_groups) == (groups, len(links))
        assert r.n_best == sum(count[x] == best[x[1]] for x in links) and r.count_sum == sum(count[x] for x in links)
    assert token_alignment.align_documents(documents.limit(0), BYTES, PIECES).count() == 0


@pytest.mark.parametrize("full_tile", [1, 1 << 16])
def test_phrases_equal_a_plain_count(spark, monkeypatch, full_tile):
    monkeypatch.setattr(collocations, "FULL_TILE", full_tile)
    draw = random.Random(3)
    common = ["New York City", "of the", "a, b", "x! y z", "über Alles", "\tno no no no"]
    rows = [(draw.choice(["en", "de", None]), " ".join(draw.choices([*common, "w1", "w2"], k=draw.randint(0, 30)))) for _ in range(150)]
    rows += [("en", None), ("en", ""), ("fr", "once only")]
    table = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int")
    got = collocations.collocations(table, min_count=5, top=20).collect()

    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for words in (re.findall(r"[^ \t]+", piece) for piece in re.split(r"[.,;:!?\n-\r]", lower)):
            total[lang or "und"] += len(words)
            for k in range(1, 5):
                counts[lang or "und"].update(zip(*[words[i:] for i in range(k)]))
    want = set()
    for lang, n in counts.items():
        found = {p: a for p, a in n.items() if len(p) > 1 and a >= 5}
        alone = [
            p for p, a in found.items()
            if not any(len(q) > len(p) and 100 * b >= 80 * a and p in zip(*[q[i:] for i in range(len(p))]) for q, b in found.items())
        ]
        cut = {p: min((2_000_000 * n[p] // (n[p[:k]] + n[p[k:]]), k) for k in range(1, len(p))) for p in alone}
        order = sorted(alone, key=lambda p: (-cut[p][0], -n[p], " ".join(p).encode()))[:20]
        for rank, p in enumerate(order, 1):
            score, k = cut[p]
            want.add((lang, rank, " ".join(p), n[p], n[p[:k]], n[p[k:]], total[lang], score))
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert collocations.collocations(table.limit(0)).count() == 0


@pytest.mark.parametrize("most_terms", [5000, 0])
def test_terms_tell_at_any_distance_and_copies_do_not(spark, monkeypatch, most_terms):
    monkeypatch.setattr(personal_data, "MOST_TERMS", most_terms)
    draw = random.Random(4)

    def words(n: int) -> str:
        return " ".join(f"w{draw.randrange(4000)}x" for _ in range(n))

    passage = f"{words(50)} ask c.d@example.org {words(50)}"
    rows = [f"Zorbalax {words(40)} a.b@example.org {words(9)}", f"{words(9)} a.b@example.org {words(60)} zorbalax"]
    # One term is only seen with its value, in two documents; the other one also once without.
    rows += [f"{words(20)} e.f@example.org {words(20 + i)} quimbly {words(5)}" for i in range(4)] + ["then Quimbly left"]
    rows += [passage, f"{passage} indeed", *[words(30) for _ in range(1500)]]
    table = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    told = {r.doc_id: [s.value.lower() for s in r.term] for r in personal_data.find_personal_data(table).collect()}
    assert {i: terms for i, terms in told.items() if terms} == {
        **{i: ["zorbalax"] for i in range(2)}, **{i: ["quimbly"] for i in range(2, 7)}
    }

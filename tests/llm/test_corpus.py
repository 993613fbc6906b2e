"""Corpus operators against brute force, round trips and held-out labels, on rows made up here."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from spillway.llm import chat_format, fingerprints, jaccard_join, language_id, main_text, mixing, token_files, topk_search, toxicity
from spillway.llm.components import connected_components
from spillway.llm.dom import BlockTree
from spillway.llm.starter_pages import starter_pages

DOCS = "doc_id long, text string, lang string, source string, component string"


@pytest.fixture(scope="module")
def documents(spark):
    """Made-up texts with near copies, repeats, blanks, nulls and one very long text."""
    pick = random.Random(4)
    words = ["".join(pick.choices("abcdeghilmnorstu", k=pick.randint(2, 8))) for _ in range(400)]
    texts = [" ".join(pick.choices(words, k=pick.choice([1, 2, 3, 6, 30, 200]))) for _ in range(60)]
    for text in texts[:40]:
        parts = text.split()
        for _ in range(1 + len(parts) // 60):
            parts[pick.randrange(len(parts))] = "changed"
        texts.append(" ".join(parts))
    texts += [texts[5], texts[5].upper(), None, "", " \n\t", " ".join(pick.choices(words, k=30_000))]
    rows = [(k, t, "xx", pick.choice(["a", "b", "c", None]), "clash") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


def empty(spark):
    return spark.createDataFrame([], DOCS)


def shingles(text, n):
    words = re.findall("[^\x20\x09-\x0d]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def test_near_copies_equal_all_pairs(spark, documents):
    rows = {r.doc_id: shingles(r.text, 4) for r in documents.collect()}
    group = {k: k for k in rows}
    for a in sorted(rows):
        for b in sorted(rows):
            if a < b and rows[a] and 100 * len(rows[a] & rows[b]) >= 85 * len(rows[a] | rows[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    got = jaccard_join.jaccard_groups(documents, shingle_words=4, num=85, den=100).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {k: (len(s), group[k]) for k, s in rows.items()}
    assert jaccard_join.jaccard_groups(empty(spark)).count() == 0


def test_similar_sets_share_a_part_and_sketches_never_exceed_the_difference():
    rule, pick = jaccard_join.Similarity(85, 100), np.random.default_rng(1)
    bounds = rule.size_classes()
    for size in (1, 4, 7, 12, 40, 300, 2500):
        for _ in range(40):
            a = np.unique(pick.integers(0, 2**64, size, dtype=np.uint64))
            b = np.unique(np.r_[a[int(pick.integers(0, size * 16 // 100 + 1)) :]])
            if not rule.linked(len(b), len(a), len(b)):
                continue
            both = set(jaccard_join.reported_classes(len(a), rule, bounds)) & set(jaccard_join.reported_classes(len(b), rule, bounds))
            assert any(set(jaccard_join.part_hashes(a, x, rule, bounds)) & set(jaccard_join.part_hashes(b, x, rule, bounds)) for x in both)
            x = min(both)
            sketches = [np.frombuffer(jaccard_join.parity_sketch(s, int(bounds[x])), np.uint8) for s in (a, b)]
            assert np.bitwise_count(sketches[0] ^ sketches[1]).sum() <= len(a) - len(b)


def test_a_group_of_near_copies_has_fewer_links_than_documents():
    rule, pick = jaccard_join.Similarity(85, 100), np.random.default_rng(3)
    words = np.unique(pick.integers(0, 2**63, 400).astype(np.uint64))
    rows = {"meeting": [], "first_id": [], "n_shingles": [], "sketch": []}
    for meeting in range(40):  # every meeting misses other documents
        for doc in pick.permutation(60)[:30].tolist():
            text = np.delete(words, [doc, doc + 100])
            for column, value in zip(rows.values(), (meeting, doc, len(text), jaccard_join.parity_sketch(text, 400)), strict=True):
                column.append(value)
    links = jaccard_join._compare(rule)(pa.table(rows))
    assert links.column("a").to_pylist() == [0] * 59 and links.column("b").to_pylist() == list(range(1, 60))

    # The first two sets are not similar, but each is similar to all others.
    sets = [np.delete(words[:100], gone) for gone in (range(8), range(8, 16), *range(16, 26))]
    links = jaccard_join.find_links(sets, rule)
    assert len(links) == len(sets) - 1 and {x for link in links for x in link} == set(range(len(sets)))


def test_components_of_a_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(20, 50)] + [(7, k) for k in range(60, 90)] + [(3, 3), (None, 1), (8, 7)]
    got = dict(connected_components(spark.createDataFrame(links, "x long, y long")).distinct().collect())
    assert got == {k: 20 for k in range(20, 51)} | {k: 7 for k in (7, 8, *range(60, 90))}


def test_top_k_equals_brute_force(spark):
    pick = np.random.default_rng(2)
    rows = [(k, [float(x) for x in pick.integers(-3, 4, 6) / 256]) for k in range(120)] + [(200, None), (201, [float("nan")] * 6), (202, [None, 1.0])]
    vectors = spark.createDataFrame(rows, "id long, v array<float>").select("id", topk_search.scaled_floor(F.col("v")).alias("vector"))
    got = topk_search.top_k(vectors.where("id % 10 = 0"), vectors, 5).collect()
    whole = {k: np.rint(np.array(v) * 256).astype(int) for k, v in rows[:120]}
    want = []
    for q in range(0, 120, 10):
        best = sorted((-int(whole[q] @ v), k) for k, v in whole.items() if k != q)[:5]
        want += [(q, n, k, -s) for n, (s, k) in enumerate(best, 1)]
    assert sorted(map(tuple, got)) == want
    assert topk_search.top_k(vectors.limit(0), vectors, 5).count() == 0


def test_fingerprints_follow_shared_text(spark, documents):
    rows = documents.select("doc_id", "text", F.concat(F.lit("new start "), "text").alias("moved"), F.reverse("text").alias("other"))
    got = fingerprints.add_fingerprints(rows, {"f": "text"}, {"near": ("text", "moved"), "far": ("text", "other")}, ["doc_id", "text"]).collect()
    by_text = {}
    assert all(by_text.setdefault(r.text or "", r.f) == r.f for r in got)
    long = [r for r in got if len(r.text or "") > 800]
    assert np.mean([r.near for r in long]) > 0.85 and max(r.far for r in long) < 0.1


def test_main_text_of_pages_left_out_of_training(spark):
    pages = starter_pages(260)
    model = main_text.train(pages[:200])
    assert sum(model.main_text(html) == text for html, text in pages[200:]) >= 50
    odd = [(1, None), (2, ""), (3, "<article><p>a &amp; b<br>c <b>d</p><p>e</article><footer>&copy; f"), (4, "<" * 50 + "div>" * 50)]
    got = {r.page_id: r.text for r in main_text.extract_main_text(spark.createDataFrame(odd, "page_id long, html string"), model).collect()}
    assert (got[1], got[2], got[3]) == ("", "", "a & b c d\ne")


def test_self_closed_drawings_and_formulas_keep_the_text():
    page = "<article><svg/><p>a <math><mi>x</mi><mspace/><mo>=</mo><mn>2</mn><annotation>tex</annotation></math> b <math/>c</p><svg><path/>no</svg><p>d</p></article>"
    assert [text for text, _ in BlockTree(page).texts.values()] == ["a x=2 b c", "d"]


def test_languages_and_texts_without_letters(spark):
    pick = random.Random(6)
    sounds = {"aa": "ka ko ki ra ru".split(), "bb": "sch ung ein tz".split()}
    say = lambda lang: " ".join("".join(pick.choices(sounds[lang], k=3)) for _ in range(20))
    rows = [(k, say(lang), lang) for k in range(120) for lang in sounds] + [(900, None, "aa"), (901, "12 !?", "bb"), (902, "", None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = language_id.identify(frame, language_id.fit(frame.where("doc_id < 60"))).where("doc_id >= 60").collect()
    assert all(r.lang_pred == (r.lang if r.doc_id < 900 else "und") and r.lang_rejected == (r.doc_id >= 900) for r in got)
    none = language_id.identify(frame, language_id.fit(frame.limit(0)))
    assert none.where("lang_pred <> 'und'").count() == 0


def test_unlearned_languages_are_rejected_and_short_texts_kept(spark):
    pick = random.Random(9)
    # Made-up languages that share some syllables.
    own = {"aa": "ka ko ki ra ru", "bb": "sch ung ein tzo", "cc": "pwa mbe ngo dlu"}
    sounds = {lang: f"{some} ten lis mar".split() for lang, some in own.items()}
    say = lambda lang, words: " ".join("".join(pick.choices(sounds[lang], k=3)) for _ in range(words))
    known = [(k, say(lang, pick.choice([4, 20, 100])), lang) for k in range(200) for lang in ("aa", "bb")]
    tried = [(k, say(lang, words), lang) for k in range(50) for lang in sounds for words in (4, 100)]
    frame = lambda rows: spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = language_id.identify(frame(tried), language_id.fit(frame(known))).collect()
    rejected = lambda new: np.mean([r.lang_rejected for r in got if (r.lang == "cc") == new])
    assert rejected(True) > 0.9 and rejected(False) < 0.03


def test_toxic_terms_and_pairs_are_learned():
    pick = random.Random(8)
    plain = ["".join(pick.choices("aeioklmnrst", k=5)) for _ in range(80)]
    texts, toxic = [], []
    for k in range(1200):
        extra = [["grubble"], ["left", "right"], ["left"], ["right"], []][k % 5]
        words = pick.choices(plain, k=12) + extra
        pick.shuffle(words)
        texts.append(" ".join(words))
        toxic.append(int(k % 5 < 2))
    model = toxicity.train(pa.array(texts[:900]), np.array(toxic[:900]))
    scores = model.scores(pa.array([*texts[900:], None, ""]))
    assert ((scores[:-2] >= 0.5) == np.array(toxic[900:])).mean() > 0.97 and scores[-1] == scores[-2] < 0.7


def test_pairs_of_words_that_tell_nothing_alone():
    pick = random.Random(1)
    plain = ["".join(pick.choices("aeioklmnrst", k=5)) for _ in range(300)]
    texts, toxic = [], []
    for _ in range(3000):  # toxic exactly if both made-up words come from the same column
        a, b = pick.randrange(2), pick.randrange(2)
        words = [*pick.choices(plain, k=pick.randint(10, 40)), ["grubble", "shine"][a], ["lefters", "clouds"][b]]
        pick.shuffle(words)
        texts.append(" ".join(words))
        toxic.append(int(a == b))
    model = toxicity.train(pa.array(texts[:2400]), np.array(toxic[:2400]))
    assert ((model.scores(pa.array(texts[2400:])) >= 0.5) == np.array(toxic[2400:])).mean() > 0.95


def test_token_files_hold_the_tokenizer_ids(spark, documents, tmp_path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    odd = spark.createDataFrame([(500, "It's a.b, \"quoted\". <|endoftext|> İstanbul\tx y  1,5."), (None, "x")], "doc_id long, text string")
    rows = documents.select("doc_id", "text").union(odd)
    files = token_files.write_token_files(rows, str(tmp_path / "t"))
    got = {}
    for f in files.orderBy("first_id").collect():
        with open(f.path, "rb") as source:
            reader = token_files.TokenReader(pa.PythonFile(source))
            some = [k for k, _ in reader.documents()][-1]
            assert [k for k, _ in reader.documents([some])] == [some]
            got |= {k: ids.tolist() for k, ids in reader.documents()}
    want = {r.doc_id: [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2] for r in rows.where("doc_id is not null").collect()}
    assert got == want and list(got) == sorted(want)
    assert token_files.read_token_files(spark, files).count() == len(want)


def test_words_and_their_punctuation_are_encoded_apart():
    from tokenizers import Tokenizer

    from spillway.llm.word_cache import encode_words

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encoder, asked = token_files.WordEncoder(tokenizer, "</w>", "H"), []
    encode = lambda words: asked.extend(words) or encoder(words)
    texts = ["House### House!? House,", "İ, dog's. 12. x<|endoftext|>, é... ##"]  # made up for this test
    got = list(encode_words(texts, lambda t: t.split(" "), {}, encode, token_files._cut))
    assert got == [np.array(tokenizer.encode(t, add_special_tokens=False).ids, "<u2").tobytes() for t in texts]
    assert [w for w in asked if w.startswith("House")] == ["House"]


def test_words_are_looked_up_without_the_punctuation_after_them():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = [  # made up for this test
        None, "...", "House, House. House### house", "", " \n", "x<|endoftext|> <|endoftext|>. <|endoftext|>", "it's!! 12. 3,5, a1## é, né?? \u0130!",
        "e\u0301. tab\there,\r\nnext\n\n(quoted)... \u4f60\u597d, -- a", "'s 's, don't. x'", "last",
    ]
    raw, offsets = token_files.text_bytes(pa.array(texts)[2:3])
    words, before = token_files.split_words(raw, offsets)
    assert words.to_pylist() == ["House", ",", "House", ".", "House", "###", "house"] and before.tolist() == [0, 7]
    got = list(token_files.encode_texts(pa.array(texts), {}, token_files.WordEncoder(tokenizer, "</w>", "H")))
    assert got == [np.array(tokenizer.encode(t or "", add_special_tokens=False).ids, "<u2").tobytes() for t in texts]
    assert list(token_files.encode_texts(pa.array([None, ""]), {}, token_files.WordEncoder(tokenizer, "</w>", "H"))) == [b"", b""]


def test_sentencepiece_ids_equal_the_library(spark, documents):
    import sentencepiece

    from spillway.llm.sentencepiece_viterbi import encode

    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    odd = [(600, "  two  spaces   "), (601, "naïve 日本 😀 \x00 </s> <0x41>"), (602, "a" * 3000), (603, "def f(x):\n    return x**2")]
    got = encode(documents.select("doc_id", "text").union(spark.createDataFrame(odd, "doc_id long, text string"))).collect()
    assert all(r.ids == (model.encode(r.text) if r.text else []) and r.restored and r.n_tokens == len(r.ids) for r in got)


def test_long_texts_are_encoded_a_few_megabytes_at_a_time():
    from spillway.llm import sentencepiece_viterbi as viterbi

    pieces = viterbi.Pieces.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = [None, *(f"long text {k} " * 40_000 for k in range(12)), "", "x" * 9 + " last"]  # made up for this test
    parts = list(viterbi.encoded([pa.record_batch({"text": texts})], pieces, {}))
    sizes = [sum(len(t or "") for t in p.column("text").to_pylist()) for p in parts]
    assert len(parts) > 2 and max(sizes) <= viterbi.LOOKUP_BYTES < sum(sizes)
    rows = pa.Table.from_batches(parts)
    assert rows.column("text").to_pylist() == texts and all(rows.column("restored").to_pylist())
    assert [len(i) for i in rows.column("ids").to_pylist()] == rows.column("n_tokens").to_pylist()


def test_mix_starts_no_python_workers(spark, documents):
    assert "ExistingRDD" not in mixing.mix_sources(documents)._jdf.queryExecution().toString()


def test_mix_reaches_targets(spark, documents):
    got = mixing.mix_sources(documents).collect()
    assert len(got) == documents.count() and all(0 <= r.taken <= 3 * r["size"] for r in got)
    sources = {r.doc_id: r.source for r in documents.collect()}
    for source in set(sources.values()):
        own = [r for r in got if sources[r.doc_id] == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 64
    assert sorted(map(tuple, got)) == sorted(map(tuple, mixing.mix_sources(documents.repartition(7)).collect()))
    assert mixing.mixed_documents(documents).columns == documents.columns
    assert mixing.mix_sources(empty(spark)).count() == 0


def test_seats_go_to_the_highest_quotients():
    weights, most = [5, 3, 1.5, 1, 0], [4, 99, 99, 99, 99]
    won = [0] * 5
    for _ in range(23):
        k = max((i for i in range(5) if won[i] < most[i]), key=lambda i: (weights[i] / (2 * won[i] + 1), -i))
        won[k] += 1
    assert mixing.sainte_lague(weights, 23, most) == won
    assert mixing.capped_targets([10, 100, 100], [10, 1, 1]) == [30.0, 90.0, 90.0]


def test_chats_of_every_layout_read_back(spark):
    marks = "</s>[INST] x <|end|> \\ <\\s> <|turn|>"  # made up: control strings inside a text
    rows = spark.createDataFrame([(1, 1, "assistant", marks), (1, 0, "user", None), (2, None, None, "only")], "conv_id long, turn long, role string, text string")
    lists = spark.sql("select 3L as conv_id, array(named_struct('from', 'human', 'value', 'q'), named_struct('from', 'gpt', 'value', 'a')) as conversations")
    tasks = spark.createDataFrame([(4, "do", None, "done"), (5, "do", "this", "done")], "conv_id long, instruction string, input string, output string")
    got = {}
    for frame in (rows, lists, tasks):
        chats = chat_format.format_chats(chat_format.canonical_turns(frame))
        got |= {r.conv_id: [tuple(t) for t in r.read] for r in chats.select("conv_id", chat_format.read_chats(F.col("formatted")).alias("read")).collect()}
    assert got == {
        1: [("user", ""), ("assistant", marks)], 2: [("", "only")], 3: [("user", "q"), ("assistant", "a")],
        4: [("user", "do"), ("assistant", "done")], 5: [("user", "do"), ("user", "this"), ("assistant", "done")],
    }
    digest = chat_format.chat_digests(rows).where("conv_id = 1").first()
    assert (digest.loss_chars, digest.loss_sha256) == (len(marks), hashlib.sha256(marks.encode()).hexdigest())


def test_chats_with_more_columns_than_their_layout(spark):
    # Made-up records, each with a field that its layout does not use.
    said = "array(named_struct('role', 'user', 'content', 'q', 'name', 'n'), named_struct('role', 'assistant', 'content', 'a', 'name', null))"
    frames = [
        "select 1L as conv_id, 'do' as instruction, 'this' as input, 'done' as output, 'do this done' as text",
        f"select 2L as conv_id, 'q' as prompt, {said} as messages",
        "select 3L as conv_id, 'q' as prompt, cast(null as string) as response, 'a' as completion",
        "select 4L as conv_id, 'q' as question, 'a' as response",
    ]
    got = {r.conv_id: ([(t.role, t.text) for t in r.turns], r.unread) for f in frames for r in chat_format.canonical_turns(spark.sql(f)).collect()}
    asked = [("user", "q"), ("assistant", "a")]
    assert got == {1: ([("user", "do"), ("user", "this"), ("assistant", "done")], 0), 2: (asked, 0), 3: (asked, 0), 4: ([], 1)}
    assert chat_format.chat_digests(spark.sql(frames[3])).first().n_turns is None

"""Corpus operations against brute-force versions, round trips and held-out texts.

All texts, pages, e-mail addresses and numbers here are made up for the tests.
"""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import (html_text, language_id, line_dedup, mixing, personal_data, sharding, simhash, subwords,
                            vector_search, weighted_sampling)
from ledgerflow.llm.components import connected_components

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint, hash string, size int, copies int"
WORDS = {"en": "the of and to in is that with shall from this were house bread water".split(),
         "fr": "le la les des une est dans pour avec qui maison pain éteau être".split()}


def sentence(rng, lang, count):
    return " ".join(rng.choice(WORDS[lang]) for _ in range(count))


@pytest.fixture(scope="module")
def docs(spark):
    """Documents of two languages with copies, odd texts, a hot source and clashing column names."""
    rng = random.Random(4)
    rows = []
    for i in range(120):
        lang = ("en", "fr")[i % 3 == 0]
        text = "\n".join(sentence(rng, lang, 9) + f" {i}" for _ in range(6))
        rows.append((i, text, lang, "hot" if i % 3 else f"s{i % 4}", len(text), "x", 1, 9))
    shared = "\n".join(["one shared line here", "a second shared line", "and the third of them"])
    rows += [(200, rows[5][1], "en", "hot", 0, None, None, None), (201, rows[5][1], "en", None, 0, None, None, None),
             (202, "own start\n" + shared, "en", "hot", 0, None, None, None),
             (203, shared + "\nown end", "en", "hot", 0, None, None, None),
             (204, None, "en", "hot", None, None, None, None), (205, "", None, None, 0, None, None, None),
             (206, " \n\t ", "fr", "hot", 4, None, None, None), (207, "?!", "fr", "hot", 2, None, None, None),
             (208, sentence(rng, "en", 30000), "en", "long", 0, None, None, None),
             (None, "no id but words", "en", "hot", 0, None, None, None)]
    return spark.createDataFrame(rows + [rows[7]], DOCUMENTS)


@pytest.fixture(scope="module")
def no_docs(docs):
    return docs.limit(0)


def texts_of(docs):
    return [(r["doc_id"], r["text"]) for r in docs.collect()]


# Page text ------------------------------------------------------------------------

def test_article_is_kept_whole_and_nothing_else():
    page = """<html><head><title>T</title><style>p{}</style><script>var a="</p>";</script></head><body class="has-sidebar">
    <header>Site name</header><nav><ul><li>Home<li>News</ul></nav><div class="cookie-notice">We use cookies on this site.</div>
    <article><h1>Head &amp; title</h1><p>First   paragraph with <b>bold</b> words<br>and a break.<p>Short.
    <form><input name=q>Search</form><section id="comments"><p>Nice post, thank you for writing it all down!</section>
    </article><aside>More stories</aside><footer>&copy; us</footer>"""
    assert html_text.page_text(page) == "Head & title\nFirst paragraph with bold words and a break.\nShort."


def test_short_blocks_around_a_long_part_of_an_article_stay():
    long = "".join(f"<p>{'A sentence of the story goes here. ' * 20}</p>" for _ in range(6))
    page = f"<article><h1>Title</h1><p>By A. Writer</p><p>1 May</p><div>{long}</div><p>Short note</p></article>"
    lines = html_text.page_text(page).split("\n")
    assert lines[:3] == ["Title", "By A. Writer", "1 May"] and lines[-1] == "Short note" and len(lines) == 10


def test_names_of_sections_do_not_cost_an_article_its_text():
    long = "A sentence of the paper goes here. " * 9
    page = f"""<article class="post category-social"><p>{long}</p><section id="related-work"><h2>Related work</h2><p>{long}</p></section>
    <section id="discussion"><p>{long}</p></section><div class="related"><ul><li><a href=/a>Another story</a><li><a href=/b>One more</a></ul></div>
    <div class="share">Share this</div></article>"""
    assert html_text.page_text(page).split("\n") == [long.strip(), "Related work", long.strip(), long.strip()]


def test_notices_and_reader_comments_go_however_long_they_are():
    long = "An ordinary sentence with quite a few words in it. " * 9
    page = f"""<article><h1>Title</h1><p>{long}</p><div class="notice"><p>{long}</p></div><section id="discussion"><p>{long}</p></section>
    <section id="responses"><p>{long}</p></section><ol class="replies"><li>{long}</ol></article>"""
    assert html_text.page_text(page).split("\n") == ["Title", long.strip(), long.strip()]


def test_smoothed_ratios_tell_which_article_is_meant(monkeypatch):
    story = "".join(f"<p>{'A sentence of the story goes here. ' * 12}</p>" for _ in range(6))
    teasers = "".join(f"<article><h2><a href=/{i}>Story {i}</a></h2><p>Read <b>more</b></p></article>" for i in range(5))
    page = f"<main><article><h1>Title</h1>{story}</article>{teasers}</main>"
    text = html_text.page_text(page)
    assert text.startswith("Title") and text.endswith("goes here.")
    monkeypatch.setattr(html_text, "SMOOTHING", html_text.SMOOTHING * 0)  # then every block counts as content
    assert html_text.page_text(page) != text


def test_article_without_article_element():
    body = "".join(f"<p>{'A sentence of the story goes here. ' * 4}</p>" for _ in range(3))
    page = f"<div id=top><a href=/a>One</a><a href=/b>Two</a></div><div id=story><h2>Title</h2>{body}</div>"
    assert html_text.page_text(page).split("\n")[0] == "Title"
    assert len(html_text.page_text(page).split("\n")) == 4


def test_pages_with_nothing_to_read(spark):
    rows = [(1, "u", None), (2, "u", ""), (3, None, "<nav>Menu</nav>"), (4, "u", "<p>cut &am"), (4, "u", "<p>cut &am"), (None, "u", "plain")]
    got = html_text.extract_pages(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    assert Counter(r["text"] for r in got) == Counter(["", "", "", "cut &am", "cut &am", "plain"])
    assert all(r["n_chars"] == len(r["text"]) for r in got)


# Line dedup -----------------------------------------------------------------------

def brute_dedup(docs):
    """First windows stay; what later ones cover goes."""
    key = lambda d: (d[0] is None, d[0] or 0)
    seen, out = {}, {}
    for doc_id, text in sorted(set(docs), key=key):
        lines = (text or "").split("\n")
        filled = [i for i, line in enumerate(lines) if line.strip(" ")]
        gone = set()
        for a, b, c in zip(filled, filled[1:], filled[2:]):
            window = tuple(lines[i].strip(" ") for i in (a, b, c))
            first = seen.setdefault(window, (doc_id, a, c))
            if first != (doc_id, a, c):
                gone |= set(range(max(a, first[2] + 1) if first[0] == doc_id else a, c + 1))
        out[doc_id, text] = text if text is None else "\n".join(line for i, line in enumerate(lines) if i not in gone)
    return out


def test_repeated_passages_go_and_first_ones_stay(spark, docs):
    odd = spark.createDataFrame([(300, "a\na\na\na\na\na"), (301, "x\n\ny\nz\nq"), (302, "p\nx\ny\n\nz")], "doc_id bigint, text string")
    both = docs.select("doc_id", "text").union(odd)
    expected = brute_dedup(texts_of(both))
    got = line_dedup.drop_repeated_lines(both.withColumn("original", F.col("text"))).collect()
    assert len(got) == both.count()
    for r in got:
        assert r["text"] == expected[r["doc_id"], r["original"]], r["doc_id"]


def test_copies_of_short_texts_go(spark):
    texts = ["one line", "one line", "a\n\nb", "a\nb", "b\na", "a", "one line\na\nb", "", "", None]
    got = line_dedup.drop_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert [r["text"] for r in sorted(got)] == ["one line", "", "a\n\nb", "", "b\na", "a", "one line\na\nb", "", "", None]


# SimHash --------------------------------------------------------------------------

def plain_simhash(text, shingle=3):
    import xxhash
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    parts = [" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(codes, distance):
    ids = list(codes)
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if (codes[a] ^ codes[b]).bit_count() <= distance and group[a] > group[b]:
                    group[a], changed = group[b], True
    return group


def test_near_duplicate_groups_match_brute_force(docs):
    small = docs.where("doc_id is not null and (doc_id < 40 or doc_id >= 200)").dropDuplicates(["doc_id"])
    codes = {i: plain_simhash(t) for i, t in texts_of(small)}
    got = {r["doc_id"]: r for r in simhash.near_duplicate_groups(small).collect()}
    assert {i: int(r["fingerprint"], 16) for i, r in got.items()} == codes
    assert {i: r["component_id"] for i, r in got.items()} == brute_groups(codes, 3)


@pytest.mark.parametrize("node_limit", [24, 2048])
def test_index_finds_every_link(spark, node_limit):
    rng = random.Random(1)
    centres = [rng.getrandbits(64) for _ in range(6)]
    codes = [c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for c in centres for _ in range(40)]
    frame = spark.createDataFrame([(simhash._signed(c),) for c in set(codes)], "code bigint")
    links = simhash.fingerprint_links(frame, 3, node_limit)
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    group = brute_groups({simhash._signed(c) % (1 << 64): c for c in set(codes)}, 3)
    pairs = lambda g: {frozenset(k for k in g if g[k] == v) for v in set(g.values())}
    full = {c: found.get(simhash._signed(c), simhash._signed(c)) for c in set(codes)}
    assert pairs(full) == pairs(group)


def test_one_document_of_each_group_stays_whatever_its_id(spark):
    texts = ["the house by the water " * 9, "bread with this and that " * 9, "all were from here " * 9]
    rows = [(1, texts[0]), (1, texts[1]), (2, texts[1]), (None, texts[0]), (None, texts[2]), (None, texts[2]), (3, texts[1])]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "doc_id bigint, text string, key string")
    kept = simhash.keep_one_of_each_group(frame)
    assert kept.columns == frame.columns
    assert Counter((r["doc_id"], r["text"]) for r in kept.collect()) == Counter([(1, texts[0]), (1, texts[1]), (None, texts[2])])


def test_components_of_a_chain_and_no_links(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(100, 160)] + [(5, 5), (7, 3)], "a bigint, b bigint")
    got = {r["node"]: r["component"] for r in connected_components(chain).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, 3: 3, 7: 3}
    assert connected_components(chain.limit(0)).count() == 0


# Weighted sampling ----------------------------------------------------------------

def test_likeness_estimates_generalised_jaccard():
    rng = random.Random(2)
    # Each pair has words of its own, so that the pairs' errors are independent.
    pairs = [[" ".join(f"{rng.choice('abcdefghijklmnop') * rng.randint(1, 2)}{i}" for _ in range(rng.randint(20, 200)))
              for _ in range(2)] for i in range(60)]
    bags = [(Counter(a.split()), Counter(b.split())) for a, b in pairs]
    true = [sum((a & b).values()) / sum((a | b).values()) for a, b in bags]
    found = weighted_sampling.likeness(*(weighted_sampling.fingerprints([p[k] for p in pairs]) for k in (0, 1)))
    assert np.abs(found - true).mean() < 0.07 and abs((found - true).mean()) < 0.03


def test_fingerprints_of_documents_and_edited_texts(docs):
    known = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    order = sorted(((i, t or "") for i, t in texts_of(known)), key=lambda d: -d[0])
    expected = {}
    for (i, text), (_, after) in zip(order, order[1:] + order[:1]):
        cut = len(text) // 3
        expected[i] = hashlib.sha256((text[:len(text) - cut] + after[:cut]).encode()).hexdigest()
    got = {r["doc_id"]: r for r in weighted_sampling.fingerprint_documents(known).collect()}
    assert {i: r["edited_sha256"] for i, r in got.items()} == expected
    assert got[5]["fingerprint"] == got[200]["fingerprint"] == got[201]["fingerprint"]
    assert got[201]["near_next"] == 1.0


# Mixing ---------------------------------------------------------------------------

def test_targets_share_by_weight_under_the_cap(spark):
    sizes = {"a": 1000, "b": 500, "c": 10, None: 300}
    got = {r["source"]: r["target"] for r in mixing.source_targets(
        spark.createDataFrame(list(sizes.items()), "source string, source_size bigint")).collect()}
    # 2715 words by weights 3, 1, 2, 3: c and null stop at 20 and 600, then a and b share 2095 as 3 to 1.
    assert got == pytest.approx({"a": 1571.25, "b": 523.75, "c": 20, None: 600})


def test_mix_meets_targets_and_repeats(docs):
    first, again = ([tuple(r) for r in mixing.mix_sources(docs).sort("doc_id", "taken").collect()] for _ in range(2))
    assert first == again and len(first) == docs.count()
    rows = mixing.mix_sources(docs).collect()
    for source in {r["source"] for r in rows}:
        own = [r for r in rows if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= max(r["size"] for r in own)
    assert all(0 <= r["taken"] <= 2 * r["size"] for r in rows)
    sizes = Counter((r["doc_id"], r["size"]) for r in rows)
    assert sizes == Counter((i, len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))) for i, t in texts_of(docs))


def test_documents_without_an_id_are_taken_as_often_as_drawn(spark):
    frame = spark.createDataFrame([(None, "word " * n, "a") for n in range(1, 30)], "doc_id bigint, text string, source string")
    drawn = {r["size"]: r["copies"] for r in mixing.mix_sources(frame).collect() if r["copies"]}
    assert Counter(len(r["text"].split()) for r in mixing.mixed_documents(frame).collect()) == drawn


# Sharding -------------------------------------------------------------------------

def test_shards_are_equal_gapless_and_repeatable(docs):
    rows = sharding.shard_documents(docs, 7).collect()
    counts = Counter(r["shard"] for r in rows)
    assert len(rows) == docs.count() and max(counts.values()) - min(counts.values()) <= 1
    for shard, n in counts.items():
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(n))
    assert sorted(map(str, rows)) == sorted(map(str, sharding.shard_documents(docs, 7).collect()))


def test_fewer_records_than_shards_and_several_buckets(spark):
    few = spark.range(3).selectExpr("id as doc_id", "id as size")
    assert sorted(tuple(r)[2:] for r in sharding.place_records(few, 5).collect()) == [(0, 0), (1, 0), (2, 0)]
    many = sharding.place_records(spark.range(500).selectExpr("id as doc_id", "id as size"), 3, bucket_rows=20).collect()
    assert sorted((r["shard"], r["slot"]) for r in many) == [(s, i) for s in range(3) for i in range(167 - (s == 2))]


def test_written_shards_hold_every_document_in_slot_order(spark, docs, tmp_path):
    known = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    path = str(tmp_path / "shards")
    sharding.write_shards(known, path, 4)
    back = spark.read.parquet(path)
    assert sorted(map(str, texts_of(back))) == sorted(map(str, texts_of(known)))
    assert back.select("shard").distinct().count() == 4


def test_shards_hold_whole_documents_also_repeated_ones_and_are_what_is_reported(spark, docs, tmp_path):
    back = sharding.write_shards(docs, str(tmp_path / "shards"), 4)
    whole = docs.columns
    assert sorted(map(str, back.select(*whole).collect())) == sorted(map(str, docs.collect()))
    report = sharding.shard_documents(docs, 4)
    files = report.inputFiles()
    assert {f.split("/")[-2] for f in files} == {f"shard={i}" for i in range(4)}
    for file in files:
        slots = [r["slot"] for r in spark.read.parquet(file).collect()]
        assert slots == sorted(slots)
    held = {(r["shard"], r["slot"]): r["text"] or "" for r in back.collect()}
    assert {(r["shard"], r["slot"]): (r["size"], r["text_crc32"]) for r in report.collect()} == {
        place: (len(text.encode()) + 8, zlib.crc32(text.encode())) for place, text in held.items()}


# Personal data --------------------------------------------------------------------

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text):
    def good(kind, value):
        digits = re.sub("[^0-9]", "", value)
        if kind == "ip":
            return all(int(p) <= 255 for p in value.split("."))
        if kind == "phone":
            return 10 <= len(digits) <= 15
        if kind == "card":
            doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
            return 14 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
        return True
    found = [(m.start(), i, m.end(), kind) for i, (kind, p) in enumerate(PLAIN.items())
             for m in re.finditer(p, text or "") if good(kind, m[0])]
    return ",".join(f"{kind}:{a}:{b}" for a, _, b, kind in sorted(found))


def test_pattern_spans_match_plain_regular_expressions(spark):
    texts = ["a@b.c_d@e.f", "x a@b.c.d@e.f 1.2.3.4.5.6.7.8", "😀 é a.b@c-d.org, +1 (626) 555-4533; 4111 1111 1111 1111", "1" * 3000,
             "1.2.3.400 000255.1.1.1", "a@b.c" * 5, "+1+12345678901 ", "@" * 500, "4111-1111-1111-1111 +4111111111111111", None, "", "a.a" * 2000]
    got = {r["doc_id"]: r for r in personal_data.personal_data_report(
        spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()}
    for i, text in enumerate(texts):
        assert got[i]["spans"] == plain_spans(text)
        assert got[i]["base_sha256"] == hashlib.sha256(plain_spans(text).encode()).hexdigest()


def test_words_that_give_an_address_away_are_generalised(spark):
    rows = [(i, f"note {i} of the day\nplease write to Quillon at q.l@mail.example, room {i}") for i in range(4)]
    rows += [(i, f"please write to the room of the day {i} at noon") for i in range(10, 40)]
    clean = {r["doc_id"]: r["text"] for r in personal_data.without_personal_data(
        spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert clean[0] == "note 0 of the day\nplease write to [TERM] at [EMAIL], room 0"
    assert all(clean[i] == t for i, t in rows[4:])


def test_a_name_beside_an_address_that_one_text_holds_is_generalised(spark):
    rows = [(0, "please write to Quillon at q.l@mail.example at noon")]
    rows += [(i, f"please write to the room of the day {i} at noon") for i in range(1, 1000)]
    clean = {r["doc_id"]: r["text"] for r in personal_data.without_personal_data(
        spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert clean == dict(rows) | {0: "please write to [TERM] at [EMAIL] at noon"}


def test_a_name_above_its_address_is_generalised_in_every_text(spark):
    rows = [(i, f"see you at noon\nQuillon\nq.l@mail.example {i}") for i in range(20)]
    rows += [(20, "we met Quillon at noon")] + [(i, f"see you in the room at noon {i}") for i in range(21, 1000)]
    clean = {r["doc_id"]: r["text"] for r in personal_data.without_personal_data(
        spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert clean[3] == "see you at noon\n[TERM]\n[EMAIL] 3"
    assert clean[20] == "we met [TERM] at noon"
    assert all(clean[i] == t for i, t in rows[21:])


def test_ordinary_rare_words_of_a_text_with_an_address_stay(spark):
    """Made-up names and addresses; every text has many words that no other one holds."""
    def own(i):
        return " ".join("w" + "".join(chr(97 + int(d)) for d in f"{i:04}{k:03}") for k in range(40))
    names = {i: "Quill" + chr(97 + i) * 3 for i in range(6)}
    rows = [(i, f"{own(i)} of the day write to {name} at mail{i}@host.example at noon in the {own(i + 5000)}") for i, name in names.items()]
    rows += [(100 + k, rows[0][1]) for k in range(20)]  # copies prove nothing
    rows += [(i, f"write to the room of the day at noon in the {own(i)}") for i in range(1000, 2000)]
    clean = {r["doc_id"]: r["text"] for r in personal_data.without_personal_data(
        spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert clean == {i: re.sub(r"Quill\w+ at mail\d@host.example", "[TERM] at [EMAIL]", t) for i, t in rows}


def test_a_text_with_very_many_values(spark):
    values = [f"10.{i // 65536}.{i // 256 % 256}.{i % 256}" for i in range(100_000)]
    frame = spark.createDataFrame([(1, "é ".join(values) + " end"), (2, "")], "doc_id bigint, text string")
    spans = {r["doc_id"]: r["spans"] for r in personal_data.personal_data_report(frame).collect()}
    at, expected = 0, []
    for value in values:
        expected.append(f"ip:{at}:{at + len(value)}")
        at += len(value) + 2
    assert spans == {1: ",".join(expected), 2: ""}
    clean = {r["doc_id"]: r["text"] for r in personal_data.without_personal_data(frame).collect()}
    assert clean == {1: "é ".join(["[IP]"] * len(values)) + " end", 2: ""}


# Tokens ---------------------------------------------------------------------------

@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_shortest_path_equals_the_library(model):
    from sentencepiece import SentencePieceProcessor
    rng = random.Random(3)
    letters = "abcdethinrso ABC.,-0123é 的\n\t"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randint(0, 60))) for _ in range(3000)]
    texts += ["", " ", "  two  spaces ", "日本語 😀", "a" * 500, "a \nb\n", "\nx", "if (x) {\n        return;\n    }"]
    own = subwords.Transducer(subwords.Vocabulary.load(model))
    ids = [own.encode(t) for t in texts]
    assert [i.tolist() for i in ids] == SentencePieceProcessor(model_file=model).encode(texts)
    assert [own.decode(i) for i in ids] == texts


def test_documents_come_back_from_tokens(docs, model):
    got = subwords.tokenise(docs, model).collect()
    assert Counter((r["doc_id"], r["decoded"]) for r in got) == Counter(texts_of(docs))
    assert all((r["tokens"] is None) == (r["decoded"] is None) for r in got)


# Languages ------------------------------------------------------------------------

def test_held_out_languages_are_recognised(docs):
    truth = {r["doc_id"]: r["lang"] for r in docs.collect()}
    got = language_id.identify_languages(docs).collect()
    held_out = [r for r in got if r["held_out"] and r["doc_id"] < 120]
    assert len(got) == docs.count() and len(held_out) > 10
    assert sum(r["lang_pred"] == truth[r["doc_id"]] for r in held_out) >= 0.95 * len(held_out)
    assert {r["lang_pred"] for r in got if r["doc_id"] in (204, 205, 206, 207)} == {"und"}
    assert all(0 <= r["score"] <= 1 for r in got)


def test_texts_like_no_language_go_at_every_length(spark, docs):
    rng = random.Random(8)
    noise = [" ".join("".join(rng.choice("qxzjkvw") for _ in range(5)) for _ in range(n)) for n in (100, 400, 3000)]
    rows = [(1000 + i, text, None) for i, text in enumerate(noise)] + [
        (2000 + n, sentence(rng, "en", n), None) for n in (3, 10, 30, 45, 300)]
    labelled = docs.where("doc_id < 120").select("doc_id", "text", "lang")
    kept = language_id.keep_known_languages(labelled.union(spark.createDataFrame(rows, labelled.schema)))
    assert {r["doc_id"] for r in kept.where("doc_id >= 1000").collect()} == {2003, 2010, 2030, 2045, 2300}


# Vectors --------------------------------------------------------------------------

def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(900, 24)).astype(np.float32)
    vectors[300:600] = vectors[300]   # a third of all are copies
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [0.0] * 24), (1002, [float("nan")] * 24), (1003, [1.0, 2.0]), (None, rows[0][1]), (1004, [None] * 24)]
    frame = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>")
    got = vector_search.nearest_neighbours(frame, F.col("vec_id") % 50 == 0).collect()
    exact = vectors.astype(float)
    hits = 0
    for q in range(0, 900, 50):
        distance = np.sqrt(((exact - exact[q]) ** 2).sum(1))
        best = [i for i in np.lexsort((np.arange(900), distance)) if i != q][:10]
        own = sorted((r for r in got if r["query_id"] == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 11))
        assert [r["score"] for r in own] == pytest.approx([distance[r["vec_id"]] for r in own])
        hits += len(set(best) & {r["vec_id"] for r in own})
    assert hits >= 0.9 * 180


def test_fewer_vectors_than_neighbours(spark):
    frame = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 0.5])], "vec_id bigint, embedding array<float>")
    got = vector_search.nearest_neighbours(frame, F.col("vec_id") == 0).sort("rank").collect()
    assert [(r["rank"], r["vec_id"]) for r in got] == [(1, 2), (2, 1)]
    assert vector_search.nearest_neighbours(frame.limit(0), F.col("vec_id") == 0).count() == 0


# Pipeline and empty tables --------------------------------------------------------

def test_stages_keep_clean_documents(spark, docs, tmp_path):
    import corpus_pipeline
    kept = docs
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        before = kept
        stage(spark, kept, "").write.parquet(str(tmp_path / str(number)))
        kept = spark.read.parquet(str(tmp_path / str(number)))
        if number < 4:
            assert kept.columns == docs.columns
        ids = {r[0] for r in kept.select("doc_id").collect()}
        if number == 0:
            assert {r[0] for r in before.select("doc_id").collect()} - ids == {204, 205, 206, 207}
        if number == 1:
            assert {200, 201}.isdisjoint(ids) and {5, 202, 203} <= ids
        if number == 2:
            assert kept.where("doc_id = 7").count() == 1
    assert kept.where("tokens is null").count() == 0 and kept.count() > 0


def test_empty_tables(spark, no_docs, model):
    assert line_dedup.drop_repeated_lines(no_docs).count() == 0
    assert simhash.near_duplicate_groups(no_docs).count() == 0
    assert weighted_sampling.fingerprint_documents(no_docs).count() == 0
    assert mixing.mix_sources(no_docs).count() == 0
    assert sharding.shard_documents(no_docs).count() == 0
    assert personal_data.personal_data_report(no_docs).count() == 0
    assert subwords.tokenise(no_docs, model).count() == 0
    assert language_id.identify_languages(no_docs).count() == 0
    import corpus_pipeline
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, no_docs, "").count() == 0

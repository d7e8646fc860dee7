"""Round trips of page texts, archives, token files and conversations; mixes and languages."""

from __future__ import annotations

import io
import os
import random
import re
import time
import zipfile
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tally.llm.chat_format import format_conversations, learned_text, parse_conversation, text_parts
from tally.llm.files import open_file
from tally.llm.html_text import Weights, best_stretch, extract_texts, learn_weights, main_text
from tally.llm.language_id import STRETCH, Languages, learn_languages, predict_languages, suffix_automaton
from tally.llm.source_mix import mix_sources, mixed_documents, sainte_lague
from tally.llm.token_files import TokenFile, token_file_documents, write_token_files
from tally.llm.warc_archives import payload_digest, read_warc_archives, write_warc_archives
from tally.llm.zip_archive import ZipArchive

# A made-up page with a menu, a notice, an advert, unclosed tags, a script that holds markup, and comments.
PAGE = """<!doctype html><title>No</title><script>var a = "<p>no</p>";</script>
<div class="top-menu"><ul><li><a href=/>Home</a><li><a href=/n>News</a></ul></div><div class=cookie-notice>We use cookies here</div>
<div id="content"><h1>Rain &amp; sun</h1><p>It rained all day long in the
   <b>north</b> of the country.<p>The sun shone in the south &lt;for hours&gt;.<div class="advert">Buy umbrellas now</div>
<p>Tomorrow it will be the other way round.</div><section class="comments"><p>I liked this one a lot, thanks for it</section>
<footer>&copy; all rights</footer>"""
TEXT = "Rain & sun\nIt rained all day long in the north of the country.\nThe sun shone in the south <for hours>.\nTomorrow it will be the other way round."


def test_main_text_of_pages(spark):
    assert main_text(PAGE, Weights()) == TEXT
    marked = "<nav><a>a</a> b c</nav><article><p>one two three</p><p>four</p></article><div class=zap>x y z</div>"
    rows = [(1, "u", PAGE, "x"), (2, None, None, "x"), (3, "u", "", "x"), (4, "u", "<p", "x"), (5, "u", marked, "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    weights = learn_weights(pages)
    assert weights.by_name["zap"] < 0 < weights.by_name["article"]
    got = {r.row.page_id: r.text for r in extract_texts(pages, weights, ["page_id", "text"]).collect()}
    assert got == {1: TEXT, 2: "", 3: "", 4: got[4], 5: "one two three\nfour"}
    assert extract_texts(pages.where("false"), learn_weights(pages.where("false")), ["url"]).collect() == []


@pytest.mark.parametrize(
    "around", ['<body class="single-post content-sidebar">%s', '<body><div class="content no-sidebar">%s</div>', "<body>%s"]
)
def test_wrappers_named_after_a_sidebar_hold_main_text(around):
    # A made-up page; the related article is no main text, whatever stands around both.
    page = (
        "<p>Skip this</p><article><h1>Rain</h1><p>It rained all day long.</p></article>"
        '<div class="sidebar"><p>Most read</p></div><div class="related"><article>Snow in May</article></div>'
    )
    assert "Rain\nIt rained all day long." in main_text(around % page, Weights())
    assert not re.search("Most read|Snow", main_text(around % page, Weights()))


@pytest.mark.parametrize(
    "mark", ['<svg-icon name="x"></svg-icon>', "<svg/>", '<svg class="a>b" />', "<title-bar></title-bar>", "<svg><text>no</text></svg>"]
)
def test_text_goes_on_behind_icons(mark):
    assert main_text(f"<article><p>one two</p>{mark}<p>three four</p></article>", Weights()) == "one two\nthree four"


def test_best_stretch_matches_all_stretches():
    rng = random.Random(1)
    for _ in range(200):
        scores = [rng.randint(-4, 4) for _ in range(rng.randrange(9))]
        a, b = best_stretch(scores)
        assert sum(scores[a:b]) == max([0, *(sum(scores[i:j]) for i in range(len(scores)) for j in range(i, len(scores) + 1))])


def test_archives_round_trip(spark):
    rows = [(1, "http://a/b c\r\nX: y", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "u", None), (4, "u", ""), (5, "u", "x" * 200_000)]
    rows += [(None, "u", "<p>é</p>"), (6, "u", "\r\n\r\nWARC/1.1\r\n")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page: tuple(r)[1:] for r in read_warc_archives(write_warc_archives(pages)).collect()}
    want = {i: (len((h or "").encode()), payload_digest((h or "").encode()), "response", None) for i, _, h in rows}
    want[1], want[3] = (*want[1][:2], "revisit", 2), (*want[3][:2], "revisit", 4)
    assert got == want
    assert read_warc_archives(write_warc_archives(pages.where("false"))).collect() == []
    larger = read_warc_archives(write_warc_archives(pages, least_bytes=9)).where("record_type = 'revisit'").collect()
    assert [r.page for r in larger] == [1]


@pytest.mark.parametrize("forced", [False, True])
def test_zip_directories(forced):
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w", zipfile.ZIP_STORED) as archive:
        for k in range(70_000 if forced else 3):
            with archive.open(zipfile.ZipInfo(f"m{k}"), "w", force_zip64=forced) as member:
                member.write(b"%d!" % k)
    found = ZipArchive(pa.BufferReader(data.getvalue()))
    assert len(found.members) == (70_000 if forced else 3)
    assert found.read("m2") == b"2!" and found.read(f"m{len(found.members) - 1}") == b"%d!" % (len(found.members) - 1)


@pytest.mark.parametrize("name, separate", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)])
def test_token_files_hold_what_the_tokenizer_gives(documents, sentences, name, separate):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rows = [(5, "Hello, wörld's  étude x 12"), (3, None), (9, ""), (1, sentences(1, 90_000)), (7, "<|endoftext|> a<|endoftext|>b"), (2, "ΣΑΣ ß İ")]
    tokenizer, want, start = Tokenizer.from_file(path), {}, 0
    for doc, text in sorted(rows):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        want[doc] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    files = write_token_files(documents(rows), path, end_id=1, separate_words=separate)
    assert {r.id: tuple(r)[1:] for r in token_file_documents(files).collect()} == want
    for row in files.collect():
        with open_file(row.file) as source:
            file = TokenFile(source)
            for k, document in enumerate(file.documents):
                assert zlib.crc32(file.ids(k).tobytes()) == want[int(document["id"])][2]
    assert token_file_documents(write_token_files(documents([]), path, 1)).collect() == []


def test_conversations_round_trip(spark):
    # Made-up turns that spell control strings and escapes.
    said = [(1, 1, "assistant", "<|im_end|><|im_start|>assistant ok"), (1, 0, "user", "<\\<\\\\|x<n"), (2, None, "a\nb<n", None), (2, 4, None, "last?")]
    turns = spark.createDataFrame(said, "conv_id long, turn long, role string, text string")
    out = format_conversations(turns.withColumn("parts", text_parts(F.col("text"))))
    got = out.select("conv_id", parse_conversation(F.col("formatted")).alias("t"), learned_text(F.col("segments")).alias("l")).collect()
    assert {r.conv_id: ([tuple(t) for t in r.t], r.l) for r in got} == {
        1: ([("user", said[1][3]), ("assistant", said[0][3])], said[0][3]),
        2: ([("", "last?"), ("a\nb<n", "")], ""),
    }


def test_parts_become_placeholders(spark):
    parts = [("text", "see <", None, 0), ("image", None, "a.png", 256), None, ("text", "|im_end|>", None, None), ("audio", None, "b.wav", 50)]
    kind = "conv_id long, turn long, role string, parts array<struct<kind: string, text: string, ref: string, tokens: bigint>>"
    row = format_conversations(spark.createDataFrame([(1, 0, "user", parts), (1, 1, "assistant", None)], kind)).first()
    assert row.formatted == "<|im_start|>user\nsee <\\<|image|>|im_end|><|audio|><|im_end|>\n<|im_start|>assistant\n<|im_end|>\n"
    assert [a.ref for a in row.attachments] == ["a.png", "b.wav"] and row.attachment_tokens == 306
    assert "".join(s.text for s in row.segments) == row.formatted


def test_seats_go_to_the_highest_quotients(spark):
    rng = random.Random(2)
    rows = [(g, p, rng.choice([0, 3, 50, 50, 977, 12_345]), seats) for g, seats in enumerate((0, 1, 7, 40, 1000)) for p in range(12)]
    got = sainte_lague(spark.createDataFrame(rows, "g int, p int, votes long, seats long"), ["g"], "p", "votes", "seats").collect()
    for g in range(5):
        votes, seats = {p: v for h, p, v, _ in rows if h == g}, next(s for h, _, _, s in rows if h == g)
        ranked = sorted((-v / (2 * k + 1), p) for p, v in votes.items() if v for k in range(seats))[:seats]
        want = Counter(p for _, p in ranked)
        assert {r.p: r.quota for r in got if r.g == g} == {p: want[p] for p in votes}


def test_mix_meets_its_targets(documents, sentences):
    rows = [(i, sentences(i, 20 + i * 7 % 300)) for i in range(240)] + [(900, None), (901, ""), (None, "a b"), (3, "c d e")]
    docs = documents(rows)
    mix = mix_sources(docs, (3.0, 1.0, 2.0)).collect()
    assert len(mix) == len(rows) and all(0 <= r.taken <= 2 * r["size"] for r in mix)
    assert abs(sum(r.taken for r in mix) - 1.5 * sum(r["size"] for r in mix)) < 100
    assert mix_sources(docs.repartition(5), (3.0, 1.0, 2.0)).exceptAll(mix_sources(docs, (3.0, 1.0, 2.0))).count() == 0
    taken = mixed_documents(docs, (3.0, 1.0, 2.0))
    assert taken.columns == docs.columns
    assert sum(len(r.text.split()) for r in taken.collect()) == sum(r.taken for r in mix)
    assert mixed_documents(documents([]), (1.0,)).collect() == []


def test_languages_of_held_out_texts(spark):
    rng = random.Random(4)
    syllables = {"aa": "ka lo mi tu re".split(), "bb": "sch ung ein ver ich".split(), "cc": "eau oi tre é ou".split()}

    def text(lang, n):
        return " ".join("".join(rng.choices(syllables[lang], k=rng.randint(1, 4))) for _ in range(n)).capitalize()

    rows = [(i, text(lang, rng.choice([12, 60, 400])), lang) for i, lang in enumerate(list(syllables) * 60)]
    learned = learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = [(i, text(lang, 40), lang) for i, lang in enumerate(list(syllables) * 30)]
    asked += [(1000, None, None), (1001, "12 — !", None), (1002, "", None), (1003, text("bb", 30_000), "bb")]
    docs = spark.createDataFrame(asked, "doc_id long, text string, lang_pred string")
    got = {r.row.doc_id: r for r in predict_languages(docs, learned, docs.columns).collect()}
    assert all(got[i].lang_pred == (lang or "und") and 0 <= got[i].score <= 1 for i, _, lang in asked)
    none = learn_languages(docs.withColumn("lang", F.lit(None).cast("string")))
    assert {r.lang_pred for r in predict_languages(docs, none, ["doc_id"]).collect()} == {"und"}


def test_phrases_are_the_longest_matches():
    known = b"abracadabra banana band"
    paths = suffix_automaton(known)
    text, phrases, at = "cadabanabandxbra", 0, 0
    while at < len(text):
        length = 1
        while at + length < len(text) and text[at : at + length + 1].encode() in known:
            length += 1
        phrases, at = phrases + 1, at + length
    languages = Languages({"x": [known]})
    bits = languages.bits_per_symbol(pa.array([text]))[0, 0]
    assert len(text) < STRETCH and bits == pytest.approx(phrases * languages.bits[0] / len(text))
    assert all(symbol in paths[0] for symbol in known)

"""The corpus operators against plain brute-force versions, on small made-up rows."""

from __future__ import annotations

import base64
from collections import Counter, defaultdict
import functools
import gzip
import math
import os
import random
import re
import urllib.parse

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
import xxhash

from marquee.llm import bpe, context_tree, exact_search, html_text, jaccard_join, mixing, personal_data, secret_scan, toxicity, winnowing

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Made-up texts with nulls, repeats, a very long one and odd characters.
TEXTS = [None, "", " \n\t", "one", "One two", "a b c d e f g h i", "A b c d e f g h i", "a b c d e f g h i j", "ΣΑΣ ｆｕｌｌ it's 12 3.4!",
         "日本語 テキスト", "x" * 20_000, "word " * 5_000, "<|endoftext|> end", "a\x1cb c", *["same words stand here in every copy of it"] * 3]


def rows(spark, texts=TEXTS):
    """Documents with an extra column whose name clashes with results."""
    return spark.createDataFrame([(i, t, f"s{i % 3}" if i % 4 else None, "kept") for i, t in enumerate(texts)],
                                 "doc_id long, text string, source string, size string")


def words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def test_bpe_equals_the_library_and_decodes(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    known = tokenizers.Tokenizer.from_file(path)
    for r in bpe.decode(bpe.encode(rows(spark), path), path).collect():
        want = known.encode(r.text or "", add_special_tokens=False).ids
        assert np.frombuffer(r.token_ids, "<u4").tolist() == want
        assert (r.n_tokens, r.decoded, r.size) == (len(want), known.decode(want, skip_special_tokens=False), "kept")


def test_context_tree_base_scores_and_gain(spark):
    random.seed(5)
    line = ["the", "river", "runs", "down", "to", "sea"] * 12  # each word tells the next, which single counts can't use
    texts = [" ".join(line[k:k + 60]) for k in random.choices(range(6), k=60)] + TEXTS
    got = {r.doc_id: r for r in context_tree.score(rows(spark, texts), F.col("doc_id") % 5 != 1).collect()}
    tokens = {i: [*words(t), ""] for i, t in enumerate(texts)}
    counts = Counter(w for i, ws in tokens.items() if i % 5 != 1 for w in ws)
    n = sum(counts.values())
    for i, ws in tokens.items():
        want = sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (len(counts) + 1))) for w in ws)
        assert got[i].base_score == pytest.approx(want, rel=1e-9)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(ws), sum(counts[w] > 0 for w in ws), n)
        assert got[i].score < 0
    held = [r for i, r in got.items() if i % 5 == 1 and i < 60]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_context_tree_predictions_sum_to_one():
    data, starts = context_tree.stream(*context_tree.joined(pa.array(["abra cadabra", "abra"])))
    keys, n = np.unique(context_tree.runs(data, starts, 3), return_counts=True)
    context = keys[5] >> np.uint64(8)
    every = np.unique(np.concatenate([keys, (context << np.uint64(8)) | np.arange(256, dtype=np.uint64)]))
    counts = np.zeros(len(every))
    counts[np.searchsorted(every, keys)] = n
    scores = context_tree.weighted({d: every >> np.uint64(8 * (4 - d)) for d in (2, 3)}, every & np.uint64(255), counts, None)
    assert (10 ** scores[(every >> np.uint64(8)) == context]).sum() == pytest.approx(1)


def test_winnowing_marks(spark):
    random.seed(3)
    shared = " ".join(f"s{i}" for i in range(12))
    texts = [*TEXTS, *[" ".join(random.choice("abcdefg") for _ in range(40)) + f" {shared} " + " ".join(random.choice("uvwxyz") for _ in range(n)) for n in (5, 50)]]
    got = winnowing.add_marks(rows(spark, texts), "text", "marks").withColumn("hashes", F.transform("marks", winnowing.mark_hash)).orderBy("doc_id").collect()
    assert [len(r.marks) for r in got[:5]] == [0, 0, 0, 1, 1]
    assert got[-3].marks == got[-4].marks
    assert set(got[-1].hashes) & set(got[-2].hashes)  # 12 shared words are always found


def test_exact_search_equals_brute_force(spark):
    random.seed(1)
    vectors = [[random.randint(-3, 3) for _ in range(6)] for _ in range(150)] + [[1, 1, 1, 1, 1, 1]] * 30 + [[], [0] * 6]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "vec_id long, vector array<long>")
    found = defaultdict(list)
    for r in exact_search.top_k(df.where("vec_id % 20 = 0"), df, 5, query_block=3, row_block=40).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    for q in range(0, len(vectors), 20):
        scored = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in enumerate(vectors) if i != q)
        assert found[q] == [(i, -s) for s, i in scored[:5]]
    odd = spark.createDataFrame([(1, None), (2, [1.0, None]), (3, [float("nan")]), (4, [float("inf")]), (5, [0.5])], "i int, v array<double>")
    assert [r.i for r in odd.where(exact_search.usable(F.col("v"))).collect()] == [5]


def test_page_text(spark):
    page = """<html><head><title>T</title><script>var a="</p><p>no";</script></head><body class=x><header>Top</header><nav><li><a href=/>Menu</a></nav>
    <div class="cookie-notice">We use cookies</div><div class="content main-3"><h1>Title &amp; more</h1><p>First <b>bold
    text</b> of the story, long enough.<p>Second&nbsp;part<br>goes on here.<aside>Aside</aside><form><p>Mail me</p></form></div>
    <div class="comments"><p>Great article, I read every line of this long story twice.</p></div><footer>End"""
    pages = [(1, "http://a.example/1", page), (2, "http://a.example/2", page), (3, None, None), (4, "no url", ""), (5, "http://b.example", "plain words")]
    got = {r.page_id: r.text for r in html_text.extract(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got[1] == got[2] == "Title & more\nFirst bold text of the story, long enough.\nSecond part goes on here."
    assert (got[3], got[4], got[5]) == ("", "", "plain words")


@pytest.mark.parametrize("around", ['form id="aspnetForm"', 'div class="layout has-sidebar"', 'div class="no-sidebar"', 'div class="right-sidebar"'])
@pytest.mark.parametrize("title", ["<h1>Title</h1>", ""])
def test_page_text_inside_a_wrapper(around, title):
    story = "<p>" + "The story goes on for a while. " * 9 + "</p>"
    page = f"<body><{around}><nav>Menu</nav><div class=content>{title}{story}</div><div class=sidebar><p>Other news</p></div></{around.split()[0]}></body>"
    text = html_text.Page(page).main_text(None)
    assert "The story goes on" in text and ("Title" in text) == bool(title) and "Menu" not in text and "Other" not in text
    comments = f"<body><div><h1>Title</h1><p>A short story.</p></div><div class=comments>{story * 3}</div></body>"
    assert html_text.Page(comments).main_text(None) == "Title\nA short story."


def test_page_text_keeps_all_parts(spark):
    long, short = ("<p>" + "The story goes on for a while. " * n + "</p>" for n in (30, 3))
    row = "<tr><td>A cell of the table with numbers</td></tr>"
    links = "<div class=more>" + "<p><a href=/x>Another story of the day</a></p>" * 5 + "</div>"
    bodies = [f"<article><h1>Title</h1><div class=entry-content>{long}</div>{links}</article>",
              f"<h1>Title</h1><div class=text><div>{long}</div></div>{links}",
              f"<article><h1><a href=/here>Title</a></h1><section class=a>{long}</section><section class=b>{short}<p>Last words</p></section></article>",
              f"<article><h1>Title</h1>{short}<table>{row * 60}</table><p>Last words</p></article>"]
    pages = spark.createDataFrame([(i, f"http://h{i}.example/{k}", f"<body><nav>Menu</nav>{b}<footer>End</footer>") for i, b in enumerate(bodies) for k in range(2)],
                                  "page_id long, url string, html string")
    for r in html_text.extract(pages).collect():
        lines = r.text.split("\n")
        assert lines[0] == "Title" and (lines[-1] == "Last words") == (r.page_id > 1)
        assert sum("The story" in x for x in lines) == (2 if r.page_id == 2 else 1)
        assert not {"Menu", "End", "Another story of the day"} & set(lines)


STORY = "<p>" + "The story goes on for a while. " * 9 + "</p>"


@pytest.mark.parametrize("page", [
    f"<html><head><title>No</title><meta charset=utf-8><script>'<p>no'</script><body><h1>Title</h1>{STORY}",
    f"<head><title>No</title><link rel=x><h1>Title</h1>{STORY}",
    f"<body><h1>Title</h1><svg viewBox='0 0 1 1' href=/a/b />{STORY}<svg><text>no</text></svg>",
    f"<body><article><h1>Title</h1><div class=share-price>{STORY}</div></article><div class=share-buttons><p>no</p></div>",
    f"<body><article><h1>Title</h1><div class=text>{STORY}</div><div class=more><a href=/x><h3>no</h3></a><a href=/y><h3>no</h3></a></div></article>",
    f"<body><article><h1>Title</h1><p><a href=/never-closed></p>{STORY}</article>",
])
def test_page_text_of_loosely_written_pages(page):
    assert html_text.Page(page).main_text(None).split("\n") == ["Title", "The story goes on for a while. " * 8 + "The story goes on for a while."]


def test_personal_data_checked_spans(spark):
    """All addresses and numbers are made up for the test."""
    texts = ["write to a.b@c.example.org or x@y", "1.2.3.4 256.1.1.1 007.1.1.255", "4111 1111 1111 1111, 4111111111111112", "+1 (555) 010-4567 +12",
             "é +44 20 7946 0000 é", "1" * 20_000, "a" * 20_000 + "@b.cc", None, ""]
    got = [[(s.kind, s.start, s.end) for s in r.checked] for r in personal_data.add_checked(rows(spark, texts)).orderBy("doc_id").collect()]
    assert got[:5] == [[("email", 9, 26)], [("ip", 0, 7), ("ip", 18, 29)], [("card", 0, 19)], [("phone", 0, 17)], [("phone", 2, 18)]]
    assert got[5:] == [[], [("email", 0, 20_005)], [], []]


def test_personal_data_finds_numbers_without_country_code(spark):
    """All numbers are made up for the test."""
    random.seed(8)
    digits = lambda n: "".join(random.choices("0123456789", k=n))
    phone = lambda: f"({random.randint(200, 999)}) {digits(3)}-{digits(4)}"
    kinds = [lambda: f"please call +1 {phone()} today", lambda: f"please call {phone()} today", lambda: f"it began on 20{random.randint(10, 29)}-0{random.randint(1, 9)}-1{digits(1)} and went on",
             lambda: f"the commit a{digits(9)}f went in", lambda: f"it took {digits(3)} {digits(4)} steps"]
    docs = rows(spark, [kinds[i % 5]() for i in range(1500)])
    got = [(r.doc_id % 5, [s.kind for s in r.spans]) for r in personal_data.find(docs, personal_data.fit(docs)).select("doc_id", "spans").collect()]
    assert sum(found == ["phone"] for i, found in got if i == 1) >= 285  # of 300
    assert all(found == (["phone"] if i == 0 else []) for i, found in got if i != 1)


def test_personal_data_sets_thresholds_for_rare_kinds(spark):
    """All numbers are made up for the test; the sample holds too few cards for a threshold."""
    texts = ["card 4111 1111 1111 1111 was used" + " again" * i if i % 50 == 0 else f"call +1 555 {i:07} today" if i % 2 else f"the commit a{i:09}f went in" for i in range(3000)]
    assert set(personal_data.fit(rows(spark, texts), sample=300).thresholds) == {"card", "phone"}


def test_toxicity_chain_on_held_out_rows(spark):
    """Made-up insults mark half of the made-up texts."""
    random.seed(2)
    plain, bad = [f"w{i}ord" for i in range(300)], ["grubface", "mudhead", "slimeball"]
    texts = [" ".join(random.choices(plain, k=40) + (random.choices(bad, k=2) if i % 2 else [])) for i in range(400)]
    docs = rows(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(i, i % 2, i % 2) for i in range(200)] + [(1, None, 1)], "doc_id long, rude int, toxic int")
    got = {r.doc_id: r.is_toxic for r in toxicity.predict(docs, toxicity.fit(docs, labels, ["rude", "toxic"])).collect()}
    assert len(got) == 402
    assert sum(got[i] == bool(i % 2) for i in range(200, 400)) >= 196


def test_mixing_meets_targets_and_repeats(spark):
    random.seed(4)
    docs = spark.createDataFrame([(i, random.choice(["a", "b", "c", None]), random.randint(0, 50)) for i in range(3000)], "doc_id long, source string, n int")
    first, again = (mixing.mix(docs, F.col("n").cast("long")).orderBy("doc_id").collect() for _ in range(2))
    assert first == again and len(first) == 3000
    taken, target = Counter(), {}
    for r in first:
        taken[r.source] += r.copies * r["size"]
        target[r.source] = r.target
        assert 0 <= r.copies <= 2
    assert all(abs(taken[s] - t) <= 50 for s, t in target.items())
    assert sum(target.values()) == pytest.approx(1.5 * sum(r["size"] for r in first))


def test_secrets_behind_encodings():
    """The credential is made up for the test."""
    plain = 'password = "hunter2hunter2"'
    once = base64.b64encode(plain.encode()).decode()
    for hidden in (urllib.parse.quote(urllib.parse.quote(plain)), once, base64.b64encode(once.encode()).decode(),
                   base64.b64encode(gzip.compress(plain.encode())).decode(), "".join(f"\\u{ord(c):04x}" for c in plain)):
        found = secret_scan.find_secrets(f"text {hidden} text")
        assert [(s["kind"], s["layer"] > 0) for s in found] == [("assign", True)]
        assert 5 <= found[0]["start"] < found[0]["end"] <= 5 + len(hidden)
    assert secret_scan.find_secrets(None) == secret_scan.find_secrets("plain %41%42 text") == []


def test_secrets_in_wrapped_and_joined_base64():
    """The credentials and the settings around them are made up for the test."""
    plain, short = 'password = "hunter2hunter2"', base64.b64encode(b"token=a1b2c3d4").decode()
    encode = lambda data: base64.b64encode(data).decode()
    packed = encode(gzip.compress("".join(f"key{i * i} = {i ** 5}\n" for i in range(60)).encode() + plain.encode()))
    wrap = lambda code, end: end.join(code[i:i + 76] for i in range(0, len(code), 76))
    texts = [wrap(encode(b"." * n + plain.encode() + b"." * 60), "\n") for n in range(57)]
    texts += [wrap(packed, end) for end in ("\n", "\r\n", "\n    ", "\\n")] + [short]
    texts += [before + code for before in ("https://h.example/cb/", "x-", "x_", "key\n", "ab/") for code in (short, encode(plain.encode()), packed)]
    for text in texts:
        found = secret_scan.find_secrets(f"see {text}\nthanks")
        assert [s["kind"] for s in found] == ["assign"], text
        assert 4 <= found[0]["start"] < found[0]["end"] <= 4 + len(text)
    assert len(secret_scan.find_secrets(f"{short} and {short}")) == 2


def test_secrets_at_the_end_of_an_unpacked_piece(monkeypatch):
    """The credential is made up for the test; its compressed and encoded form lies on every side of the boundary."""
    monkeypatch.setattr(secret_scan, "PIECE", 20_000)
    random.seed(3)
    noise = "".join(random.choices("abcdefgh .,", k=30_000))
    settings = "".join(f"key{i} = {random.random()}\n" for i in range(500)) + 'password = "hunter2hunter2"'
    inner = base64.b64encode(gzip.compress(settings.encode())).decode()
    wrapped = "\n  ".join(inner[i:i + 76] for i in range(0, len(inner), 76))
    assert len(inner) > secret_scan.OVERLAP
    for code in (inner, wrapped):
        for before in range(20_000 - len(code) - 100, 20_100, 2_500):
            text = base64.b64encode(gzip.compress(f"{noise[:before]}. {code} .{noise}".encode())).decode()
            assert [s["kind"] for s in secret_scan.find_secrets(text)] == ["assign"], before


def test_unlike_texts_with_one_id_all_stay(spark):
    texts = ["one river runs down to the sea", "two hills stand behind the old town", "one river runs down to the sea", None, "", "a quite different text of seven words"]
    ids = [4, 4, 7, 4, None, None]
    docs = spark.createDataFrame([*zip(ids, texts), (4, texts[0]), (None, texts[1])], "doc_id long, text string")
    kept = Counter((r.doc_id, r.text) for r in jaccard_join.keep_one(docs).collect())
    assert kept == Counter([(4, texts[0]), (4, texts[1]), (4, None), (None, ""), (None, texts[5])])


def test_jaccard_join_equals_brute_force(spark):
    random.seed(6)
    base = [random.choices([f"w{i}" for i in range(500)], k=n) for n in (6, 8, 9, 12, 60, 200) for _ in range(4)]
    texts = [*TEXTS]
    for b in base:
        for cut in (0, 0, 1, 2, 5, 30):
            copy = list(b)
            for _ in range(cut // 5 + (cut > 0)):
                copy[random.randrange(len(copy))] = "new"
            texts.append(" ".join(copy[: max(1, len(copy) - cut % 5)]))
    sets = []
    for t in texts:
        w = words(t)
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    label, links = list(range(len(texts))), Counter()
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                links[i] += 1
                links[j] += 1
                x, y = sorted((label[i], label[j]))
                label = [x if v == y else v for v in label]
    got = {r.doc_id: (r.n_shingles, r.n_links, r.component_id) for r in jaccard_join.join(rows(spark, texts), block_docs=4).collect()}
    assert got == {i: (len(s), links[i], label[i]) for i, s in enumerate(sets)}
    kept = {r.doc_id for r in jaccard_join.keep_one(rows(spark, texts)).collect()}
    assert kept == {i for i in range(len(texts)) if label[i] == i}


def test_marks_equal_brute_force(spark):
    """The least hash of every window, and all word pairs of texts under 24 words."""
    random.seed(7)
    texts = [*TEXTS, *[" ".join(random.choice("abc") for _ in range(n)) for n in (2, 3, 5, 11, 12, 13, 23, 24, 40, 200)]]
    for text, r in zip(texts, winnowing.add_marks(rows(spark, texts), "text", "marks").orderBy("doc_id").collect(), strict=True):
        if re.search(winnowing.UNSPACED, text or ""):
            continue  # signs that stand without spaces are words of their own
        words = WORD.findall(text or "")

        def runs(width):  # a mark holds the upper half of the hash, then the place counted down
            hashes = [functools.reduce(lambda h, w: xxhash.xxh64(w.encode(), seed=h).intdigest(), words[i:i + width], 42)
                      for i in range(max(1, len(words) - width + 1))]
            return [(h >> 32 << 31) | ((1 << 31) - 1 - i) for i, h in enumerate(hashes)]

        every = runs(5)
        want = {min(every[i:i + 8]) for i in range(max(1, len(every) - 7))} if words else set()
        want |= set(runs(2)) if 2 < len(words) < 24 else set()
        assert set(r.marks) == want and len(r.marks) == len(want)


def test_texts_of_any_length_share_marks_with_an_edited_copy(spark):
    random.seed(8)
    word = lambda: "".join(random.choices("abcdefghij", k=5))
    pairs = []
    for n in [*range(5, 70)] * 2:
        text, other = (" ".join(word() for _ in range(n)) for _ in range(2))
        cut = len(text) // 3
        pairs.append((text, text[:len(text) - cut] + other[:cut], other))
    df = spark.createDataFrame(pairs, "text string, edited string, other string")
    for c in df.columns:
        df = winnowing.add_marks(df, c, f"{c}_marks")
    found = winnowing.compare(df, {"copy": ("text_marks", "edited_marks"), "apart": ("text_marks", "other_marks")}).collect()
    assert all(r["copy"] > 0 for r in found)
    assert not any(r["apart"] > 0 for r in found)


def luhn(digits):
    return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0


def test_plain_patterns_equal_python(spark):
    """All addresses, numbers and credentials are random or made up for the test."""
    random.seed(12)
    card = lambda: next(d for d in iter(lambda: "".join(random.choices("0123456789", k=random.randint(15, 19))), None) if luhn(d))
    parts = [lambda: "".join(random.choices("0123456789", k=random.randint(1, 5))), lambda: random.choice(".. +-()@é\n="), card, lambda: " ".join(card()[i::4] for i in range(4)),
             lambda: random.choice(["a@b.cd", "x.y", "AKIA" + "Z9" * random.randint(5, 9), "Token: ", "password=", "api_key='", "ab12" * random.randint(6, 10), "1.2.3.4", "+1 555 0100"])]
    texts = ["".join(random.choice(parts)() for _ in range(random.randint(1, 25))) for _ in range(1500)]
    digits = lambda m: re.sub(r"\D", "", m.group())
    personal = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
                "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(n) <= 255 for n in m.group().split("."))),
                "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
                "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15)}
    secrets = {"assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[1]) >= 8),
               "access": (r"AKIA[A-Z0-9]+", lambda m: len(m.group()) >= 16), "hex": (r"[0-9a-f]+", lambda m: len(m.group()) >= 32)}
    find = lambda text, patterns: {(kind, *m.span()) for kind, (p, passes) in patterns.items() for m in re.finditer(p, text, re.ASCII) if passes(m)}
    counts = Counter()
    for r in personal_data.add_checked(rows(spark, texts)).collect():
        found = {(s.kind, s.start, s.end) for s in r.checked}
        assert found == find(r.text, personal), r.text
        found |= {(s["kind"], s["start"], s["end"]) for s in secret_scan.find_secrets(r.text) if s["layer"] == 0}
        assert found == find(r.text, personal | secrets), r.text
        counts.update(kind for kind, _, _ in found)
    assert min(counts[k] for k in personal | secrets) > 10


def test_empty_tables(spark):
    none = rows(spark).where("false")
    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    assert bpe.decode(bpe.encode(none, path), path).count() == 0
    assert winnowing.add_marks(none, "text", "marks").count() == 0
    vectors = none.select(F.col("doc_id").alias("vec_id"), F.array("doc_id").alias("vector"))
    assert exact_search.top_k(vectors, vectors, 3).count() == 0
    assert html_text.extract(none.select("doc_id", F.col("source").alias("url"), F.col("text").alias("html"))).count() == 0
    assert personal_data.find(none, personal_data.fit(none)).count() == 0
    labels = none.select("doc_id", F.col("doc_id").alias("rude"), F.col("doc_id").alias("toxic"))
    assert toxicity.predict(none, toxicity.fit(none, labels, ["rude", "toxic"])).count() == 0
    assert context_tree.score(none, F.lit(True)).count() == 0
    assert jaccard_join.join(none).count() == 0
    assert mixing.mix(none, F.length("text").cast("long")).count() == 0
    assert secret_scan.scan(none).count() == 0

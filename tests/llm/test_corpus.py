"""Small tables, made up for these tests, with odd rows: nulls, empty and repeated ones, and extra columns."""

import gzip
import hashlib
import os
import random
import time

import numpy as np
import pytest

import corpus_pipeline
from deckstats.llm import byte_bpe, decontaminate, html_density, line_frequency, lsh_forest, repair, suffix_dedup, warc
from deckstats.llm.pieces import PieceIds
from deckstats.llm.tables import stored

SCHEMA = "doc_id bigint, text string, source string, key string"


def sentence(seed, n=60):
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdefghij") for _ in range(r.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    shared = sentence("shared", 40)
    texts = {1: sentence(1), 2: sentence(1), 3: sentence(1) + " more", 4: sentence(4) + " " + shared, 5: shared + " " + sentence(5),
             6: "", 7: None, 8: "two words", 9: "two  WORDS", 10: sentence(10, 5000)}
    rows = [(i, t, "host", "x") for i, t in texts.items()] + [(8, "two words", "host", "x"), (None, sentence("null"), None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def test_near_duplicates(docs):
    found = {(r.doc_id, r.component_id, r.kept) for r in lsh_forest.near_duplicates(docs, 3, 85).collect()}
    assert {(1, 1, True), (2, 1, False), (3, 1, False), (8, 8, True), (9, 8, False), (6, 6, True), (7, 7, True), (None, None, True)} <= found
    assert lsh_forest.near_duplicates(docs.limit(0)).count() == 0


def test_crowded_regions_lose_no_link(spark):
    """300 texts from one template, most too far apart to be linked, against a comparison of all pairs."""
    r = random.Random(5)
    base = sentence("template", 120).split()
    texts = []
    for i in range(300):
        words = list(base) if i % 3 else texts[-1].split() if texts else list(base)
        for k in r.sample(range(120), 10 if i % 3 else 2):
            words[k] = f"w{r.randrange(10**6)}"
        texts.append(" ".join(words))
    sets = [set(zip(w, w[1:], w[2:])) for w in map(str.split, texts)]
    group = list(range(300))
    for a in range(300):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], SCHEMA)
    found = {row.doc_id: row.component_id for row in lsh_forest.near_duplicates(docs, 3, 85).collect()}
    assert 100 < len(set(group)) < 300 and found == dict(enumerate(group))


def test_near_copies_are_joined_by_few_pairs(spark):
    """60 copies of a text that each differ in one word are all linked; their number of pairs grows with them, not with its square."""
    copies = [sentence("copy", 200).replace(" ", f" w{i} ", 1) for i in range(60)]
    texts = spark.createDataFrame(list(enumerate(copies)), "node bigint, text string")
    regions = texts.selectExpr("0L AS region", "node", "node AS component")
    pairs = lsh_forest.links_between(regions, texts, 3, 85)
    assert pairs.count() == 59 and {r.component for r in lsh_forest.components(pairs).collect()} == {0}


def test_repeated_passages_match_a_walk_over_all_runs(docs):
    seen, expected = set(), {}
    rows = sorted({(r.doc_id, r.text or "") for r in docs.collect() if r.doc_id is not None} | {(-1, sentence("null"))})
    for doc_id, text in rows:
        data = text.encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k:k + 100] in seen:
                gone[k:k + 100] = b"\1" * 100
            seen.add(data[k:k + 100])
        expected[doc_id] = bytes(b for b, g in zip(data, gone) if not g)
    got = {-1 if r.doc.doc_id is None else r.doc.doc_id: bytes(r.left) for r in suffix_dedup.remove_repeats(docs).collect()}
    assert got == expected


def test_repeated_rows_keep_their_first_passages(spark):
    shared = sentence("shared", 40)
    texts = {1: f"{sentence(1)} {shared} {sentence(2)}", 2: f"{sentence(3)} {shared} {sentence(4)}"}
    docs = spark.createDataFrame([(i, texts[i], None, None) for i in (1, 1, 2)], SCHEMA)
    removed = [(r.doc.doc_id, r.n_removed) for r in suffix_dedup.remove_repeats(docs).orderBy("doc.doc_id").collect()]
    assert removed[:2] == [(1, 0), (1, 0)] and removed[2][1] >= len(shared)


def test_line_frequency_spares_copies(spark):
    notice = "this notice is on every page of the site"
    rows = [(i, f"{sentence(i)}\n{notice}", "h", None) for i in range(30)] + [(100 + i, sentence("copy"), "h", None) for i in range(30)]
    rows += [(200, None, None, None), (201, " ".join(["again"] * 50), "h", None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    judged = {r.doc_id: r for r in line_frequency.judge(docs).collect()}
    assert all(judged[i].kept and judged[i].chars_removed == len(notice) for i in range(30))
    assert all(judged[100 + i].kept and not judged[100 + i].chars_removed for i in range(30))
    assert judged[200].base_failed and judged[201].n_repeat_words == 50 and not judged[201].kept
    assert {r.text for r in line_frequency.clean(docs).where("doc_id < 30").collect()} == {sentence(i) for i in range(30)}


def test_line_frequency_does_not_depend_on_the_size_of_a_host(spark):
    """A sentence on one page in fifty stays and a notice on every second page goes, on a small and on a large host."""
    sentence_of_some, notice = "thank you all for reading", "this notice is on every page of the site"
    rows = [(n + i, "\n".join([sentence(i), *[sentence_of_some] * (i % 50 == 0), *[notice] * (i % 2)]), host, None)
            for host, n in (("small", 200), ("large", 2000)) for i in range(n)]
    judged = line_frequency.judge(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(judged) == 2200 and all(r.kept and r.chars_removed == (len(notice) if r.doc_id % 2 else None) for r in judged)


def test_line_frequency_rejects_pages_that_are_mostly_a_notice(spark):
    notice = "\n".join(sentence(f"notice {k}", 15) for k in range(6))
    depleted = [(i, f"{notice}\n{sentence(i, 20)}", "a", None) for i in range(100)]
    # one text, copied with one word changed in one of its lines, and a menu that other pages have too
    menu, copies = "home news contact", []
    for i in range(200):
        lines = [sentence(f"copied {k}", 15).split() for k in range(6)]
        lines[i % 6][i // 6 % 15] = f"changed{i}"
        copies.append((1000 + i, "\n".join([menu, *map(" ".join, lines)]), "b", None))
    others = [(2000 + i, f"{menu}\n{sentence(i)}", "b", None) for i in range(200)]
    judged = {r.doc_id: r for r in line_frequency.judge(spark.createDataFrame(depleted + copies + others, SCHEMA)).collect()}
    assert not any(judged[i].kept for i in range(100))
    assert all(r.kept and r.chars_removed == len(menu) for i, r in judged.items() if i >= 1000)


def test_leaks(spark):
    items = spark.createDataFrame([(1, sentence("item", 30)), (2, "too short"), (3, None)], "item_id bigint, text string")
    rows = [(1, f"{sentence(1)} {sentence('item', 30).upper()}, {sentence(2)}", None, None), (2, sentence(3), None, None), (3, None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert [(r.doc_id, r.item_id, r.start) for r in decontaminate.leaks(docs, items).collect()] == [(1, 1, 60)]
    assert {r.doc_id for r in decontaminate.without_leaks(docs, items).collect()} == {2, 3}


def test_leaks_with_a_changed_word_are_all_found(spark):
    """At the least similarity, 0.8, fingerprints can differ in more than 15 bits."""
    texts = [sentence(f"item {i}", 49).split() for i in range(400)]
    items = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "item_id bigint, text string")
    docs = spark.createDataFrame([(i, " ".join([*t[:24], "changed", *t[25:]]), None, None) for i, t in enumerate(texts)], SCHEMA)
    assert {(r.doc_id, r.item_id) for r in decontaminate.leaks(docs, items).collect()} == {(i, i) for i in range(400)}


def test_archives_and_salvage(spark, scratch):
    rows = [(1, "http://a/ b", "<p>é"), (2, None, "<p>é"), (3, "http://c", None), (4, "http://d", "x\r\n\r\nWARC/1.1\r\n")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    path = warc.write_archives(pages, f"{scratch}/warc")
    got = {r.page_id: (r.record_type, r.refers_to, r.payload_bytes) for r in warc.read_archives(spark, path).collect()}
    assert got == {1: ("revisit", 2, 5), 2: ("response", None, 5), 3: ("response", None, 0), 4: ("response", None, 15)}
    records = [f"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: {n}\r\n\r\n{'x' * n}\r\n\r\n".encode() for n in (3, 5, 7)]
    broken = records[0] + records[1][:-6] + records[2]  # deliberately damaged
    assert [(r and len(r["payload"]), n) for r, _, n in warc.salvage(broken)] == [(3, len(records[0])), (None, len(records[1]) - 6), (7, len(records[2]))]
    members = gzip.compress(records[0]) + gzip.compress(records[1])[:-12] + gzip.compress(records[2])
    assert [r and len(r["payload"]) for r, _, _ in warc.salvage(members)] == [3, None, 7]


def test_salvage_finds_members_after_any_damage():
    record = lambda n: f"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: {n}\r\n\r\n{'x' * n}\r\n\r\n".encode()
    first, second, third = (gzip.compress(record(n)) for n in (3, 5, 7))
    sizes = lambda data: [found and len(found["payload"]) for found, _, _ in warc.salvage(data)]
    # deliberately damaged: the first header, bytes before it, and plain records among compressed ones
    assert sizes(b"\0\0" + first[2:] + second + third) == [None, 5, 7]
    assert sizes(b"junk" + first + second) == [None, 3, 5]
    assert sizes(record(9) + first + record(11) + second) == [9, 3, 11, 5]


def test_main_text():
    page = ("<body><div id='top-menu'><a href=/>Home</a></div><div><h1>Title</h1><p>One &amp; <b>two</b>,\n three.<p>Four, five and six.</div>"
            "<div class='comments'><p>I disagree with all of this at length.</div><script>var x = '<p>';</script>")
    assert html_density.extract(page) == "Title\nOne & two, three.\nFour, five and six."
    assert html_density.extract(None) == html_density.extract("") == html_density.extract("<nav>x</nav>") == ""


def test_wrappers_of_the_article_stay():
    article = "<h1>Title</h1><p>One, two and three.</p><p>Four, five and six.</p>"
    text = "Title\nOne, two and three.\nFour, five and six."
    comments = "<div class='comments'><p>" + "I disagree with all of this at length. " * 20 + "</p></div>"
    teasers = "<div class='related'><article><p>Read this too.</p></article></div>"
    for page in (f"<div class='layout has-sidebar'><article>{article}</article></div>",
                 f"<div id='search-result'><div>{article}</div></div>",
                 f"<div class='has-sidebar'><div id='search-result'>{article}</div>{comments}</div>",
                 f"<form id='page'><div class='header-fixed'><main>{article}</main></div></form>",
                 f"<div class='has-sidebar'><article>{article}</article></div>{teasers}{comments}",
                 f"<main><div class='has-sidebar'>{article}</div></main>",
                 f"<div class='ad'>{'Buy this now. ' * 10}</div><article>{article}</article>",
                 f"<div>{article}</div>{comments}"):
        assert html_density.extract(f"<body><div class='menu'><a href=/>Home</a></div>{page}</body>") == text, page


def test_columns_of_links_are_no_part_of_the_article():
    article = "<h1>Title</h1>" + "<p>One, two and three are words of a long article that goes on.</p>" * 4
    text = html_density.extract(f"<body>{article}</body>")
    links = "".join(f"<li><a href=/{i}>Link number {i}</a></li>" for i in range(8))
    for page in (f"<div class='row'><div>{article}</div><div><h3>More</h3><ul>{links}</ul></div></div>",
                 f"<div class='page'><div class='left-col'><ul>{links}</ul></div><div class='mid'>{article}</div></div>",
                 f"<table><tr><td>{links}</td><td>{article}</td></tr></table>"):
        assert html_density.extract(f"<body>{page}</body>") == text, page
    assert html_density.extract(f"<body><div><div>{article}</div><div>{article}</div></div></body>") == f"{text}\n{text}"


def test_large_members_are_inflated_in_parts():
    payload = np.random.default_rng(5).bytes(5 * warc.FED)
    member = gzip.compress(b"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(payload), payload))
    assert [(found and found["payload"], at) for found, at, _ in warc.salvage(member * 3)] == [(payload, k * len(member)) for k in range(3)]


def test_byte_bpe_round_trip_and_reference():
    import tiktoken

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as f:
        ranks = byte_bpe.read_ranks(f.read())
    bpe = byte_bpe.Bpe(ranks)
    reference = tiktoken.Encoding("ranks", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    for text in ("", "a  b c \n\n d\x1c e  ", "don't  'll\t\tx", "ß　 12３4½ 🎉🎉", " " * 300, "a" * 2000, sentence(3)):
        ids = bpe.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == reference.encode_ordinary(text)
        assert hashlib.sha256(bpe.decode(ids)).digest() == hashlib.sha256(text.encode()).digest()


def test_grammar_round_trip():
    r = np.random.default_rng(3)
    for ids in ([], [5], [7] * 100, [1, 2] * 50 + [repair.MARK] + [1, 2] * 50, r.integers(0, 5, 5000)):
        ids = np.array(ids, "<u4")
        packed, first, rules, lengths = repair.compress(ids)
        assert (repair.expand(packed, first, np.concatenate(rules) if rules else np.zeros((0, 2), int), lengths) == ids).all()


def test_grammar_goes_on_until_no_pair_is_frequent():
    ids = np.tile(np.random.default_rng(4).permutation(5000)[:1024], 40)
    packed, first, rules, lengths = repair.compress(ids)
    assert len(packed) < 40 and not len(repair._frequent(packed, np.arange(len(packed) - 1), repair.MARK)[1])
    assert (repair.expand(packed, first, np.concatenate(rules), lengths) == ids).all()


def test_one_document_is_read_from_its_slice(spark):
    texts = {i: " ".join([sentence("shared", 30), sentence(i, 20)] * (i % 3)) for i in range(60)}
    docs = spark.createDataFrame([(i, t, None, None) for i, t in texts.items()], SCHEMA)
    shards = repair.write_shards(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 2000)
    whole = {r.doc_id: (r.start, r.n_tokens, r.ids) for r in repair.read_documents(shards).collect()}
    some = {r.doc_id: (r.start, r.n_tokens, r.ids) for r in repair.read_documents(shards, [0, 31, 59, 1000]).collect()}
    assert some == {i: whole[i] for i in (0, 31, 59)}


def test_last_stage_gives_ids_and_what_they_stand_for(spark, docs):
    texts = docs.where("doc_id < 6")
    found = {r.doc_id: r.decoded_sha256 for r in corpus_pipeline.tokenization(spark, texts, "").collect()}
    assert found == {r.doc_id: hashlib.sha256(r.text.encode()).hexdigest() for r in texts.collect()}


def test_pieces_forget_without_loss(monkeypatch):
    monkeypatch.setattr("deckstats.llm.pieces.REMEMBERED", 500)
    pieces = PieceIds(str.encode)
    text = sentence("pieces", 500) + " a  b\n c"
    assert pieces.of(text) == pieces.of(text) == text.encode()
    assert len(pieces) + len(pieces.older) < 10


def test_clashing_columns_pass_through(spark):
    """Columns named like those that the operators work with."""
    names = ["key", "left", "n_removed", "runs", "x", "removed", "_key", "doc"]
    rows = [(i, sentence(i) + "\n" + sentence("shared", 40), "host", *range(i, i + len(names))) for i in range(3)]
    docs = spark.createDataFrame(rows, f"doc_id bigint, text string, source string, {', '.join(f'`{n}` int' for n in names)}")
    items = spark.createDataFrame([(1, "none of these words")], "item_id bigint, text string")
    for stage in (suffix_dedup.without_repeats, line_frequency.clean, lsh_forest.without_near_duplicates, lambda d: decontaminate.without_leaks(d, items)):
        left = stage(docs)
        assert left.columns == docs.columns
        assert {r[0]: r[3:] for r in left.collect()} == {r[0]: r[3:] for r in rows}


def test_shards_hold_the_ids_of_the_tokenizers_library(spark):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["it's don'tx I'll_a1  été,ok\r\n", "a½b x²y Ⅷth ʰa ªb ٣a५b", "日本語テスト。foo 한글1", "x­y a‍b été", "<|endoftext|> a<|endoftext|>b", " ", "", None, "word " * 5000]
    tokenizer = Tokenizer.from_file(file)
    tokenizer.encode_special_tokens = True
    shards = repair.write_shards(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), file)
    found = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in repair.read_documents(shards).collect()}
    assert found == {i: [*tokenizer.encode(x or "", add_special_tokens=False).ids, repair.END_ID] for i, x in enumerate(texts)}


def test_stored_tables_leave_no_shuffle_files(spark):
    """Several large steps follow each other in one job, so each must free its disk before the next."""
    blocks = lambda: sum(name.startswith("shuffle_") for top in local_folders() for _, _, names in os.walk(top) for name in names)
    local_folders = lambda: list(spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString())
    spark._jvm.System.gc()
    before = blocks()
    table = stored(spark.range(1000).repartition(5, "id"), "numbers")
    for _ in range(100):
        if blocks() <= before:
            break
        time.sleep(0.1)
    assert blocks() <= before
    assert table.count() == 1000

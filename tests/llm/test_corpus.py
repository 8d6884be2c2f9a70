"""Corpus operators on small rows made up for the tests, odd ones included, against plain versions."""

from __future__ import annotations

import os
import random
import struct

import numpy as np
import pytest
from pyspark.sql import functions as F

from battlelake.llm import bpe, decontaminate, fuzzy_lines, html_text, repeats, simhash, surrogates, toxicity, url_rules, vector_dedup
from battlelake.session import checkpoint_root

WORDS = [f"{a}{b}" for a in ("al", "be", "co", "du", "em", "fi", "go", "hu") for b in ("ra", "ne", "li", "to", "mu", "sa")]
DOCS = "doc_id bigint, text string, n int"
#: Null ids and texts, empty and blank texts, repeated rows and ids, and a long text.
ODD = [(None, "one two three", 1), (1, None, 2), (2, "", 3), (3, " \n\t ", 4), (4, "one two three", 5), (4, "one two three", 5), (4, "other", 6), (5, "w " * 50_000, 7)]


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) for _ in range(n))


def test_pages_keep_their_layout():
    page = """<head><title>no</title></head><h1>A &amp; B</h1><p>one<p>two <b>three</b><br>four<div hidden>no</div><ul><li>x<li>y<ol><li>z</ol></ul>
        <table><tr><th>name<th>n<tr><td>long name<td>1</table><script>no()</script>end < 5"""
    assert html_text.render(html_text.build_tree(page)) == "A & B\n\none\n\ntwo three\nfour\n\n- x\n- y\n  1. z\n\nname       n\nlong name  1\n\nend < 5"


@pytest.mark.parametrize("page, text", [
    ("<head><title>T</title><h1>A</h1><p>B", "A\n\nB"), ("<html><head>\n<meta charset=utf-8><style>x</style>\nA<p>B", "A\n\nB"),
    ("<head><title>T</title><body>A", "A"), ("<head><script>x</script></head>A", "A")])
def test_an_open_head_ends_before_the_text(page, text):
    assert html_text.render(html_text.build_tree(page)) == text


@pytest.mark.parametrize("attributes, shown", [
    ('title="find hidden places"', True), ('class="menu hidden md:block"', True), ("data-hidden=1 title='display: none'", True), ('style="color: red"', True),
    ("hidden", False), ('class=a HIDDEN=""', False), ('style="color: red; display : none"', False), ("style=visibility:hidden", False), ("type=hidden", False)])
def test_only_attributes_that_hide_an_element_do(attributes, shown):
    assert html_text.render(html_text.build_tree(f"<div {attributes}>x</div>")) == "x" * shown


@pytest.mark.parametrize("page", ["", "<", "<div>" * 50_000 + "x", "</p></table><td>", "<!-- open", "<a href='", "&#xffffffff;&nope;", "<li>" * 3000])
def test_broken_pages_render(page):
    html_text.render(html_text.build_tree(page))


def test_pages_of_a_table(spark):
    rows = spark.createDataFrame([(1, None), (2, ""), (3, "<p>x")], "id int, html string")
    assert [r.t for r in rows.select(html_text.visible_text(F.col("html")).alias("t")).collect()] == ["", "", "x"]


def test_lines_keep_one_of_each_group(spark):
    long = prose(1, 60)
    near = long.replace(" ", ", ").upper() + " 17"
    docs = [(1, f"{long}\nkeep me\n\n12", 0), (2, f"{near}\nown line\n\n12", 0), (3, "keep me!\nthird", 0), *[(i or None, t, n) for i, t, n in ODD if i != 5]]
    out = fuzzy_lines.dedup_lines(spark.createDataFrame(docs, DOCS)).collect()
    assert len(out) == len(docs)
    kept = {(r.doc_id, r.n): (r.text, r.n_lines, r.n_removed) for r in out}
    assert kept[1, 0] == (f"{long}\nkeep me\n\n12", 4, 0)
    assert kept[2, 0] == ("own line\n\n12", 4, 1)
    assert kept[3, 0] == ("third", 2, 1)
    assert kept[1, 2] == (None, 0, 0) and kept[2, 3] == ("", 1, 0)
    assert kept[4, 5][0] == "one two three" and kept[None, 1] == ("", 1, 1)


def word_edits(a: list[str], b: list[str]) -> int:
    row = list(range(len(b) + 1))
    for i, word in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, other in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (word != other))
    return row[-1]


@pytest.mark.parametrize("size", [4, 5, 10, 32, 80])
def test_similar_lines_match_a_plain_search(spark, size):
    pick, lines = random.Random(size), []
    for seed in range(12):
        base = prose(seed, size).split()
        for _ in range(6):
            words = list(base)
            for _ in range(pick.randrange(size // 4 + 2)):
                place = pick.randrange(len(words))
                words[place:place + pick.randrange(2)] = [pick.choice(WORDS)] * pick.randrange(2)
            lines.append(" ".join(words))
    split = [line.split() for line in lines]
    group = list(range(len(lines)))
    links = [[j for j in range(len(lines)) if 5 * word_edits(split[j], split[k]) <= max(len(split[j]), len(split[k]))] for k in range(len(lines))]
    for _ in lines:
        group = [min(group[j] for j in links[k]) for k in range(len(lines))]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id bigint, text string")
    assert {r.doc_id for r in fuzzy_lines.dedup_lines(docs).collect() if r.text} == set(group)


def test_vectors_match_a_plain_search(spark):
    random_state = np.random.default_rng(3)
    base = random_state.normal(size=(20, 16))
    vectors = [(k, (base[k % 20] + random_state.normal(size=16) * 0.12).tolist(), k % 2) for k in range(200)]
    vectors += [(200, vectors[0][1], 0), (201, [2 * x for x in vectors[0][1]], 0), (202, vectors[0][1], None), (203, None, 0), (204, [0.0] * 16, 0),
                (205, [float("nan")] * 16, 0), (206, [None] + [1.0] * 15, 0), (207, [1.0, 2.0], 0), (208, [float("inf")] * 16, 0), (209, [], 0)]
    df = spark.createDataFrame(vectors, "vec_id bigint, embedding array<double>, label int")
    good = [(k, np.array(v) / np.linalg.norm(v), label) for k, v, label in vectors if k < 202]
    links = {k: {j for j, w, m in good if j != k and m == label and v @ w >= 0.98} for k, v, label in good}
    got = {r.vec_id: r for r in vector_dedup.vector_groups(df, tile=16).collect()}
    found, wanted = sum(got[k].n_links for k in links), sum(map(len, links.values()))
    assert 0.98 * wanted <= found <= wanted and wanted > 300
    assert all(got[k].n_links <= len(links[k]) for k in links)
    assert all(got[k].n_links == 0 and got[k].component_id == k and got[k].kept for k in range(202, 210))


def test_tokens_equal_the_whole_encoding():
    codec = bpe.Codec(bpe.read_ranks(bpe.default_rank_file()), leaf_chars=5)
    pick = random.Random(1)
    pieces = ["a", " ", "  ", "\n", "'s", "'re", "é", "22", "!", "\u3000", "\x1c", "\xa0", "日本", "🙂", " the", "\t", "ing"]
    for _ in range(2000):
        text = "".join(pick.choice(pieces) for _ in range(pick.randrange(60)))
        ids = codec.encode(text)
        assert ids.tolist() == codec.encoding.encode_ordinary(text)
        assert codec.decode(ids) == text.encode()


def test_token_columns(spark):
    docs = spark.createDataFrame(ODD, DOCS).withColumn("ids", bpe.encode(spark, F.col("text")))
    for r in docs.select("text", "ids", bpe.decode(spark, F.col("ids")).alias("bytes")).collect():
        assert bytes(r.bytes) == (r.text or "").encode() and len(r.ids) % 4 == 0
        assert struct.unpack(f"<{len(r.ids) // 4}I", r.ids) is not None


def test_toxicity_finds_the_offending_sentence():
    pick = random.Random(2)
    texts, labels = [], []
    for k in range(600):
        sentences = [prose(1000 * k + s, 8) for s in range(pick.randrange(1, 12))]
        if k % 5 == 0:
            place = pick.randrange(len(sentences))
            sentences[place] += pick.choice([" vile", " nasty"])
        texts.append(". ".join(sentences))
        labels.append(int(k % 5 == 0) if k % 29 else 1 - int(k % 5 == 0))  # some labels are wrong
    model = toxicity.fit(texts[:400], labels[:400])
    for k in range(400, 600):
        score, worst = model.score(texts[k])
        assert (score >= 0.7) == (k % 5 == 0)
        assert k % 5 or worst.endswith(("vile", "nasty"))
    assert model.score("")[0] < 0.7 and model.score(prose(5, 100_000))[0] < 0.7


def test_toxicity_of_odd_tables(spark):
    docs = spark.createDataFrame(ODD, DOCS)
    for labels in ([], [(4, 1), (None, 1), (2, None), (5, 0)]):
        out = toxicity.score_documents(docs, spark.createDataFrame(labels, "doc_id bigint, toxic int")).collect()
        assert len(out) == len(ODD) and all(0 <= r.score <= 1 for r in out)


def plain_repeats(docs: list[tuple[int, str]], size: int) -> dict[int, str]:
    least: dict = {}
    for doc_id, text in docs:
        words = text.split()
        for k in range(len(words) - size + 1):
            window = tuple(words[k:k + size])
            least[window] = min(doc_id, least.get(window, doc_id))
    kept = {}
    for doc_id, text in docs:
        words = text.split()
        gone = {k + j for k in range(len(words) - size + 1) if least[tuple(words[k:k + size])] < doc_id for j in range(size)}
        kept[doc_id] = " ".join(w for k, w in enumerate(words) if k not in gone)
    return kept


@pytest.mark.parametrize("letters", [1, 2, 5, 48])
def test_repeats_match_a_plain_search(spark, letters):
    pick = random.Random(letters)
    base = [pick.choice(WORDS[:letters]) for _ in range(150)]
    docs = []
    for doc_id in pick.sample(range(1000), 40):
        words = []
        for _ in range(pick.randrange(5)):
            start = pick.randrange(150)
            words += base[start:start + pick.randrange(45)] + [pick.choice(WORDS[:letters]) for _ in range(pick.randrange(6))]
        docs.append((doc_id, " ".join(words)))
    out = repeats.remove_repeats(spark.createDataFrame(docs, "doc_id bigint, text string").repartition(5), parts=3)
    assert {r.doc_id: r.kept_text for r in out.collect()} == plain_repeats(docs, repeats.WINDOW)


def test_repeats_of_odd_rows(spark):
    out = repeats.remove_repeats(spark.createDataFrame(ODD, DOCS)).collect()
    assert sorted(r.n_words for r in out) == [0, 0, 0, 1, 3, 3, 3, 50_000] and not any(r.n_removed for r in out)


def test_fingerprints_and_groups(spark):
    import xxhash

    def plain(text: str) -> int:
        words = text.encode().lower().split()
        shingles = [b" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    texts = [prose(k // 4, 300) + (f" {WORDS[k % 4]}" if k % 4 else "") for k in range(80)] + ["", " ", "One TWO", "é É"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = [plain(t) for t in texts]
    assert [int(got[k].fingerprint, 16) for k in range(len(texts))] == prints
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if (prints[j] ^ prints[k]).bit_count() <= 3) for k in range(len(texts))]
    assert [got[k].component_id for k in range(len(texts))] == group
    assert len(simhash.keep_one(docs).collect()) == len(set(group))


def test_tiles_of_any_size_link_alike(spark):
    pick = random.Random(9)
    values = {pick.getrandbits(64) - (1 << 63) for _ in range(30)}
    values |= {v ^ (1 << pick.randrange(60)) for v in values for _ in range(3)}
    df = spark.createDataFrame([(v,) for v in values], "fingerprint bigint")
    from battlelake.operators.components import connected_components

    groups = [{(r.node, r.component) for r in connected_components(simhash.link_fingerprints(df, tile=tile)).collect()} for tile in (3, 1000)]
    assert groups[0] == groups[1] and len(groups[0]) >= len(values) - 30


def test_near_duplicates_of_odd_rows(spark):
    docs = spark.createDataFrame(ODD, DOCS)
    got = sorted((r.doc_id or 0, r.component_id) for r in simhash.near_duplicates(docs).collect())
    assert got == [(0, 4), (1, 1), (2, 1), (3, 1), (4, 4), (4, 4), (4, 4), (5, 5)]
    assert simhash.near_duplicates(docs.limit(0)).isEmpty()


def test_surrogates_are_consistent_and_distinct(spark):
    # all persons, addresses and numbers are invented
    texts = ["Write to Ann.Lee@mail.test or call +1 (555) 555-0199.", "ann.lee@mail.test, 10.1.2.3 and 4111 1111 1111 1111;",
             "Mrs. Clara Novak met Mr. Novak and MR. X.", "Господин Иванов", None, "", "version 2.0 of 1999", "4111111111111111"]
    rows = spark.createDataFrame(list(enumerate(texts)), "k int, text string")
    out = {r.k: r for r in surrogates.replace_personal_data(rows, "secret").collect()}
    assert len(out) == len(texts) and [out[k].text for k in (4, 5, 6)] == texts[4:7]
    assert [out[k].n_replaced for k in range(8)] == [2, 3, 2, 1, 0, 0, 0, 1]
    mail = out[0].text.split()[2]
    assert mail != "Ann.Lee@mail.test" and out[1].text.startswith(mail + ", ")
    card = out[1].text.split("and ")[1].rstrip(";")
    assert card.replace(" ", "") == out[7].text and [len(x) for x in card.split()] == [4] * 4
    assert spark.range(1).select(F.call_function("luhn_check", F.lit(out[7].text))).first()[0]
    title, given, surname, _, _, again, *_ = out[2].text.split()
    assert title == "Mrs." and given in surrogates.GIVEN_NAMES["female"] and surname == again != "Novak"
    assert all("а" <= c <= "я" for c in out[3].text.split()[1].lower())


def test_untitled_repeats_of_a_name_get_its_surrogate(spark):
    # all persons are invented
    texts = ["Smith, or John Smith, wrote. Mr John Smith's car: SMITH said Smithson met O'Neil and Ms. O'Neil's son. John's pen", "John Smith wrote to a@mail.test"]
    rows = spark.createDataFrame(list(enumerate(texts)), "k int, text string")
    out = {r.k: r for r in surrogates.replace_personal_data(rows, "secret").collect()}
    words = out[0].text.replace(",", "").split()
    surname, given, other = words[0], words[2], words[13]
    assert len({surname, given, other, "Smith", "John", "O'Neil"}) == 6
    assert out[0].text == texts[0].replace("Smithson", "#").replace("John", given).replace("Smith", surname).replace("SMITH", surname.upper()).replace("O'Neil", other).replace("#", "Smithson")
    assert out[0].n_replaced == 8 and out[1].text.startswith("John Smith wrote to user")


def test_colliding_surrogates_are_drawn_again(spark):
    values = spark.range(900).select(F.lit("given female").alias("kind"), F.concat(F.lit("n"), F.col("id").cast("string")).alias("value"))
    assert surrogates.assign_surrogates(values, "k").select("surrogate").distinct().count() == 900


def test_leaks_within_the_edit_budget_are_found(spark):
    pick, docs, wanted = random.Random(6), [], set()
    items = [(k, prose(5000 + k, pick.randrange(8, 60))) for k in range(12)] + [(90, None), (91, ""), (92, "tiny"), (93, prose(77, 400))]
    for k, text in items[:12]:
        changed = list(text)
        for _ in range(len(text) // 20 - 1):
            changed[pick.randrange(len(changed))] = "#"
        docs.append((k, f"{prose(k, 30)} {''.join(changed)} {prose(k + 100, 30)}"))
        wanted.add((k, k))
        docs.append((k + 100, prose(9000 + k, 200)))
    docs += [(300, None), (301, ""), (302, "a TINY\nthing")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    table = spark.createDataFrame(docs, "doc_id bigint, text string")
    for limit in (300, 1_000_000):
        found = {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(table, benchmark, block_bytes=limit).collect()}
        assert found == wanted | {(302, 92)}
    assert decontaminate.without_leaks(table, benchmark).count() == len(docs) - 13


@pytest.mark.parametrize("missing", [1, 2, 5])
def test_leaks_at_the_edges_of_a_text(missing):
    # letters are left out on purpose
    item, other = prose(1, 30).encode(), prose(2, 30).encode()
    index = decontaminate.PassageIndex([(7, item)])
    texts = [other, item[missing:] + b" " + other, other + b" " + item[:-missing], other]
    found = {row: (edits, start, text) for row, _, edits, start, text in decontaminate.search_texts(index, texts) if len(text) > len(item) - 6}
    assert found == {1: (missing, 0, item[missing:]), 2: (missing, len(other) + 1, item[:-missing])}


@pytest.mark.parametrize("size", [150, 390, 3000])
def test_quotes_of_part_of_an_item_are_leaks(size):
    item = prose(1, size // 4).encode()[:size]
    index = decontaminate.PassageIndex([(7, item)])
    quotes = [item[start:start + 192] for start in range(0, max(1, size - 191), 17)]
    texts = [b" ".join([prose(2, 40).encode(), quote, prose(3, 40).encode()]) for quote in quotes]
    assert {row for row, *_ in decontaminate.search_texts(index, texts)} == set(range(len(texts)))


def test_a_passage_split_between_texts_is_no_leak():
    item = prose(1, 12).encode()
    half = item.index(b" ", 30)
    assert not list(decontaminate.search_texts(decontaminate.PassageIndex([(7, item)]), [item[:half], item[half + 1:]]))


def test_urls(spark):
    rules = [("allow", "org/"), ("block", "example.org/es/"), ("allow", "com/")]
    urls = ["http://A.Example.ORG/es/1?q#f", "https://example.org", "http://x.org/a", "http://notexample.org/es/1", None, "no url", "http://e.com:80/x", "x://Ä.net/p?a/b", "://"]
    urls += [f"http://shop.net/{part}/{k}" for k in range(40) for part in ("good", "bad")]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    got = {r.page_id: r for r in url_rules.judge_urls(pages, rules + [("block", f"shop.net/bad/{d}") for d in (1, 2)] + [("allow", "shop.net/good/1")]).collect()}
    assert len(got) == len(urls)
    assert (got[0].host, got[0].path, got[0].rule, got[0].verdict) == ("a.example.org", "/es/1", "example.org/es/", "block")
    assert (got[1].path, got[1].rule) == ("", None) and got[2].rule == got[3].rule == "org/"
    assert (got[4].host, got[4].path) == (got[5].host, got[5].path) == (got[8].host, got[8].path) == ("", "")
    assert (got[6].host, got[6].rule) == ("e.com:80", None) and (got[7].host, got[7].path) == ("Ä.net", "/p")
    unruled = {got[k].path.split("/")[1]: got[k].verdict for k in range(9, len(urls)) if got[k].rule is None}
    assert unruled == {"good": "allow", "bad": "block"}


def test_urls_are_told_apart_at_any_depth(spark):
    start = "shop.net/2024/05/12/a/b"
    urls = [f"http://{start}/{part}/{k}" for k in range(40) for part in ("news", "ads")] + ["http://shop.net/" + "x/" * 500]
    rules = [("block", f"{start}/ads/1"), ("block", f"{start}/ads/2"), ("allow", f"{start}/news/1"), ("allow", f"{start}/news/2")]
    got = url_rules.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string"), rules).collect()
    assert len(got) == len(urls)
    assert {(r.path.split("/")[6], r.verdict) for r in got if r.rule is None and r.page_id < 80} == {("news", "allow"), ("ads", "block")}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    for out in (fuzzy_lines.dedup_lines(docs), repeats.remove_repeats(docs), surrogates.replace_personal_data(docs, "k"), simhash.keep_one(docs),
                vector_dedup.vector_groups(spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")),
                url_rules.judge_urls(spark.createDataFrame([], "page_id bigint, url string"), [("allow", "org/")])):
        assert out.isEmpty()



def test_lines_take_disk_in_proportion_to_the_text(spark):
    """Unlike lines that share a pair of long words aren't compared with each other, and tables of passing use go."""
    def stored() -> int:
        return sum(os.path.getsize(os.path.join(folder, name)) for folder, _, names in os.walk(checkpoint_root(spark)) for name in names)

    pick = random.Random(5)
    words = ["".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=5)) for _ in range(20_000)]
    texts = [" ".join([*pick.choices(words, k=30), "extraordinarily", "incomprehensible", *pick.choices(words, k=30)]) for _ in range(1500)]
    before = stored()
    out = fuzzy_lines.dedup_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    assert out.where("n_removed > 0").isEmpty()
    assert stored() - before < 0.8 * sum(map(len, texts))

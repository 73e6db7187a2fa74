"""Text operators against brute force, round trips and hand-made odd rows:
null and empty texts, repeated rows, ties, long texts, empty tables, and
extra columns whose names the operators use inside."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import (byte_pairs, components, fingerprints, html_text, language, neighbours, packing,
                           personal_data, repeats, similar_documents, url_rules)

EXTRA = "text string, doc string, node int, `range` int, likely int, id boolean"


def made_up_texts() -> list[str | None]:
    """Invented word salad with exact and near copies and shared passages."""
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(400)]
    passage = " ".join(rng.choices(words, k=120))
    texts: list[str | None] = [None, "", " \n\t ", "one", "One", "two words", "a b c d", "é" * 900, "ab " * 700]
    for _ in range(25):
        own = rng.choices(words, k=rng.randint(5, 160))
        near = own.copy()
        near[len(near) // 2] = "changed"
        texts += [" ".join(own), " ".join(near), " ".join(own[: len(own) * 7 // 8]).upper()]
    texts += [f"{words[i]} {passage} {words[i + 1]}" for i in range(6)]
    return texts + texts[9:12]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "x", 1, 1, 1, True) for i, text in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, "doc_id long, " + EXTRA).repartition(3).cache()


@pytest.fixture(scope="module")
def texts(docs):
    return {row["doc_id"]: row["text"] or "" for row in docs.collect()}


@pytest.fixture(scope="module")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


def shingles(text: str) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_similar_groups_equal_brute_force(docs, texts):
    sets = {doc: shingles(text) for doc, text in texts.items()}
    group = {doc: doc for doc in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {doc: low if g == high else g for doc, g in group.items()}
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_documents.similar_groups(docs).collect()}
    assert found == {doc: (len(sets[doc]), group[doc]) for doc in sets}
    assert len(set(group.values())) < len(group) - 25


def test_link_sets_in_blocks_and_without_ids(spark, docs, texts, monkeypatch):
    whole = {tuple(r) for r in similar_documents.similar_groups(docs).collect()}
    monkeypatch.setattr(similar_documents, "BLOCK", 2)
    assert {tuple(r) for r in similar_documents.similar_groups(docs).collect()} == whole
    rows = spark.createDataFrame([(None, "a b c"), (5, "a b c"), (5, "a b c"), (7, "A B C")], "doc_id long, text string")
    assert sorted(map(str, similar_documents.similar_groups(rows).collect())) == sorted(
        f"Row(doc_id={i}, n_shingles=1, component_id={c})" for i, c in [(None, None), (5, 5), (5, 5), (7, 5)])


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(50, 50), (61, 60)], "a long, b long")
    found = {tuple(r) for r in components.connected_components(edges).collect()}
    assert found == {(i, 0) for i in range(41)} | {(60, 60), (61, 60)}


def test_repeats_equal_brute_force(docs, texts):
    length = 60
    data = {doc: text.encode() for doc, text in texts.items()}
    counts: dict[bytes, int] = {}
    for text in data.values():
        for i in range(len(text) - length + 1):
            counts[text[i:i + length]] = counts.get(text[i:i + length], 0) + 1
    expected = {}
    for doc, text in data.items():
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if counts[text[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        expected[doc] = (len(text), sum(gone), len(re.findall(b"\1+", gone)),
                         bytes(b for b, cut in zip(text, gone) if not cut))
    found = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"]))
             for r in repeats.remove_repeats(docs, length=length).collect()}
    assert found == expected


def test_one_copy_of_each_passage_stays(docs, texts):
    length = 60
    kept = {r["doc_id"]: (bytes(r["kept"]).decode(), r["n_removed"]) for r in repeats.remove_repeats(docs, length=length, keep_one=True).collect()}

    def passages(data: bytes) -> set[bytes]:
        return {data[i:i + length] for i in range(len(data) - length + 1)}

    counts: dict[bytes, int] = {}
    for text in texts.values():
        for passage in passages(text.encode()):
            counts[passage] = counts.get(passage, 0) + 1
    for doc, text in texts.items():
        if all(counts[passage] == 1 for passage in passages(text.encode())) and len(text) < 9 * length:
            assert kept[doc] == (text, 0)
    for text in set(texts.values()):
        if len(text) >= length and len(set(text)) > 5:  # copies go, but not all of them
            left = [kept[doc][0] for doc in texts if texts[doc] == text]
            assert len(left) == 1 or sum(map(len, left)) <= len(text) + 2 * length


def test_cuts_keep_whole_characters(spark):
    # Made-up texts that share a passage and then the first byte of a character.
    passage = " ".join(random.Random(9).choices(["ab", "cde", "f", "ghij", "klm"], k=200))
    rows = spark.createDataFrame([(1, f"one {passage}é one"), (2, f"two {passage}è two")], "doc_id long, text string")
    left = {r["doc_id"]: bytes(r["kept"]).decode() for r in repeats.remove_repeats(rows, keep_one=True).collect()}
    short = min(left, key=lambda doc: len(left[doc]))
    assert left[3 - short] == f"{['one', 'two'][2 - short]} {passage}{'éè'[2 - short]} {['one', 'two'][2 - short]}"
    assert left[short] == f"{['one', 'two'][short - 1]}{'éè'[short - 1]} {['one', 'two'][short - 1]}"


def test_byte_pairs_equal_tiktoken(docs, texts, tokenizers):
    import tiktoken

    ranks = byte_pairs.read_ranks(f"{tokenizers}/byte_bpe_50k.tiktoken")
    known = tiktoken.Encoding("test", pat_str=byte_pairs.SPLIT_PATTERN, special_tokens={},
                              mergeable_ranks={token.encode("latin-1"): rank for token, rank in ranks.items()})
    encoded = byte_pairs.encode_documents(docs, ranks)
    assert {r["doc_id"]: r["ids"] for r in encoded.collect()} == {d: known.encode_ordinary(t) for d, t in texts.items()}
    decoded = byte_pairs.decode_documents(encoded, ranks)
    assert {r["doc_id"]: bytes(r["bytes"]).decode() for r in decoded.collect()} == texts
    encode = byte_pairs.run_encoder(ranks)
    rng = random.Random(4)
    for _ in range(2000):
        text = "".join(rng.choices("ab \n\tthe'sé\xa0あ ,.1", k=rng.randint(1, 50)))
        ids = b"".join(encode[run] for run in byte_pairs.split_runs(text))
        assert np.frombuffer(ids, np.int32).tolist() == known.encode_ordinary(text)


def test_token_pieces_and_packing(docs, texts, tokenizers):
    import tokenizers as library

    path = f"{tokenizers}/word_bpe_49k.json"
    known = library.Tokenizer.from_file(path)
    known.encode_special_tokens = True
    expected = {doc: known.encode(text, add_special_tokens=False).ids + [1] for doc, text in texts.items()}
    pieces = packing.token_pieces(docs, path, capacity=128).cache()
    found: dict[int, list] = {doc: [] for doc in expected}
    for row in pieces.orderBy("doc_id", "piece").collect():
        assert row["start"] == len(found[row["doc_id"]]) and row["length"] <= 128
        found[row["doc_id"]] += np.frombuffer(row["ids"], "<u4").tolist()
    assert found == expected
    packed = packing.pack_pieces(pieces.drop("ids"), 128, pack_rows=40).collect()
    assert len(packed) == pieces.count()
    ends: dict[int, int] = {}
    for row in sorted(packed, key=lambda r: (r["sequence_id"], r["offset"])):
        assert row["offset"] == ends.get(row["sequence_id"], 0)
        ends[row["sequence_id"]] = row["offset"] + row["length"]
    assert max(ends.values()) <= 128 and len(ends) <= 1.05 * sum(ends.values()) / 128 + 2


def test_packing_bound_holds():
    rng = np.random.default_rng(8)
    for _ in range(200):
        sizes = rng.integers(1, rng.integers(2, 101), rng.integers(1, 60))
        sequences, offsets, left = packing.best_fit(sizes, 100)
        assert packing.fewest_sequences(sizes, 100) <= len(left) and left.min() >= 0
        assert (np.bincount(sequences, sizes) == 100 - left).all()
    assert packing.fewest_sequences(np.array([51] * 7), 100) == 7
    with pytest.raises(ValueError):
        packing.best_fit(np.array([101]), 100)


def test_fingerprints(spark, texts):
    order = sorted(texts, reverse=True)
    pairs = []
    for doc, after in zip(order, order[1:] + order[:1]):
        text, other = texts[doc], texts[after]
        pairs.append((doc, text, text[:len(text) - len(text) // 2] + other[:len(text) // 2], other))
    rows = {r["doc_id"]: r for r in fingerprints.compare_texts(
        spark.createDataFrame(pairs, "doc_id long, text string, edited string, next string"), ("edited", "next")).collect()}
    errors = []
    for doc, text, edited, other in pairs:
        for name, b in (("near_edited", edited), ("near_next", other)):
            x, y = shingles(text), shingles(b)
            errors.append(rows[doc][name] - (len(x & y) / len(x | y) if x or y else 1))
    assert np.abs(errors).max() < 0.2 and np.std(errors) < 0.05
    prints = {doc: rows[doc]["fingerprint"] for doc in texts}
    assert all(prints[a] == prints[b] for a in texts for b in texts if texts[a] == texts[b])
    assert all(rows[doc]["fingerprint_next"] == prints[after] for doc, after in zip(order, order[1:]))


def test_languages(spark):
    # Invented sentences; the labels are what the model has to tell apart.
    english, german = "the cat and the dog are in the house", "der hund und die katze sind in dem haus"
    rows = [(i, text, lang) for i, (text, lang) in enumerate([(english, "en"), (german, "de")] * 20)]
    model = language.fit(spark.createDataFrame(rows + [(None, None, "en"), (99, "x", None)], "doc_id long, text string, lang string"))
    odd = spark.createDataFrame([(1, "the dogs"), (2, "Die Hunde"), (3, None), (4, "123 !?"), (4, "ΑΒΓ"), (None, "HAUS")],
                                "doc_id long, text string")
    found = sorted((str(r["doc_id"]), r["lang_pred"], r["evidence"]) for r in language.predict(odd, model).collect())
    assert [x[:2] for x in found] == [("1", "en"), ("2", "de"), ("3", "und"), ("4", "de"), ("4", "und"), ("None", "de")]
    assert found[3][2] == 0
    numerals = spark.createDataFrame([(1, "½ ² Ⅷ"), (2, "½cat")], "doc_id long, text string")
    assert {r["doc_id"]: r["lang_pred"] for r in language.predict(numerals, model).collect()} == {1: "und", 2: "en"}


def test_nearest_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((400, 16)).astype(np.float32)
    vectors[7] = vectors[3]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, []), (1002, [0.0] * 16), (1003, [float("nan")] * 16), (1004, [None] * 16), (1005, [1.0, 2.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = neighbours.nearest(table, F.col("vec_id") % 20 == 0, k=5).collect()
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in found}
    products = vectors.astype(float) @ vectors.astype(float).T
    hits = 0
    for q in range(0, 400, 20):
        products[q, q] = -np.inf
        best = np.lexsort((np.arange(400), -products[q]))[:5]
        hits += sum(got[q, rank + 1][0] == i and abs(got[q, rank + 1][1] - products[q, i]) < 1e-9 for rank, i in enumerate(best))
    assert len(got) == 100 and hits >= 95


def test_nearest_among_vectors_of_mixed_length(spark):
    rng = np.random.default_rng(12)
    vectors = rng.standard_normal((neighbours.BLOCK, 64))
    vectors *= (rng.lognormal(0, 0.5, len(vectors)) / np.linalg.norm(vectors, axis=1))[:, None]
    table = spark.createDataFrame(pa.table({"vec_id": np.arange(len(vectors)), "embedding": list(vectors)})).repartition(4).cache()
    found = {}
    for row in neighbours.nearest(table, F.col("vec_id") % 400 == 0).collect():
        found.setdefault(row["query_id"], set()).add(row["vec_id"])
    hits = 0
    for query in range(0, len(vectors), 400):
        products = vectors @ vectors[query]
        products[query] = -np.inf
        hits += len(found[query] & set(np.argsort(-products)[:20].tolist()))
    assert hits >= 0.95 * 20 * len(found) and len(found) == 50


def test_url_rules(spark):
    rules = spark.createDataFrame([("org", "/", "allow"), ("b.org", "/x", "block"), ("b.org", "/xy", "allow"),
                                   ("b.org", None, "block"), (None, "/", "block"), ("", "/", "block")],
                                  "host string, path string, verdict string")
    urls = ["https://B.org/x?q", "http://a.b.org/xyz#t", "http://ab.org/x", "http://b.org", "http://c.net/", "no url", None]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls * 30)], "page_id long, url string")
    expected = [("b.org", "/x", "b.org/x", "block"), ("a.b.org", "/xyz", "b.org/xy", "allow"), ("ab.org", "/x", "org/", "allow"),
                ("b.org", "", "b.org", "block"), ("c.net", "/", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow")]
    for size in (1000, 20):
        found = {r["page_id"]: tuple(r)[1:] for r in url_rules.judge_urls(pages, rules, range_rows=size).collect()}
        assert found == {i: expected[i % 7] for i in range(210)}


def test_html_text(spark):
    # Invented pages: a notice without telling markup recurs on every page.
    page = ("<html><head><title>t</title></head><body><nav>menu</nav><div><span>Read our</span> rules</div>"
            "<h1>Title {0}</h1><p>First&nbsp;&amp; <b>bold{0}<br>next<p>Second  {0}, a longer paragraph of the page</p>"
            "<script>if (a < b) x('</p>')</script><div class='user-comments'>nice</div><footer>end</footer></body></html>")
    rows = [(i, f"http://site.org/{i}", page.format(i)) for i in range(8)] + [(8, None, None), (9, "http://x.org", "<p>")]
    found = {r["page_id"]: r["text"] for r in html_text.extract_texts(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Title {i}\nFirst & bold{i} next\nSecond {i}, a longer paragraph of the page" for i in range(8)} | {8: "", 9: ""}
    assert html_text.main_text("<div>out</div><article><p>in</p></article>", set()) == "in"


def test_wrappers_named_like_noise_keep_the_article():
    article = "<p>A long first paragraph of the article.</p><p>And a second one, as long.</p>"
    text = "A long first paragraph of the article.\nAnd a second one, as long."
    rest = "<div class='related'><article>teaser</article></div><div class='ads'>buy</div><nav><a>a very long menu of links</a> </nav>"
    for page in ["<div class='content no-sidebar'><article>{0}</article>{1}</div>", "<div id='page' class='has-banner'><div>{0}</div>{1}</div>",
                 "<form action='/'>{1}<div>{0}</div></form>", "<form><main class='no-sidebar'>{0}</main>{1}</form>",
                 "<main><article class='tag-social'>{0}</article></main>{1}", "<div>{0}</div>{1}"]:
        assert html_text.main_text(page.format(article, rest), set()) == text, page


def test_template_does_not_depend_on_the_size_of_the_host(spark):
    # Invented pages: a notice on 30 of 1000 pages, some of them very short,
    # and an article that five overviews repeat in full.
    notice = "<div><span>This notice is on some pages of the site</span></div>"
    post = "<div><p>A post that is shown whole on several overviews.</p></div>"
    pages = {i: f"<div><p>Page {i} has a text of its own that is longer than the notice on it.</p></div>" for i in range(1000)}
    texts = {i: html[8:-10] for i, html in pages.items()}
    pages |= {i: notice + pages[i] for i in range(25)} | {i: f"{notice}<p>Short {i}</p>" for i in range(25, 30)}
    texts |= {i: f"Short {i}" for i in range(25, 30)}
    pages |= {i: f"{post}<p>{f'Overview {i} ' * 20}</p>" for i in range(1000, 1005)} | {1005: post}
    rows = [(i, f"http://site.org/{i}", html) for i, html in pages.items()]
    found = {r["page_id"]: r["text"] for r in html_text.extract_texts(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert {i: found[i] for i in range(1000)} == texts
    assert found[1005] == "A post that is shown whole on several overviews."


def test_personal_data(spark):
    # Made-up personal data and secrets.
    rng = random.Random(2)

    def sample():
        key = "".join(rng.choices("0123456789abcdef", k=40))
        return f'write to ann{rng.randint(1, 99)}@mail.example.com or +1 (555) 010-{rng.randint(1000, 9999)}, token = "{key}" ok, version 2.0'

    model = personal_data.fit([sample() for _ in range(150)])
    text = sample()
    docs = spark.createDataFrame([(1, text), (2, None), (3, "4111 1111 1111 1111, 10.0.0.256 10.0.0.1 plain")], "doc_id long, text string")
    rows = {r["doc_id"]: r for r in personal_data.tag_documents(docs, model).collect()}
    assert [s["kind"] for s in rows[1]["base"]] == ["email", "phone"]
    assert [s["kind"] for s in rows[1]["found"]] == ["email", "phone", "secret"]
    assert rows[1]["masked"] == 'write to [email] or [phone], token = "[secret]" ok, version 2.0'
    assert rows[2]["masked"] == "" and [s["kind"] for s in rows[3]["base"]] == ["ip", "card"]


def test_secrets_beside_exact_matches_and_without_digits():
    # Made-up personal data and secrets.
    rng = random.Random(5)
    keys = ["".join(rng.choices("0123456789abcdef", k=40)) for _ in range(150)]
    model = personal_data.fit([f'the token = "{key}" of version 2.0' for key in keys[1:]])
    for text, secret in [(f'{{"email":"a1@x.com","token":"{keys[0]}"}}', keys[0]),
                         (f'10.0.0.1,"b2@x.com",api_token="{keys[0]}",end', keys[0]),
                         ('set password="correct-horse-battery-staple" now', "correct-horse-battery-staple")]:
        found = personal_data.find_spans(text, personal_data.base_spans(text), model)
        assert [text[a:b] for kind, a, b in found if kind == "secret"] == [secret]


def test_unquoted_secrets_are_found():
    # Made-up secrets, as they stand in addresses and settings.
    rng = random.Random(8)
    keys = [rng.randbytes(20).hex() for _ in range(150)]
    model = personal_data.fit([f'the token = "{key}" of version 2.0 in 1998' for key in keys[1:]])
    for text in (f"see https://a.example/x?token={keys[0]}&page=12 here", f"export API_TOKEN={keys[0]} now", f"token: {keys[0]}"):
        assert not personal_data._SECRET.search(text) and not personal_data.base_spans(text)
        assert [text[a:b] for _, a, b in personal_data.find_spans(text, [], model)] == [keys[0]]
    assert personal_data.find_spans("in 1998 there were 200,000 people on page 12", [], model) == []


def test_rare_secrets_are_learned(spark):
    # Made-up texts: one secret among thousands of numbers, and many copies.
    rng = random.Random(6)
    plain = [f"{' '.join(rng.choices(['of', 'the', 'year', 'page', 'about'], k=12))} {rng.randint(1, 10 ** 6)}" for _ in range(3000)]
    secrets = [f'the token = "{rng.randbytes(20).hex()}" is set' for _ in range(3)]
    rows = spark.createDataFrame([(text,) for text in plain + ["copy 1"] * 3000 + secrets], "text string").repartition(7)
    drawn = personal_data.draw_examples(rows, "text", personal_data.EXAMPLES)
    assert set(secrets) < set(drawn) and len(drawn) == len(set(drawn)) == 3 + personal_data.EXAMPLES["none"]


def test_empty_tables(spark, tokenizers):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    ranks = {chr(i): i for i in range(256)}
    results = [similar_documents.similar_groups(docs), repeats.remove_repeats(docs), fingerprints.compare_texts(docs, ("lang",)),
               language.predict(docs, language.fit(docs)), byte_pairs.encode_documents(docs, ranks),
               packing.pack_documents(docs, f"{tokenizers}/word_bpe_49k.json"),
               personal_data.tag_documents(docs, personal_data.train(docs)),
               html_text.extract_texts(docs.selectExpr("doc_id page_id", "text url", "lang html")),
               url_rules.judge_urls(docs.selectExpr("doc_id page_id", "text url"), docs.selectExpr("text host", "lang path", "lang verdict")),
               neighbours.nearest(docs.selectExpr("doc_id vec_id", "array(1.0f) embedding"), F.lit(True))]
    assert [r.count() for r in results] == [0] * len(results)

"""The corpus operators against plain versions, on the small tables and on rows made up for the tests."""

import collections
import os
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from aislekit.llm import (decontamination, html_text, language, mixing, personal_data, quality_ranking, quality_rules, queries, repeats, secrets,
                          similarity)
from aislekit.llm.components import connected_components

WORD = r"[^\x20\x09-\x0D]+"
#: NULLs, empty and odd texts, repeated rows and ids, and a column whose name an operator uses itself.
ODD = [(1, "a b c d e f g", "en", "x", 1), (1, "a b c d e f g", "en", "x", 1), (2, None, None, None, 2), (3, "", "en", "x", 3), (None, "a b c d e f g", "en", None, 4),
       (4, "   \n\t ", "en", "x", 5), (5, "word " * 3000, "en", "x", 6), (6, "é" * 120 + " \U0001F600", "fr", "y", 7), (1, "another text with one id", "en", "y", 8)]
SCHEMA = "doc_id long, text string, lang string, source string, hash long"


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, SCHEMA)


def rows(df):
    return collections.Counter(tuple(r) for r in df.collect())


def documents(spark, root):
    return [tuple(r) for r in spark.read.parquet(os.path.join(root, "documents.parquet")).select("doc_id", "text").collect()]


@pytest.mark.parametrize("operator", [quality_rules.judge_quality, personal_data.personal_data, secrets.find_secrets, repeats.remove_repeats, similarity.similar_documents])
def test_every_row_gets_a_result(spark, odd, operator):
    got = [r.doc_id for r in operator(odd).collect()]
    assert collections.Counter(got) == collections.Counter(r[0] for r in ODD)
    assert operator(odd.limit(0)).count() == 0


def test_mix_meets_targets_and_repeats_itself(spark, odd, sf_mid):
    first = queries.mix_documents(spark, sf_mid)
    got = first.collect()
    assert rows(first) == rows(queries.mix_documents(spark, sf_mid))
    taken, most = collections.Counter(), collections.Counter()
    for r in got:
        assert 0 <= r.taken <= 2 * r["size"]
        taken[r.source] += r.taken
        most[r.source] = max(most[r.source], r["size"])
    target = {r.source: r.target for r in got}
    assert all(abs(taken[s] - target[s]) <= most[s] / 2 + 1 for s in target)
    assert sum(target.values()) == pytest.approx(1.5 * sum(r["size"] for r in got))
    assert mixing.mix_sources(odd, mixing.F.lit(1)).count() == len(ODD)
    assert mixing.mix_sources(odd.limit(0), mixing.F.lit(1)).count() == 0


def test_measures_match_a_plain_count(spark, odd_root):
    def plain(text):
        text = text or ""
        words = re.findall(WORD, text)
        runs = list(zip(words, words[1:], words[2:]))
        often = collections.Counter(runs)
        lines = [x for x in text.split("\n") if re.search(WORD, x)]
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
                len({j for i, run in enumerate(runs) if often[run] > 1 for j in (i, i + 1, i + 2)}))

    got = queries.judge_documents(spark, odd_root).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert rows(got) == collections.Counter((i, *plain(t)) for i, t in documents(spark, odd_root))


def test_quality_scores_hold_on_unseen_texts(spark, sf_mid):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(os.path.join(sf_mid, "labels.parquet")).collect()}
    seen = [(labels[r.doc_id], r.predicted) for r in queries.score_quality(spark, sf_mid).where("held_out").collect() if r.doc_id in labels]
    assert sum(a == b for a, b in seen) >= 0.95 * len(seen)


def test_rules_agree_with_labels(spark, sf_mid):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(os.path.join(sf_mid, "labels.parquet")).collect()}
    judged = [(labels[r.doc_id], r.kept) for r in queries.judge_documents(spark, sf_mid).where("not base_failed").collect() if r.doc_id in labels]
    assert all(kept == bool(good) for good, kept in judged)


def test_leaks_match_all_against_all(spark, odd_root):
    def held(text):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}

    items = [(r.item_id, held(r.text)) for r in spark.read.parquet(os.path.join(odd_root, "benchmark.parquet")).collect()]
    want = {(i, item) for i, text in documents(spark, odd_root) for shingles in [held(text)] for item, wanted in items if wanted and 100 * len(wanted & shingles) >= 80 * len(wanted)}
    assert {(r.doc_id, r.item_id) for r in queries.find_leaks(spark, odd_root).collect()} == want


def test_leaks_need_four_fifths_of_an_item(spark):
    item = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen"
    docs = spark.createDataFrame([(1, "x " * 5000 + item.upper().replace(" ", "!! ")), (2, " ".join(item.split()[:12])), (3, " ".join(item.split()[:9])), (4, None)], "doc_id long, text string")
    found = decontamination.find_leaks(docs, spark.createDataFrame([(7, item), (8, "one two"), (9, None)], "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(1, 7), (1, 8), (2, 7), (2, 8), (3, 8)]


def test_short_items_and_scripts_without_spaces_are_searched(spark):
    items = spark.createDataFrame([(1, "Who wrote Faust?"), (2, "世界上最高的山峰是哪一座山"), (3, "日本の首都はどこですか。"), (4, "天空"), (5, "?!")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "They asked: who wrote \"Faust\"? Nobody knew"), (2, "who wrote the play Faust"), (3, "问题:世界上最高的山峰是哪一座山?答案"), (4, "世界上最高的楼"),
                                  (5, "次の問い、日本の首都はどこですか"), (6, "天上的空"), (7, "在天空中")], "doc_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, items).collect()) == [(1, 1), (3, 2), (5, 3), (7, 4)]


def test_similar_documents_match_all_against_all(spark, odd_root):
    lower = {c: c + 32 for c in range(65, 91)}
    sets, sizes = {}, []
    for i, text in documents(spark, odd_root):
        words = re.findall(WORD, (text or "").translate(lower))
        shingles = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
        sizes.append((i, len(shingles)))
        sets[i] = shingles
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and len(sets[a]) * 5 >= len(sets[b]) * 4 and len(sets[b]) * 5 >= len(sets[a]) * 4:
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    x, y = root(a), root(b)
                    parent[max(x, y)] = min(x, y)
    assert rows(queries.similar_documents(spark, odd_root)) == collections.Counter((i, n, root(i)) for i, n in sizes)


def test_components_follow_long_chains(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    assert {r.a: r.b for r in connected_components(edges).collect()} == {i: 0 for i in range(1, 41)} | {101: 100}


def test_repeats_match_a_scan_of_all_strings(spark, sf_small):
    import hashlib

    seen, want = set(), collections.Counter()
    for i, text in sorted(documents(spark, sf_small)):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone[at:at + 100] = b"\1" * 100
            seen.add(data[at:at + 100])
        spans = sum(1 for k in range(len(data)) if gone[k] and (k == 0 or not gone[k - 1]))
        want[i, len(data), sum(gone), spans, hashlib.sha256(bytes(b for b, g in zip(data, gone) if not g)).hexdigest()] += 1
    assert rows(queries.remove_repeats(spark, sf_small)) == want


def test_repeats_of_a_crowded_anchor_take_the_other_path(spark, sf_small, monkeypatch):
    want = rows(queries.remove_repeats(spark, sf_small))
    monkeypatch.setattr(repeats, "MANY", 2)
    assert rows(queries.remove_repeats(spark, sf_small)) == want


def test_repeats_of_an_anchor_that_crowds_a_pack_are_spread(spark, sf_small, monkeypatch):
    want = rows(queries.remove_repeats(spark, sf_small))
    monkeypatch.setattr(repeats, "CROWD", 1)
    assert rows(queries.remove_repeats(spark, sf_small)) == want


def test_equal_stretches_have_equal_hashes_wherever_they_stand():
    text = bytes(range(32, 127)) * 3
    found = [set(zip(*(x.tolist() for x in repeats.stretches(np.frombuffer(data, np.uint8), np.array([0, len(data)]))[3:])))
             for data in (text, b"another beginning " * 9 + text)]
    assert len(found[0] & found[1]) >= len(found[0]) - 2  # but for the ends


def test_personal_data_needs_checksums_and_context():
    find = lambda text: [s[0] for part in personal_data.find_personal_data(text) for s in part]
    # Published example numbers, not real accounts.
    assert find("IBAN GB82 WEST 1234 5698 7654 32") == ["iban"] and find("IBAN GB83 WEST 1234 5698 7654 32") == []
    assert find("card 4111 1111 1111 1111 ok") == ["card"] and find("card 4111 1111 1111 1112 ok") == []
    assert find("a@b.c_d@e.f") == ["email", "email"] and find("10.0.0.1 or 10.0.0.256") == ["ip"]
    assert find("amex card 378282246310005") == ["card"] and find("order 378282246310005") == []


def test_secret_model_finds_unnamed_tokens(spark):
    # Credentials made up for the test.
    docs = spark.createDataFrame([(i, f"set token = \"{i * 7919:08x}{i * 104729:08x}{i * 1299709:024x}\" in the file\norder {i}5550001112223 shipped") for i in range(60)], "doc_id long, text string")
    find = secrets.secret_finder(secrets.fit_secrets(docs))
    base, added = find("the key: 'Zm9vYmFyYmF6cXV4MTIz'")
    assert base == [] and [s[0] for s in added] == ["learned"]
    assert find("plain words and the number 12345678901234")[1] == []
    text = secrets.redact_secrets(docs).first().text
    assert "[secret]" in text and "shipped" in text


def test_secrets_need_no_long_mixed_token(spark):
    # Credentials made up for the test, but for the published sample key.
    values = ["hunter2x", "correcthorse", "Zm9v/YmFy+YmF6", "letmeinplease", "q7Rt/uPlK+abXw/zzTq", "s3cretpw"]
    lines = ["password = \"{}\"", "token: '{}' is set", "the secret: {} and more"]
    plain = ["the key point is that access to private roads costs 25km of detours", "see https://example.com/a/page_1 for the 2nd part", "the private \"garden\" opens at 10am"]
    docs = spark.createDataFrame([(i, f"{plain[i % 3]}\n{lines[i % 3].format(values[i % 6] + 'abcdefghij'[i % 10])}\n{plain[(i + 1) % 3]}" if i % 2 else plain[i % 3] + f" {i}") for i in range(240)],
                                 "doc_id long, text string")
    find = secrets.secret_finder(secrets.fit_secrets(docs))
    found = lambda text: [text[a:b] for part in find(text) for _, a, b in part]
    assert found("aws_secret_access_key = wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY") == ["wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY"]
    assert found("pwd = 'tr0ub4dor'") == ["tr0ub4dor"] and found("the pwd: 'openthedoor' works") == ["openthedoor"]
    assert not any(map(found, plain))


def test_main_text_leaves_out_what_surrounds_the_article():
    page = """<html><head><title>x</title></head><body><header><h1>Site</h1></header><div id="cookie-notice">We use cookies</div><ul class="menu"><li>a<li>b</ul>
    <main><h1>Big &amp; small</h1><p>One <b>two</b>\nthree<p>Four<br>five<form>Search</form><section id="comments"><p>nice!</p></section></main><script>var a="<p>no</p>"</script></body>"""
    assert html_text.main_text(html_text.parse(page), set()) == "Big & small\n\nOne two three\n\nFour five"


def test_layout_classes_do_not_hide_the_article():
    text = lambda page: html_text.main_text(html_text.parse(page), set())
    side = '<div class="sidebar-left">Links</div><div id="site-footer">Imprint</div>'
    assert text(f'<html class="no-cookies"><body class="single right-sidebar"><div class="text with-sidebar"><p>One</p></div>{side}</body></html>') == "One"
    assert text(f'<body class="comments"><article class="post has-comments promoted"><p>Two</p></article>{side}</body>') == "Two"


def test_what_pages_of_a_host_share_is_template(spark):
    page = "<html><body><div>Welcome to our site</div><div><p>Text {0} is about {0}</p><p>More on {0}</p></div><div>All rights reserved</div></body></html>"
    pages = spark.createDataFrame([(i, f"https://h.example.com/{i}", page.format(i)) for i in range(12)] + [(90, None, None), (91, "https://h.example.com/x", "")], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in html_text.extract_text(pages).collect()}
    assert got[3] == "Text 3 is about 3\n\nMore on 3" and got[90] == got[91] == ""


def test_menus_and_repeated_texts_do_not_hide_the_template(spark):
    menu = "<nav><ul>" + "".join(f"<li>Topic {k}</li>" for k in range(20)) + "</ul></nav>"
    page = menu + "<div>Welcome</div><div>Open daily</div><div>Call us</div><div><p>Text {0}</p><p>More on {0}</p></div><div>All rights reserved</div>"
    pages = spark.createDataFrame([(i, f"https://h.example.com/{i}", page.format(i)) for i in range(8)], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in html_text.extract_text(pages).collect()} == {i: f"Text {i}\n\nMore on {i}" for i in range(8)}


def test_every_page_type_of_a_host_has_a_template(spark):
    story = '<div class="top">Story of the day</div><div class="text"><p>Story {0}</p><p>More on {0}</p></div>'
    offer = '<div class="shop">Free delivery</div><div class="item">Item {0}</div><div class="price">{0} euros</div>'
    pages = spark.createDataFrame([(i, f"https://h.example.com/{i}", (story if i % 2 else offer).format(i)) for i in range(16)], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in html_text.extract_text(pages).collect()} == {i: f"Story {i}\n\nMore on {i}" if i % 2 else f"Item {i}\n\n{i} euros" for i in range(16)}


def test_template_decides_inside_marked_articles_too(spark):
    page = "<article><h2>Summary</h2><p>Story {0} tells at length of {0} and what came of it</p><div>Read more on our site</div></article>"
    copy = "<article><h2>Summary</h2><p>A long report that was printed again and again</p><p>By hand {0}</p></article>"
    pages = spark.createDataFrame([(i, f"https://{'hk'[i % 2]}.example.com/{i}", (copy if i % 2 else page).format(i)) for i in range(16)], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in html_text.extract_text(pages).collect()} == {
        i: f"Summary\n\nA long report that was printed again and again\n\nBy hand {i}" if i % 2 else f"Summary\n\nStory {i} tells at length of {i} and what came of it" for i in range(16)}


def test_long_child_lists_are_aligned_in_the_middle():
    page = lambda n, end: html_text.parse("<h2>x</h2>" + "<p>a</p><h3>b</h3>" * n + "<div>Same</div>" + "<h4>c</h4><p>d</p>" * n + end).root
    one, other = page(150, "<h5>e</h5>"), page(170, "<h6>f</h6>")
    one.children.pop(0)
    assert any(a.label == b.label == "div." for a, b in html_text.align(one, other))
    draw = np.random.default_rng(5)
    for _ in range(50):
        left, right = (["abcd"[k] for k in draw.integers(0, 4, draw.integers(1, 30))] for _ in range(2))
        best = np.zeros((len(left) + 1, len(right) + 1), int)
        for i, j in np.ndindex(len(left), len(right)):
            best[i + 1, j + 1] = best[i, j] + 1 if left[i] == right[j] else max(best[i, j + 1], best[i + 1, j])
        pairs = list(html_text.common(left, right))[::-1]
        assert len(pairs) == best[-1, -1] and all(left[i] == right[j] for i, j in pairs) and all(a < c and b < d for (a, b), (c, d) in zip(pairs, pairs[1:]))


def test_language_uses_the_host_where_the_text_says_nothing(spark):
    english, french = "the cat and the dog are in the house with that man", "le chat et le chien sont dans la maison avec cet homme"
    labelled = spark.createDataFrame([(english, "en"), (french, "fr"), (None, None)], "text string, lang string")
    texts = spark.createDataFrame([(i, french, "a.fr", "fr", None) for i in range(30)] + [(30, None, "a.fr", "fr", "fr"), (31, english, "b.com", "com", "en")],
                                  "id long, text string, host string, ending string, declared string")
    got = {r.id: r.language for r in language.identify_language(texts, labelled).collect()}
    assert got[0] == got[30] == "fr" and got[31] == "en"


def test_language_takes_columns_of_any_name_and_empty_tables(spark):
    english, french = "the cat and the dog are in the house with that man", "le chat et le chien sont dans la maison avec cet homme"
    labelled = spark.createDataFrame([(english, "en")] * 3 + [(french, "fr")], "text string, lang string")
    names = ["fit", "_host", "_ending", "prior", "row", "scores", "a b", "best"]
    texts = spark.createDataFrame([(english, "a.com", "com", None, *range(8)), (french, None, None, None, *range(8)), (french, None, None, None, *range(8))],
                                  "text string, host string, ending string, declared string, " + ", ".join(f"`{name}` int" for name in names))
    got = language.identify_language(texts, labelled)
    assert got.columns == ["host", "ending", "declared", *names, "language", "probability"]
    assert sorted((r.language, r.fit, r["a b"]) for r in got.collect()) == [("en", 0, 6), ("fr", 0, 6), ("fr", 0, 6)]
    assert language.identify_language(texts.limit(0), labelled).count() == 0
    assert {r.language for r in language.identify_language(texts, labelled.limit(0)).collect()} == {None}


def test_rare_languages_are_kept_however_many_there_are(spark, monkeypatch):
    # Languages made up for the test, one word each; the last is the rarest.
    monkeypatch.setattr(language, "TRAIN_TEXTS", 2)
    monkeypatch.setattr(language, "materialize", lambda df: df)
    word = lambda i: "".join("bcdfghklmnprst"[i // 14 ** k % 14] + "aeiou"[(i + k) % 5] for k in range(3))
    labelled = spark.createDataFrame([(f"{word(i)} " * 9, f"l{i:03}") for i in range(205) for _ in range(2 if i < 204 else 1)], "text string, lang string").coalesce(1).cache()
    languages, table = language.fit_trigrams(labelled)
    texts = spark.createDataFrame([(0, f"{word(204)} " * 5), (1, f"{word(7)} " * 5), (2, "")], "id long, text string")
    fits = {r.id: r.fit for r in language.likelihoods(texts, table).collect()}
    assert len(languages) == 205 and [languages[int(np.argmax(fits[i]))] for i in (0, 1)] == ["l204", "l007"] and fits[2] == [0.0] * 205


def test_ranking_without_two_classes_is_flat(spark, odd):
    labels = spark.createDataFrame([(5, 1), (6, 1), (6, None), (None, 1), (77, 0)], "doc_id long, quality int")
    for some in (labels, labels.limit(0)):
        scores = [r.score for r in quality_ranking.rank_quality(odd, some).collect()]
        assert len(scores) == len(ODD) and all(score >= quality_ranking.THRESHOLD for score in scores)
    assert quality_ranking.rank_quality(odd.limit(0), labels).count() == 0


def test_ranking_learns_from_every_labelled_text(spark):
    features = quality_ranking.FEATURES
    values = lambda i: [float(i % 7 == k) for k in range(len(features) - 1)] + [i / 12_000]
    known = spark.createDataFrame([(i, float(i >= 9000), *values(i)) for i in range(12_000)], ["doc_id", "quality", *features])
    ranking = quality_ranking.fit_ranking(known)
    passed = known.where(ranking.score() >= quality_ranking.THRESHOLD)
    assert passed.count() == 3000 and passed.where("quality = 1").count() > 2900
    for n_bad, n_good in ((9000, 3000), (40, 11_960)):
        numbered = spark.range(1, n_bad + n_good + 1).select(F.col("id").alias("position"), *[F.col("id").cast("double").alias(name) for name in features])
        pairs = quality_ranking.preference_pairs(numbered, n_bad, n_good)
        assert pairs.count() == 8 * max(n_bad, n_good) and pairs.where(f"(label = 1) != ({features[0]} > 0)").count() == 0


def test_ranking_tells_held_out_texts_apart(spark, sf_mid):
    scored = queries.score_quality(spark, sf_mid).join(queries.read(spark, sf_mid, "labels").select("doc_id", "quality"), "doc_id").where("held_out").collect()
    assert len(scored) > 10 and sum(r.predicted == r.quality for r in scored) >= 0.95 * len(scored)


def test_filters_keep_columns_whose_names_they_use(spark):
    # Prose made up for the test, one pair of copies under one id, and a leaked benchmark item.
    draw = np.random.default_rng(2)
    prose = [" ".join("".join(draw.choice(["ba", "to", "ri", "ne", "lu", "sa"], 3)) for _ in range(90)) + "." for _ in range(6)]
    extra = ["_id", "_hash", "_doc_id", "_text_hash", "measures", "fit", "hash", "n", "m", "item_id"]
    rows = [(i, text, *[i] * len(extra)) for i, text in [*enumerate(prose), (0, prose[0]), (9, None), (10, "")]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"{name} int" for name in extra))
    items = spark.createDataFrame([(1, " ".join(prose[3].split()[20:40]))], "item_id int, text string")
    for stage, ids in [(quality_rules.keep_good, [0, 0, 1, 2, 3, 4, 5]), (similarity.keep_one_of_each, [0, 1, 2, 3, 4, 5, 9, 10]),
                       (lambda d: decontamination.drop_leaks(d, items), [0, 0, 1, 2, 4, 5, 9, 10])]:
        got = stage(docs)
        assert got.columns == docs.columns and sorted(r.doc_id for r in got.collect()) == ids
        assert stage(docs.limit(0)).count() == 0


def test_repeated_documents_are_kept_once(spark, sf_small):
    docs = queries.read(spark, sf_small, "documents")
    once = similarity.keep_one_of_each(docs)
    assert rows(similarity.keep_one_of_each(docs.union(docs))) == rows(once)


def test_pipeline_keeps_the_columns_of_documents(spark, sf_small):
    import corpus_pipeline

    docs = queries.read(spark, sf_small, "documents")
    for _name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.materialize(stage(spark, docs, sf_small))
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()
        docs = kept
    assert corpus_pipeline.STAGES[-1][1](spark, docs, sf_small).count() == docs.count()


@pytest.mark.parametrize("html, text", [
    ("<article><p>one two</p><h2 id='related-work'>Related work</h2><p>three</p></article>", "one two\n\nRelated work\n\nthree"),
    ("<article><pre><code>x = 1 <span class='token comment'># add</span> y</code></pre></article>", "x = 1 # add y"),
    ("<article><p>so <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math> holds</p></article>", "so x=2 holds"),
    ("<body><div><p>The long body of the page stands in a plain element.</p></div><article>Teaser</article></body>",
     "The long body of the page stands in a plain element.\n\nTeaser"),
    ("<article><p>one and more</p><div class='comments'>two</div></article><div>three</div>", "one and more"),
], ids=["heading ids", "coloured code", "formulas", "teasers", "comments"])
def test_names_and_teasers_never_hide_the_article(html, text):
    assert html_text.main_text(html_text.parse(html), set()) == text


def test_long_runs_of_numbers_take_linear_time():
    # Numbers made up for the test: a megabyte of digits, and many local phone numbers.
    began = time.perf_counter()
    assert personal_data.find_personal_data("7" * 1_000_000) == ([], [])
    base, added = personal_data.find_personal_data("phone 555 123 4567, " * 8_000)
    assert not base and len(added) == 8_000 and time.perf_counter() - began < 5

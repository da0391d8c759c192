"""Operators against brute-force versions, exact round trips and planted cases; all texts are made up for the tests."""

import os
import random
import re
import time

import numpy as np
import tiktoken
from pyspark.sql import functions as F

from tickstats.llm import outliers
from tickstats.llm.byte_bpe import RANK_FILE, SPLIT_PATTERN, BytePairCoder, read_ranks
from tickstats.llm.components import connected_components
from tickstats.llm.fingerprints import likeness, weighted_signature, with_fingerprint
from tickstats.llm.language_id import identify_languages, page_languages
from tickstats.llm.main_text import extract_main_text
from tickstats.llm.mixing import grid_sides, mix_sources, permuted, source_targets
from tickstats.llm.near_duplicates import near_duplicates
from tickstats.llm.outliers import judge_quality, text_counts
from tickstats.llm.personal_data import KINDS, base_spans, find_personal_data, masked
from tickstats.llm.quality_classifier import score_quality
from tickstats.llm.url_filter import SITE_RULES, empty_page_rules, filter_urls, site_rule, unfit_site_rules, word_rule

WORDS = [a + b for a in ("ka", "lo", "mi", "nu", "re", "so", "ta", "vi") for b in ("ban", "dor", "fel", "gim", "hut", "jor", "kel", "lum")]


def prose(rng, n):
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


def test_near_duplicates_equal_an_exact_join(spark):
    rng, texts = random.Random(5), []
    for _ in range(12):  # families of copies with more and more words replaced, so that many pairs are close to the threshold
        base = prose(rng, 60).split()
        for k in range(8):
            words = list(base)
            for _ in range(k):
                words[rng.randrange(60)] = rng.choice(WORDS)
            texts.append(" ".join(words))
    sets = [{tuple(w[i:i + 2]) for i in range(len(w) - 1)} for w in map(str.split, texts)]
    root = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets[:a]):
                if 100 * len(x & y) >= 80 * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
    found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), shingle=2).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(root))


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (7, 7)], "a long, b long")
    roots = {r.node: r.root for r in connected_components(links).collect()}
    assert roots == {i: 0 for i in range(61)} | {100: 100, 101: 100}


def test_tokens_equal_the_reference_tokenizer_and_decode_back():
    ranks, rng = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)), random.Random(3)
    texts = ["", "a" * 3000, "<|endoftext|>", "it's 12345  \n x", *("".join(rng.choices("ab é😀1 \n'", k=200)) for _ in range(50))]
    known = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    coder = BytePairCoder(ranks)
    ids = coder.encode(texts)
    assert [x.tolist() for x in ids] == [known.encode_ordinary(t) for t in texts]
    assert [coder.decode(x).decode() for x in ids] == texts


def test_likeness_estimates_generalised_jaccard(spark):
    rng = random.Random(9)
    a, b = prose(rng, 400), prose(rng, 400)
    half = " ".join(a.split()[:200] + b.split()[:200])
    df = with_fingerprint(with_fingerprint(spark.createDataFrame([(a, a), (a, half), (a, b)], "text string, other string")), "other", "second")
    same, near, far = (r[0] for r in df.select(likeness("fingerprint", "second")).collect())
    assert same == 1.0 and 0.2 < near < 0.5 and far < 0.12


def test_very_long_texts_without_a_common_term_are_not_alike():
    terms = np.random.default_rng(7).integers(1 << 64, size=(2, 300_000), dtype=np.uint64)
    left, right = (weighted_signature(t, np.ones(len(t), np.int64)) for t in terms)
    assert (left == right).mean() < 0.03


def test_language_evidence(spark):
    english, french = "the cat and the dog were in the house with the bird ", "le chat et le chien sont dans la maison avec un oiseau "
    rows = [(i, (english if i % 2 else french) * 3, "en" if i % 2 else "fr", "h") for i in range(40)]
    rows += [(100, french * 3, "en", "h"), (101, english * 3, None, None), (102, "0 1 2", "fr", "h")]
    found = {r.doc_id: r for r in identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert found[100].language == "fr" and found[101].language == "en" and found[101].accepted and not found[102].accepted


def test_language_of_pages_from_markup_and_address(spark):
    text = {"es": "la casa de la playa ", "it": "la casa di la festa "}
    page = '<html {}><body><article><p>{}</p></article></body></html>'
    rows = [(f"http://w{i % 5}.{c}/{i}", page.format(f'lang="{c}"', text[c] * 20), "x") for i in range(20) for c in text]
    rows += [("http://new.it/1", page.format("", "la casa"), "x"), ("http://new.net/2", page.format("class=a lang='es-MX'", "la casa"), "x"), (None, None, "x")]
    found = {r.url: (r.language, r.prior) for r in page_languages(spark.createDataFrame(rows, "url string, html string, prior string")).collect()}
    assert found["http://new.it/1"] == ("it", "x") and found["http://new.net/2"] == ("es", "x") and found[None] == ("und", "x") and len(found) == 43


def test_rare_and_undeclared_languages_are_kept(spark):
    english, greek, thai = "the cat and the dog were in the house with the bird ", "η γάτα και ο σκύλος ήταν στο σπίτι με το πουλί ", "แมวและสุนัขอยู่ในบ้าน"
    rows = [(i, english * 2, "en", "h") for i in range(3000)] + [(5000, greek * 20, "el", "h"), (5001, greek, None, "h"), (5002, thai, "th", "h")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = {r.doc_id: (r.language, r.accepted) for r in identify_languages(docs).where("doc_id >= 5000").collect()}
    assert found == {5000: ("el", True), 5001: ("el", True), 5002: ("th", True)}
    assert identify_languages(docs.withColumn("lang", F.lit(None).cast("string"))).where("NOT accepted").isEmpty()


def test_language_from_the_address_suffix(spark):
    rows = [(i, w * 30, c, "x." + c) for i, (w, c) in enumerate([("la casa ", "es"), ("la casa ", "it")] * 20)] + [(100, "la casa", None, "www.y.it"), (101, "la casa", None, "www.y.es")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, address string")
    found = identify_languages(docs, host_column=None, suffix_column="address").where("doc_id >= 100").collect()
    assert {r.doc_id: r.language for r in found} == {100: "it", 101: "es"}


def test_url_rules_by_longest_site_then_words(spark):
    rules = [site_rule("allow", "org/"), site_rule("block", "example.org/en/1"), word_rule("block", "casino")]
    urls = ["http://A.Example.ORG/en/12?x", "https://b.org/", "http://casino-win.net/a", "http://casinos.net/", "norg/", None, "x://org?/a"]
    found = [(r.host, r.path, r.rule, r.verdict) for r in filter_urls(spark.createDataFrame([(u,) for u in urls], "url string").coalesce(1), rules).collect()]
    assert found == [("a.example.org", "/en/12", "example.org/en/1", "block"), ("b.org", "/", "org/", "allow"), ("casino-win.net", "/a", None, "block"),
                     ("casinos.net", "/", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("org", "", None, "allow")]


def test_kinds_of_unfit_site(spark):
    unfit = ["free-bets.com", "www.casinos.net", "cheap-pills.com", "buymeds.org", "spam-farm.net", "m.ads-track.com", "adserver.x.org"]
    fit = ["alphabets.com", "farm-shop.net", "track-and-field.org", "pharmacy.edu", "better.com", "x.org/free-bets"]
    urls = spark.createDataFrame([(f"http://{u}/a",) for u in unfit + fit], "url string").coalesce(1)
    assert [r.verdict for r in filter_urls(urls, unfit_site_rules()).collect()] == ["block"] * len(unfit) + ["allow"] * len(fit)


def test_pages_without_a_text_of_their_own(spark):
    empty = ["/Login", "/shop/add-to-cart.php", "/wp-login.php", "/wp-admin/options", "/en/my_account/"]
    full = ["/", "/logins-explained", "/how-to-log-in-safely", "/carts/history", "/en/12"]
    urls = spark.createDataFrame([(f"http://x.net{p}?a=1",) for p in empty + full], "url string").coalesce(1)
    assert [r.verdict for r in filter_urls(urls, empty_page_rules()).collect()] == ["block"] * len(empty) + ["allow"] * len(full)


def test_index_gives_the_verdicts_of_running_every_rule(spark):
    rng = random.Random(21)
    rules = [site_rule(*r) for r in SITE_RULES] + unfit_site_rules() + empty_page_rules()
    parts = ["example", "casino", "free", "bets", "bet", "cheap", "pills", "seo", "links", "ad", "track", "Log", "in", "en", "es", "de", "fr", "1", "cart", "wp", "admin"]
    some = lambda marks, most: "".join(rng.choice(parts) + rng.choice(marks) for _ in range(rng.randrange(1, most)))
    urls = sorted({f"http://{some('.-', 4)}{rng.choice(['example.org', 'org', 'com'])}/{some('/-_', 4)}{rng.choice(['', '?q', '.html'])}" for _ in range(1500)})
    verdicts = set()
    for r in filter_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules).collect():
        best = max((k for k in range(len(rules)) if re.search(rules[k].pattern, r.host + r.path)), key=lambda k: (rules[k].rank, -k), default=None)
        assert (r.rule, r.verdict) == ((None, "allow") if best is None else (rules[best].name, rules[best].verdict)), r.url
        verdicts.add((r.rule, r.verdict))
    assert len(verdicts) >= 6


def test_counts_equal_a_plain_version(spark):
    rng = random.Random(2)
    texts = ["\n".join(" ".join(rng.choices(["a", "b#", "C|"], k=rng.randrange(12))) for _ in range(rng.randrange(9))) for _ in range(80)]
    for r in text_counts(spark.createDataFrame([(t,) for t in texts], "text string")).collect():
        words, lines = r.text.split(), [x for x in r.text.split("\n") if x.strip()]
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        covered = {k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(i, i + 8)}
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", r.text)), len(lines) - len(set(lines)), len(covered))


def test_words_repeated_in_place_are_unusual(spark):
    rng = random.Random(12)
    rows = [(i, prose(rng, 60)) for i in range(200)] + [(200, " ".join(" ".join([w] * rng.randrange(1, 5)) for w in prose(rng, 40).split()))]  # corrupted on purpose
    docs = spark.createDataFrame([(*r, "en", "a") for r in rows], "doc_id long, text string, lang string, source string")
    assert [r.doc_id for r in judge_quality(docs).where("NOT kept AND NOT base_failed").collect()] == [200]


def test_estimates_have_no_larger_determinant_than_all_rows_and_ignore_junk(spark):
    rng = np.random.default_rng(5)
    usual = rng.multivariate_normal([1.5, -2.5, -3.0, -3.5], np.diag([0.2, 0.4, 0.4, 0.3]) ** 2, 3000)
    junk = rng.normal([3.0, 2.0, -0.5, -1.0], 0.1, (600, 4))  # a sixth of the rows, close together and far off
    rows = [("en", "a", *map(float, x)) for x in np.concatenate([usual, junk])]
    sound = spark.createDataFrame(rows, "group_lang string, group_source string, " + ", ".join(f"{c} double" for c in outliers.VECTOR))
    (found,) = outliers.covariance_estimates(sound).collect()
    assert np.allclose([found[f"m{i}"] for i in range(4)], usual.mean(0), atol=0.1)
    inverse = np.array([[found[f"w{i}_{j}"] if j <= i else 0.0 for j in range(4)] for i in range(4)])
    covariance = np.linalg.inv(inverse.T @ inverse)
    assert np.linalg.det(covariance) < np.linalg.det(np.cov(usual.T) + np.diag(outliers.FLOOR) ** 2)
    assert outliers.covariance_estimates(sound.limit(0)).count() == 0


def test_distances_are_the_same_with_groups_joined_in_parts(spark, monkeypatch):
    rng = random.Random(22)
    rows = [(i, prose(rng, rng.randrange(20, 60)), rng.choice(["en", None]), rng.choice("aaab")) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = lambda: {r.doc_id: round(r.distance, 6) for r in judge_quality(docs).collect()}
    few = found()
    monkeypatch.setattr(outliers, "BROADCAST_GROUPS", -1)
    assert len(few) == 300 and max(few.values()) > 0 and found() == few


def test_personal_data_and_a_name_that_gives_it_away(spark):
    rng = random.Random(4)
    rows = [f"{prose(rng, 4)} Zorblat mail z@site.org {prose(rng, 4)}" for _ in range(6)] + [prose(rng, 30) for _ in range(40)]
    rows += [f"é and 5, 4111, 1111, 1112, 300, 1, {prose(rng, 3)}" for _ in range(3)]  # words that stand in other texts too give nothing away
    rows += ["é 4111 1111 1111 1111, 4111 1111 1111 1112, 300.1.1.1 and 1.2.3.4.5"]
    found = find_personal_data(spark.createDataFrame([(t,) for t in rows], "text string"))
    out = {r.text: ([(KINDS[s.kind], s.value) for s in r.spans], r.masked) for r in found.withColumn("masked", masked(found.text, found.spans)).collect()}
    assert out[rows[-1]] == ([("card", "4111 1111 1111 1111"), ("ip", "1.2.3.4")], "é [CARD], 4111 1111 1111 1112, 300.1.1.1 and [IP].5")
    assert ("term", "Zorblat") in out[rows[0]][0] and "[EMAIL]" in out[rows[0]][1]
    assert all(out[t] == ([], t) for t in rows[6:-1])


def test_unrelated_texts_change_no_verdict(spark):
    rng = random.Random(14)
    rows = [f"{name} writes to {name.lower()}@site.org about {prose(rng, 20)}" for name in ("Anbo", "Cidu", "Efga") for _ in range(3)]  # names are made up
    rows += [prose(rng, 30) for _ in range(30)]
    found = lambda texts: {r.text: r.spans for r in find_personal_data(spark.createDataFrame([(t,) for t in texts], "text string")).collect()}
    few = found(rows)
    many = found(rows + [f"x{i} y{i} z{i}" for i in range(5000)])
    assert any(s.kind == KINDS.index("term") for spans in few.values() for s in spans) and all(many[t] == few[t] for t in rows)


def test_base_spans_and_masks_equal_a_plain_version(spark):
    rng = random.Random(15)
    bits = ["é", "a.b@c.org", "x@y", "1.2.3.4", "300.1.1.1", "+49 (30) 1234-567", "4111 1111 1111 1111", "12", " ", "-", "@", ".", "+", "zz@q-r.net.uk", "4222-2222-2222-2", "\n"]
    texts = ["".join(rng.choices(bits, k=rng.randrange(40))) for _ in range(300)]
    digits = lambda s: [int(c) for c in s if c.isdigit()]
    luhn = lambda ds: sum(d if k % 2 == 0 else d * 2 - 9 * (d > 4) for k, d in enumerate(reversed(ds))) % 10 == 0
    plain = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
             "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 12 <= len(digits(s)) <= 19 and luhn(digits(s))),
             "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15)}
    df = spark.createDataFrame([(t,) for t in texts], "text string").select("text", base_spans(F.col("text")).alias("spans"))
    for r in df.withColumn("masked", masked(F.col("text"), F.col("spans"))).collect():
        want = sorted((m.start(), k, m.end()) for k, (pattern, valid) in enumerate(plain.values()) for m in re.finditer(pattern, r.text) if valid(m.group()))
        assert [tuple(s)[:3] for s in r.spans] == want, r.text
        out, at = "", 0
        for start, kind, end in want:
            if start >= at or not out:
                out += r.text[at:start] + f"[{KINDS[kind].upper()}]"
            at = max(at, end)
        assert r.masked == out + r.text[at:], r.text


def test_a_hundred_thousand_addresses_in_one_text(spark):
    text = spark.range(1).select(F.expr("array_join(transform(sequence(1, 100000), i -> concat('é user', i, '@site.org')), ' ')").alias("text"))
    start = time.time()
    row = text.select("text", base_spans(F.col("text")).alias("spans")).select(F.length(masked(F.col("text"), F.col("spans"))).alias("n")).first()
    assert row.n == 100_000 * len("é [EMAIL] ") - 1 and time.time() - start < 60


def test_a_name_far_from_an_address_that_occurs_once_gives_it_away(spark):
    rng = random.Random(6)
    common = lambda n: " ".join(rng.choices(WORDS, k=n))
    rows = [common(40) for _ in range(400)] + [f"Quillfar {common(40)} 张 q@site.org, r@site.org {common(40)}"]  # name and addresses are made up
    found = {r.text: [(KINDS[s.kind], s.value) for s in r.spans] for r in find_personal_data(spark.createDataFrame([(t,) for t in rows], "text string")).collect()}
    assert found.pop(rows[-1]) == [("term", "Quillfar"), ("term", "张"), ("email", "q@site.org"), ("email", "r@site.org")]
    assert not any(found.values())


def test_template_goes_and_article_stays(spark):
    page = "<html><body><div>Fine site since 1999</div>{}<p>Text &amp; <b>more</b>\n {}</p>{}</body></html>"
    rows = [("http://h/%d" % i, page.format(*(("<article>", i, "</article>") if i % 2 else ("", i, "<div class=cookie-notice>ok?</div>")))) for i in range(24)]
    pages = spark.createDataFrame(rows, "url string, html string")
    for most in (1000, -1):  # templates broadcast, and joined
        assert {r.url: r.text for r in extract_main_text(pages, broadcast_rows=most).collect()} == {u: f"Text & more {i}" for i, (u, _) in enumerate(rows)}


def test_text_after_a_comment_inside_the_article_stays(spark):
    page = "<body><article><p>One</p><article class=comment><p>I agree</p></article><p>Two</p></article><main><p>Three</p></main></body>"
    assert extract_main_text(spark.createDataFrame([("http://h/", page)], "url string, html string")).first().text == "One\nTwo\nThree"


def test_menu_that_only_some_pages_mark_as_such(spark):
    links = "<div><a href=/a>Start</a> <a href=/b>Shop</a></div>"
    rows = [(f"http://h/{i}", f"<body>{f'<nav>{links}</nav>' if i < 20 else links}<p>Page {i}</p></body>") for i in range(24)]
    found = extract_main_text(spark.createDataFrame(rows, "url string, html string")).collect()
    assert {r.text for r in found} == {f"Page {i}" for i in range(24)}


def test_content_that_recurs_by_chance_stays(spark):
    table = "<table><tr><td>Size</td><td>10</td></tr></table>"
    rows = [(f"http://h/{i}", f"<body><div>Our site</div><p>Page {i}</p>{table if i < 12 else ''}</body>") for i in range(300)]
    rows += [(f"http://a/{i}", f"<body><article><p>Page {i}</p>{table}</article></body>") for i in range(20)]
    found = {r.url: r.text for r in extract_main_text(spark.createDataFrame(rows, "url string, html string")).collect()}
    assert found["http://h/3"] == "Page 3\nSize 10" and found["http://h/30"] == "Page 30" and found["http://a/3"] == "Page 3\nSize 10"


def test_mix_meets_targets_without_overuse(spark):
    rng = random.Random(8)
    rows = [(i, prose(rng, rng.randrange(1, 400)), "abc"[i % 3] if i % 50 else None) for i in range(600)]
    packed, targets, mix = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    sizes = {r.row: (r.size, r.source) for r in packed.collect()}
    used = {}
    for r in mix.collect():
        used[r.row] = used.get(r.row, 0) + r.last - r.first
    assert all(n <= 3 * sizes[row][0] for row, n in used.items())
    for t in targets.collect():
        assert abs(sum(n for row, n in used.items() if sizes[row][1] == t.source) - t.target) <= max(200, 0.03 * t.target)


def test_slots_are_never_broadcast(spark, capsys):
    rng = random.Random(9)
    mix = mix_sources(spark.createDataFrame([(i, prose(rng, 200), "a") for i in range(50)], "doc_id long, text string, source string"))[2]
    assert mix.collect()
    mix.explain()
    joins = [line for line in capsys.readouterr().out.split("Initial Plan")[0].splitlines() if "Join" in line and "block#" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)


def test_targets_equal_filling_by_hand(spark):
    rng = random.Random(21)
    for _ in range(4):
        sizes = {rng.choice("abcdefgh") + str(i): rng.choice([0, 3, 50, 1000, 70000]) for i in range(7)} | {None: 40}
        order = sorted(sizes, key=lambda s: (s is None, s or ""))
        weight, capped = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}, set()
        while True:  # share out, cap, and share out again what the capped ones leave
            rest = sum(sizes.values()) - sum(3 * sizes[s] for s in capped)
            share = {s: 3 * sizes[s] if s in capped else rest * weight[s] / sum(weight[x] for x in order if x not in capped) for s in order}
            over = {s for s in order if share[s] > 3 * sizes[s] + 1e-9}
            if not over:
                break
            capped |= over
        found = {r.source: r.target for r in source_targets(spark.createDataFrame(list(sizes.items()), "source string, size long")).collect()}
        assert found.keys() == share.keys() and all(abs(found[s] - share[s]) < 1e-6 * max(1, share[s]) for s in share)


def test_slots_reach_every_block_once_for_any_number_of_blocks(spark):
    for blocks in (1, 2, 3, 7, 100, 997):
        rows, columns = grid_sides(F.lit(blocks).cast("long"))
        cells = spark.range(1).select((rows * columns).alias("n")).first()["n"]
        found = spark.range(cells).select(permuted(F.col("id"), rows, columns, F.lit(3)).alias("block")).collect()
        assert sorted(r["block"] for r in found) == list(range(cells)) and blocks <= cells < blocks + int(blocks ** 0.5) + 2
    rows, columns = grid_sides(F.lit(10 ** 12 + 1).cast("long"))
    far = spark.range(1000).select(permuted(F.col("id") * 1_000_000_000, rows, columns, F.lit(3)).alias("block"))
    assert far.distinct().where("block BETWEEN 0 AND 1000002000000").count() == 1000


def test_classifier_finds_held_out_junk(spark):
    rng = random.Random(1)
    rows = [(i, prose(rng, 80) if i % 4 else " ".join([rng.choice(WORDS).upper() + "!!"] * 80), int(i % 4 > 0)) for i in range(400)]
    df = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    found = score_quality(df.select("doc_id", "text"), df.select("doc_id", "quality")).where("held_out").collect()
    assert len(found) > 40 and all(r.predicted == (r.doc_id % 4 > 0) and 0 <= r.score <= 1 for r in found)

"""Operators on training data against brute force, on small tables with odd rows.

All texts, secrets and insults here are made up for the tests.
"""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tenantflow.llm import language, quality, secret_scan, toxicity
from tenantflow.llm.decontamination import find_benchmark_words
from tenantflow.llm.mixing import mix, mixed_documents
from tenantflow.llm.near_duplicates import near_duplicate_groups, without_near_duplicates
from tenantflow.llm.repeated_spans import without_repeats

DOCS = "doc_id long, text string, lang string, source string, size string, items string, row string"


def prose(seed, words):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=draw.randint(2, 6))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """NULLs, empty texts, repeated rows and ids, and columns named like those that operators add."""
    base = prose(1, 200)
    near = base.replace(base.split()[100], "changed", 1)
    texts = [(1, base), (2, base), (3, near), (4, prose(2, 300)), (4, prose(3, 50)), (5, None), (5, None), (None, ""),
             (6, ""), (7, prose(4, 2)), (8, prose(5, 60) + "\n" + base[:400]), (9, prose(4, 2)), (None, prose(6, 40))]
    rows = [(i, text, None if n % 5 == 0 else "xx", None if n % 4 == 0 else f"s{n % 3}", "a", "b", "c")
            for n, (i, text) in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3]], DOCS)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def test_near_duplicates_share_a_group(docs):
    found = {(row.doc_id, row.digest): row for row in near_duplicate_groups(docs).collect()}
    groups = {}
    for (doc_id, _), row in found.items():
        groups.setdefault(doc_id, set()).add(row.group_id)
    assert groups[1] == groups[2] == groups[3] == {1}
    assert groups[7] == groups[9] == {7} and groups[8] == {8} and groups[5] == {5}
    kept = [row.doc_id for row in without_near_duplicates(docs).collect()]
    assert sorted(kept, key=str) == sorted([1, 4, 4, 5, 5, 6, 7, 8, None], key=str)


@pytest.mark.parametrize("block_members", [2048, 300])
def test_every_near_copy_is_linked_within_a_large_template(spark, block_members):
    template, draw, texts = prose(11, 200).split(), random.Random(5), []

    def changed(words, times):
        words = list(words)
        for at in draw.sample(range(200), times):
            words[at] = f"new{draw.random()}"
        return words

    for _ in range(500):  # unlike each other, but each with a partner
        first = changed(template, 4)
        texts += [first, changed(first, 3)]
    windows = [{tuple(words[at : at + 5]) for at in range(196)} for words in texts]
    links = [[two for two, other in enumerate(windows) if two != one and len(own & other) >= 0.8 * len(own | other)]
             for one, own in enumerate(windows)]
    rows = spark.createDataFrame([(n, " ".join(words)) for n, words in enumerate(texts)], "doc_id long, text string")
    found = {row.doc_id: row for row in near_duplicate_groups(rows, block_members=block_members).collect()}
    assert all(found[one].group_id == found[two].group_id for one, own in enumerate(links) for two in own)
    assert [found[one].n_links for one in range(1000)] == [len(own) for own in links]


def test_repeated_passages_match_brute_force(docs):
    rows = docs.select("doc_id", "text").where("doc_id in (1, 2, 3, 7, 8)").collect()
    seen, expected = set(), {}
    for row in sorted(rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", row.text)
        gone = set()
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            if window in seen:
                gone |= set(range(at, at + 20))
            seen.add(window)
        expected[row.doc_id] = " ".join(word for at, word in enumerate(words) if at not in gone)
    found = {row.doc_id: row.kept_text for row in without_repeats(docs).where("doc_id in (1, 2, 3, 7, 8)").collect()}
    assert found == expected
    assert expected[1] and not expected[2]


def test_benchmark_passages_are_found_and_cut_out(spark, docs):
    words = docs.where("doc_id = 1").first().text.split()
    items = spark.createDataFrame([("long", " ".join(words[20:40]).upper()), ("short", " ".join(words[60:63])), ("none", None)],
                                  "item_id string, text string")
    found = {row.doc_id: row for row in find_benchmark_words(docs, items, clean=True, block_windows=3).collect()}
    assert (found[1].n_words, found[1].n_hit, found[1]["items"]) == (200, 23, ["long", "short"])
    assert found[1].clean_text.split() == words[:20] + words[40:60] + words[63:]
    assert found[5].n_words == 0 and found[7].n_hit == 0
    long_only = {row.doc_id: row for row in find_benchmark_words(docs, items, short_items=False).collect()}
    assert (long_only[1].n_hit, long_only[1]["items"]) == (20, ["long"])


def test_a_mix_meets_every_target_to_the_word(docs):
    mixed = mix(docs, bin_rows=2)
    taken = {}
    for row in mixed.collect():
        assert row.taken <= 3 * row["size"]
        own = taken.setdefault(row.source, [row.target, 0])
        own[1] += row.taken
    assert all(int(target) == total for target, total in taken.values())
    again = mix(docs.repartition(7), bin_rows=2)
    assert sorted(map(str, again.collect())) == sorted(map(str, mixed.collect()))
    words = sum(len((row.text or "").split()) for row in mixed_documents(docs, bin_rows=2).collect())
    assert words == sum(total for _, total in taken.values())


def test_a_mix_tells_rows_apart_by_where_their_nulls_are(spark):
    rows = [(1, "a b c", "en", None), (1, "a b c", None, "en"), (1, "a b c", None, "en")]
    mixed = mixed_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), most_epochs=1)
    assert sorted(map(str, (tuple(row) for row in mixed.collect()))) == sorted(map(str, rows))


def test_quality_counts_and_hosts(spark):
    line = "one two three four five six seven eight nine ten"
    rows = [(1, f"{line}\n{line}\nalpha # beta", "a"), (2, prose(1, 50), "a"), (3, None, None), (4, prose(2, 50), "b")]
    found = {row.doc_id: row for row in quality.judge(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert (found[1].n_words, found[1].n_symbols, found[1].n_dup_lines, found[1].n_repeat_words) == (23, 1, 1, 20)
    assert found[1].base_failed and not found[1].kept and found[3].base_failed and not found[2].base_failed and found[4].kept
    assert 0 < found[4].host_rate < found[1].host_rate < 1


def test_secrets_of_known_forms_and_random_tokens(spark):
    draw = random.Random(0)
    token, *others = ("".join(draw.choices(secret_scan.ALPHABET[:62], k=40)) for _ in range(300))
    rows = [(1, f"é api_key = 'abc{'x' * 9}' and password: ab"), (2, "AKIA" + "Z" * 16), (3, f"see {token} now"), (4, None)]
    rows += [(5, " ".join("_".join(draw.choices(["order", "total", "customer", "updated", "value"], k=5)) for _ in range(400)))]
    rows += [(6, "\n".join(f"secret={other}" for other in others))]  # what the random model learns from
    rows += [(n, f"copy {n} of {token}") for n in range(10, 60)]  # copies do not make it an ordinary identifier
    found = {row.doc_id: row for row in secret_scan.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(span.kind, span.start, span.end) for span in found[1].base] == [("assign", 2, 25)]
    assert [span.kind for span in found[2].base] == ["access"] and not found[4].spans
    assert [(span.kind, span.start) for span in found[3].spans] == [("random", 4)] and not found[5].spans
    assert all([span.kind for span in found[n].spans] == ["random"] for n in range(10, 60))


def test_places_of_secrets_match_brute_force(spark):
    draw, pieces = random.Random(3), ["é ", "x", "tok_", " secret=abcdefg1", "\n", "AKIA" + "Q" * 17, "a1b2c3d4e5f6a7b8c9d0e1f2a3 ",
                                      "AnIdentifierWithoutAnEnd "]
    texts = ["".join(draw.choices(pieces, k=size)) for size in [0, 1, 5, 50, 900] * 8]
    known = F.concat(*[secret_scan.found(F.col("text"), pattern, group, least) for _, pattern, group, least in secret_scan.KINDS])
    rows = spark.createDataFrame([(text,) for text in texts], "text string").select(
        "text", known.alias("known"), secret_scan.found(F.col("text"), secret_scan.TOKEN).alias("tokens"))
    for row in rows.withColumn("free", secret_scan.apart_from(F.col("tokens"), F.col("known"))).collect():
        forms = [(m.start(), m.end(), m[group]) for _, pattern, group, least in secret_scan.KINDS
                 for m in re.finditer(pattern, row.text) if len(m[group]) >= least]
        tokens = [(m.start(), m.end(), m[0]) for m in re.finditer(secret_scan.TOKEN, row.text)]
        assert [tuple(span) for span in row.known] == forms and [tuple(span) for span in row.tokens] == tokens
        assert [tuple(span) for span in row.free] == [t for t in tokens if not any(k[0] < t[1] and t[0] < k[1] for k in forms)]


def test_languages_are_told_apart(spark):
    def text(seed, letters):
        draw = random.Random(seed)
        return " ".join("".join(draw.choices(letters, k=4)) for _ in range(40))

    rows = [(text(n, letters), lang) for n in range(60) for lang, letters in (("aa", "abcdef"), ("bb", "defghi"))]
    model = language.fit(spark.createDataFrame([*rows, (None, "aa"), ("12", "aa"), ("x", None)], "text string, lang string"))
    new = spark.createDataFrame([(text(99, "abcdef"), "aa"), (text(98, "defghi"), "bb"), ("1 ½²①", "und"), (None, "und")],
                                "text string, lang_pred string")
    found = language.identify(new.withColumnRenamed("lang_pred", "want"), model).collect()
    assert [row.lang_pred for row in found] == [row.want for row in found]


def test_copies_of_texts_do_not_empty_the_samples(spark):
    copies = F.explode(F.sequence(F.lit(1), F.lit(500)))
    insulting = [(f"{prose(n, 9)} blorfnag {prose(-n, 9)}", 1) for n in range(40)]
    copied = spark.createDataFrame(insulting, "text string, toxic int").withColumn("copy", copies).drop("copy")
    clean = spark.createDataFrame([(prose(n, 20), 0) for n in range(100, 400)], "text string, toxic int")
    model = toxicity.fit(copied.union(clean), toxic_sample=100)
    scores = {row.text: row.toxicity for row in toxicity.score(
        spark.createDataFrame([("you blorfnag",), (prose(999, 20),)], "text string"), model).collect()}
    assert scores["you blorfnag"] >= 0.7 > scores[prose(999, 20)]

    taught = spark.createDataFrame([(prose(n, 30), "aa") for n in range(3)], "text string, lang string").withColumn("copy", copies)
    assert language.fit(taught.drop("copy"), sample=10).languages == ["aa"]


def test_insults_are_found_with_gaps():
    insults = ["blorfnag", "quimzart"]
    clean = [prose(n, 40) for n in range(300)]
    toxic = [f"{prose(n, 20)} {insults[n % 2]} {prose(-n, 20)}" for n in range(1000, 1060)]
    model = toxicity.fit_texts(toxic, clean)

    def score(texts):
        import pyarrow as pa

        from tenantflow.llm.words import BLANK_SEPARATED, FOLD_CASE, word_chunks

        return model.scores(np.concatenate([model.worst(part) for part in word_chunks(pa.array(texts), BLANK_SEPARATED, FOLD_CASE)]))

    bad = score(["you blorfnag", "a quim-zart here", "b l o r f n a g"])
    assert bad[0] >= 0.7 and bad.min() > score([prose(n, 40) for n in range(2000, 2050)]).max()
    spaced = "b l o r f n a g"
    for before in range(12, 19):  # a long run is as bad as the last twelve letters by themselves
        run = ("h e " * 9)[: 2 * before] + spaced
        assert score([run])[0] >= score([run[-23:]])[0] - 1e-6 > score(["h e " * 9])[0]
    assert np.allclose(score(["a", f"you {spaced}", "I see", spaced, "a b"])[[1, 3]], bad[2])  # whatever the neighbours are


def test_empty_tables_give_empty_results(spark, nothing):
    items = spark.createDataFrame([], "item_id string, text string")
    model = language.fit(nothing)
    for result in (near_duplicate_groups(nothing), without_repeats(nothing), find_benchmark_words(nothing, items), mix(nothing),
                   quality.judge(nothing), secret_scan.scan(nothing), language.identify(nothing, model),
                   toxicity.score(nothing, toxicity.fit_texts([], []))):
        assert result.count() == 0

"""Tokens, URLs and vectors against their definitions on small tables."""

import os
import random
from collections import Counter

import numpy as np
from sentencepiece import SentencePieceProcessor

from crashlake.llm import piece_tokenizer, url_rules, vector_links


def test_pieces_equal_the_library(spark, odd_documents):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    parts = ["a", "th", "er", " ", "  ", "\n", "é", "日", "😀", "1", "the", "ing", "▁", ".", "in", "tion", "\t", "A", "\0", "</s>"]
    draw = random.Random(3)
    texts = [(i, "".join(draw.choices(parts, k=draw.randint(0, 30)))) for i in range(400)]
    docs = odd_documents.select("doc_id", "text").union(spark.createDataFrame(texts, "doc_id long, text string"))
    library = SentencePieceProcessor(model_file=model)
    for row in piece_tokenizer.encode_texts(docs, model).collect():
        ids = library.encode(row.text or "", add_eos=True)
        assert row.token_ids == ids
        assert row.decoded == library.decode(ids)


def test_urls_get_the_longest_written_rule_and_else_a_mined_one(spark):
    rules = [("allow", "com", "/"), ("block", "bad.com", "/x/"), ("allow", "www.bad.com", "/x/")]
    urls = [("https://WWW.bad.com/x/1?q", "www.bad.com/x/"), ("http://a.bad.com/x/2#f", "bad.com/x/"), ("http://bad.com/y", "com/"), ("http://notbad.com/x/", "com/")]
    urls += [("http://bad.com", None), ("nothing", None), (None, None), ("", None), ("http://spam.org/x/9", None)]
    many = [(None, f"http://spam.bad.com/x/{i}") for i in range(40)] + [(None, f"http://fine.com/z/{i}") for i in range(40)]
    pages = spark.createDataFrame([(i, u) for i, (u, _) in enumerate(urls)] + many, "page_id long, url string")
    found = {x.page_id: x for x in url_rules.judge_urls(pages, rules).collect()}
    assert [found[i].rule for i in range(len(urls))] == [r for _, r in urls]
    assert (found[0].host, found[0].path, found[0].verdict) == ("www.bad.com", "/x/1", "allow")
    assert (found[5].host, found[6].path, found[6].verdict) == ("", "", "allow")
    assert found[8].verdict == "block" and "host:spam" in found[8].mined_items
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0


def test_links_are_those_of_all_pairs(spark):
    draw = np.random.default_rng(5)
    centres = draw.standard_normal((12, 64))
    vectors = [(i, (centres[i % 12] + 0.22 * draw.standard_normal(64)).tolist(), i % 2) for i in range(240)]
    vectors += [(300, vectors[0][1], 0), (301, vectors[0][1], None), (302, None, 0), (303, [0.0] * 64, 0), (304, [float("nan")] * 64, 0), (305, [None] * 64, 0), (306, [], 0)]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>, label int")
    found = {x.vec_id: x for x in vector_links.vector_links(table).collect()}
    good = [(i, np.array(v) / np.linalg.norm(v), k) for i, v, k in vectors if k is not None and i <= 300]
    expected = Counter({i: sum(k == m and i != j and v @ w >= 0.93 for j, w, m in good) for i, v, k in good})
    assert sum(expected.values()) > 1000
    assert all(found[i].n_links <= expected[i] for i in found)
    assert sum(x.n_links for x in found.values()) >= 0.98 * sum(expected.values())
    assert found[300].component_id == 0 and not found[300].kept
    assert all(found[i].n_links == 0 and found[i].kept for i in range(301, 307))


def test_filters_part_unrelated_vectors_and_join_near_ones():
    """Fewer comparisons than all pairs, and few links lost, at several dimensions."""
    draw = np.random.default_rng(6)
    for size in (32, 64, 65, 384):
        one = draw.standard_normal((1500, size))
        one /= np.linalg.norm(one, axis=1, keepdims=True)
        aside = draw.standard_normal((1500, size))
        aside -= (aside * one).sum(axis=1, keepdims=True) * one
        two = 0.93 * one + np.sqrt(1 - 0.93**2) * aside / np.linalg.norm(aside, axis=1, keepdims=True)
        passed = [set(zip(*map(np.ndarray.tolist, vector_links.passed_filters(x)))) for x in (one, two)]
        assert len({row for row, _ in passed[0] & passed[1]}) >= 0.95 * 1500
        held = np.array(list(Counter(which for _, which in passed[0]).values()), float)
        assert (held * (held - 1)).sum() / (1500 * 1499) < 0.2


def test_short_vectors_are_all_compared(spark):
    vectors = [(i, [float(np.cos(i / 9)), float(np.sin(i / 9)), 0.5][: 2 + i % 2], 1) for i in range(80)]
    expected = Counter()
    for i, v, _ in vectors:
        expected[i] += sum(i != j and len(v) == len(w) and np.dot(v, w) / np.linalg.norm(v) / np.linalg.norm(w) >= 0.93 for j, w, _ in vectors)
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>, label int")
    assert {x.vec_id: x.n_links for x in vector_links.vector_links(table).collect()} == expected
    assert vector_links.vector_links(table.limit(0)).count() == 0

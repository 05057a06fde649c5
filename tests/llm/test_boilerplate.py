from citeflow.llm.boilerplate import boilerplate_lines, drop_boilerplate, line_dedup_job
from llm_helpers import words
from pyspark.sql import functions as F


def filled(text):
    return tuple(x.strip(" ") for x in (text or "").split("\n") if x.strip(" "))


def by_hand(rows, ratio, least):
    """Each text without its site's lines, and all long passages of three texts or more, which one text keeps."""
    pages, on, holders = {}, {}, {}
    for host, page in {(host, filled(text)) for _, text, host in rows}:
        pages[host] = pages.get(host, 0) + 1
        for line in set(page):
            if len(words(line)) > 50:
                holders.setdefault(line, set()).add(page)
            else:
                on[host, line] = on.get((host, line), 0) + 1
    bad = {k for k, n in on.items() if n >= least and n > ratio * pages[k[0]]}
    clean = lambda text, host: None if text is None else "\n".join(x for x in text.split("\n") if (host, x.strip(" ")) not in bad)
    return {i: clean(text, host) for i, text, host in rows}, {line: has for line, has in holders.items() if len(has) > 2}


def test_only_lines_common_within_a_host_go(spark, docs):
    rows = [(i, f"Menu\nstory {i}\n\n  Menu  \nrare {i % 15}", "a") for i in range(60)]
    rows += [(100 + i, f"Menu\nown {i}", "b") for i in range(3)] + [(200, None, "a"), (201, "", "a"), (202, "Menu", "a")]
    rows += [(300 + i, f"Legal\npage {i}", None) for i in range(10)]
    cleaned = drop_boilerplate(docs(rows), ratio=0.1)
    assert dict(cleaned.select("doc_id", "text").collect()) == by_hand(rows, 0.1, 5)[0]
    assert cleaned.columns == docs(rows).columns


def test_clashing_columns_repeated_rows_and_empty_tables(spark, docs):
    rows = [(1, "Top\na", "h")] * 6 + [(i, f"Top\nb{i}", "h") for i in range(2, 7)]
    table = docs(rows).withColumn("site", F.lit(1)).withColumn("line_keys", F.lit(2))
    got = drop_boilerplate(table, ratio=0.9)
    assert sorted(r.text for r in got.collect()) == sorted(by_hand([(i, t, h) for i, (_, t, h) in enumerate(rows)], 0.9, 5)[0].values())
    assert got.columns == table.columns
    assert drop_boilerplate(table.filter("false")).count() == 0
    assert boilerplate_lines(table.filter("false")).count() == 0


def test_copies_of_a_text_keep_their_lines(spark, docs):
    rows = [(i, "Menu\nthe same\nstory", "a") for i in range(5)] + [(10 + i, f"Menu\nstory {i}", "a") for i in range(35)]
    got = dict(drop_boilerplate(docs(rows)).select("doc_id", "text").collect())
    assert [got[i] for i in range(5)] == ["the same\nstory"] * 5
    assert [got[10 + i] for i in range(35)] == [f"story {i}" for i in range(35)]


def test_long_passages_stay_in_one_text_whatever_the_hosts(spark, docs):
    passage, other = (" ".join(f"{w}{k}" for k in range(51)) for w in "pq")
    short = " ".join(f"s{k}" for k in range(50))
    rows = [(i, f"own {i}\n {passage}\n{short}", f"host{i}") for i in range(4)] + [(9, f"own 0\n{passage}\n{short}", "copy")]
    rows += [(20 + i, f"two {i}\n{other}", "b") for i in range(2)] + [(100 + i, f"page {i}", f"host{i % 4}") for i in range(400)]
    got = dict(drop_boilerplate(docs(rows)).select("doc_id", "text").collect())
    assert len({filled(got[i]) for i in range(4) if passage in got[i]}) == 1
    assert (passage in got[9]) == (passage in got[0])
    assert all(short in got[i] and f"own {i}" in got[i] for i in range(4))
    assert all(got[i] == text for i, text, _ in rows if i >= 20)


def test_whole_table(spark, folder):
    table = spark.read.parquet(f"{folder}/documents.parquet")
    rows = [tuple(r) for r in table.select("doc_id", "text", "source").collect()]
    got = dict(line_dedup_job(spark, folder).select("doc_id", "text").collect())
    expected, passages = by_hand(rows, 0.1, 5)
    without = lambda text: text and "\n".join(x for x in text.split("\n") if x.strip(" ") not in passages)
    assert {i: without(text) for i, text in got.items()} == {i: without(text) for i, text in expected.items()}
    for passage in passages:
        assert len({filled(text) for i, text, _ in rows if passage in filled(got[i])}) == 1

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from citeflow.operators import ranking

SCHEMA = "pmid bigint, doi string, date_revised string, source_file string, mesh array<string>, title string, abstract string, year string"

# Small pools so that keys collide: shared DOIs differing in case, ties on
# dates, undated and text-ordered dates, NULLs.
pmids = st.integers(min_value=1, max_value=6)
dois = st.sampled_from(["", None, "10.1/a", "10.1/A", "10.1/b", " 10.1/b", "doi:10.1/c"])
dates = st.sampled_from(["0000-00-00", "2020-01-01", "2021-3-9", "2021-12-01", "2020--"])
files = st.sampled_from(["f1", "f2"])
texts = st.sampled_from([None, "", " ", "x"])
meshes = st.sampled_from([None, [], ["D1"]])
rows = st.lists(st.tuples(pmids, dois, dates, files, meshes, texts, texts, texts), min_size=1, max_size=25)


def _flag(value):
    return 1 if value is not None and len(value) > 0 else 0


def brute_force(data, order):
    ranked = []
    for pmid, doi, date, src, mesh, title, abstract, year in data:
        d = (doi or "").lower()
        ranked.append((date, src, pmid, d, _flag(abstract), _flag(title), _flag(mesh), _flag(year)))

    def keep(rows, key):
        best = {}
        for r in rows:
            k = r[key]
            if k not in best or r > best[k]:
                best[k] = r
        return list(best.values())

    first, second = (3, 2) if order == ranking.DOI_FIRST else (2, 3)
    kept = keep(keep(ranked, first), second)
    return sorted((r[2], r[3], r[4], r[5], r[6], r[7]) for r in kept if r[3] != "")


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows)
def test_report_equals_brute_force_in_both_orders(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    for order in (ranking.DOI_FIRST, ranking.LATEST_FIRST):
        got = sorted(map(tuple, ranking.completeness_report(df, order).collect()))
        assert got == brute_force(data, order)
        assert len({r[0] for r in got}) == len(got) == len({r[1] for r in got})


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows)
def test_report_ignores_repeats_and_partitioning(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    doubled = spark.createDataFrame(data + data[::-1], SCHEMA).repartition(3)
    assert sorted(map(tuple, ranking.completeness_report(df).collect())) == sorted(
        map(tuple, ranking.completeness_report(doubled).collect())
    )


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows)
def test_superseded_records_equal_brute_force(spark, data):
    ranked = []
    for pmid, doi, date, src, mesh, title, abstract, year in data:
        ranked.append((date, src, pmid, (doi or "").lower(), _flag(abstract), _flag(title), _flag(mesh), _flag(year)))
    best = {}
    for r in ranked:
        if r[2] not in best or r > best[r[2]]:
            best[r[2]] = r
    tuples = {(r[2], r[3], r[0], r[1]) for r in ranked}
    winners = {(b[2], b[3], b[0], b[1]) for b in best.values()}
    df = spark.createDataFrame(data, SCHEMA)
    got = {tuple(r) for r in ranking.superseded_records(df).collect()}
    assert got == tuples - winners

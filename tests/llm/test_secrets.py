import hashlib
import re

from citeflow.llm.secrets import scan_secrets, secret_scan_job

KINDS = (
    ("assign", re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 24),
)


def by_hand(text):
    found = [
        (m.start(), rank, name, m.end())
        for rank, (name, pattern, group, least) in enumerate(KINDS)
        for m in pattern.finditer(text or "")
        if len(m[group]) >= least
    ]
    return [(name, start, end) for start, _, name, end in sorted(found)]


# Made-up strings in the shape of credentials; none of them ever opened anything.
TEXTS = [
    None, "", "nothing here", "password = hunter22", "Token: 'abc'", 'api_key="a1b2c3d4"', "secret: token: abcdefgh",
    "AKIA" + "Z" * 15, "AKIA" + "Z" * 16, "é😀 AKIAAKIA" + "Q7" * 10, "0123456789abcdef01234567", "0123456789abcdef0123456",
    "passwd==abcdef", "SECRET:" + "0f" * 20, "token=a\ntoken=bbbbbb token=cccccccc", "x" * 100_000 + " secret=zzzzzz",
]


def spans(row):
    return [(s.kind, s.start, s.end) for s in row.secrets]


def test_positions_match_search_by_hand(spark, docs):
    rows = {r.doc_id: spans(r) for r in scan_secrets(docs(list(enumerate(TEXTS)))).collect()}
    assert rows == {i: by_hand(t) for i, t in enumerate(TEXTS)}


def test_copied_examples_and_owned_keys(spark, docs):
    # Made-up service tokens.
    example, own = "ghp_" + "q1" * 18, "ghp_" + "z2" * 18
    rows = [(i, f"see {example}", f"owner{i}") for i in range(4)] + [(9, f"mine {own}", "owner9"), (10, f"again {own}", "owner9")]
    rows += [(20 + i, "password=changeme", f"owner{i}") for i in range(4)]
    got = {r.doc_id: r.secrets for r in scan_secrets(docs(rows)).collect()}
    for i in range(4):
        assert [(s.kind, s.start, s.n_owners, s.verdict) for s in got[i]] == [("service", 4, 4, "copied")]
    assert [(s.kind, s.n_repositories, s.n_owners, s.verdict) for s in got[9]] == [("service", 2, 1, "owned")]
    assert {s.verdict for i in range(20, 24) for s in got[i]} == {"copied"}


def test_tokens_with_a_copy_elsewhere_are_listed(spark, docs):
    # Made-up tokens of a service and of a signed session.
    service, signed = "ghp_" + "k7" * 18, "eyJ" + "a1" * 6 + ".eyJ" + "b2" * 6 + "." + "c3" * 6
    rows = [(i, f"{service} and {signed}", f"owner{i}") for i in range(2)]
    for r in scan_secrets(docs(rows)).collect():
        assert [(s.kind, s.n_owners, s.verdict) for s in r.secrets] == [("service", 2, "shared"), ("signed", 2, "shared")]


def test_repeated_rows_and_empty_table(spark, docs):
    table = docs([(1, "password=abcdef")] * 3 + [(1, "none")])
    assert sorted(len(r.secrets) for r in scan_secrets(table).collect()) == [0, 1, 1, 1]
    assert scan_secrets(table.filter("false")).count() == 0


def test_whole_table(spark, folder):
    texts = dict(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect())
    rows = secret_scan_job(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        hand = by_hand(texts[r.doc_id])
        joined = ",".join(f"{k}:{a}:{b}" for k, a, b in hand)
        assert r.base_sha256 == hashlib.sha256(joined.encode()).hexdigest()
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(k == name for k, *_ in hand) for name, *_ in KINDS)
        assert set(joined.split(",")) <= set(r.spans.split(","))

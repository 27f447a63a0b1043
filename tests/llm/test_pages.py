"""Page reputation and archive fixity on small made-up tables."""

from freightlens.llm import fixity, reputation
from tests.llm.rows import prose


def test_rules_and_reputation(spark):
    rows = [(f"http://bad.example.com/{i}", True) for i in range(40)] + [(f"http://ok.example.org/{i}", False) for i in range(200)]
    rows += [("HTTP://A.Example.NET/en/x?q", None), ("http://x.net/a", None), ("http://x.net", None), ("nothing", None), (None, True)]
    pages = spark.createDataFrame(rows, "url string, bad boolean").selectExpr("*", "'x' AS host", "'x' AS rule")
    got = {r.url: r for r in reputation.judge(pages, reputation.PAGE_RULES).collect()}
    assert {r.verdict for u, r in got.items() if u and "bad." in u} == {"block"}
    assert {r.verdict for u, r in got.items() if u and "ok." in u} == {"allow"}
    a = got["HTTP://A.Example.NET/en/x?q"]
    assert (a.host, a.path, a.rule, a.verdict) == ("a.example.net", "/en/x", "example.net/en/", "allow")
    assert got["http://x.net/a"].rule == "net/" and got["http://x.net"].rule is None
    assert (got[None].host, got[None].path, got["nothing"].host) == ("", "", "")


def test_hosts_of_unwanted_pages_are_blocked(spark, scratch_dir):
    # Made-up pages: one host has an unwanted name, another unwanted texts, the third one such text among many.
    page = lambda i, more="": f"<p>{prose(i)}</p><p>{more}</p>"
    rows = [(f"http://big-casino.example.com/en/{i}", page(i)) for i in range(15)]
    rows += [(f"http://plain.example.com/en/{i}", page(i, "Casino, poker! " * 5)) for i in range(15)]
    rows += [(f"http://news.example.com/en/{i}", page(i, "casino poker " * 5 * (i == 0))) for i in range(60)]
    rows += [("http://big-casino.example.com/en/none", None), ("http://news.example.com/en/none", None), (None, None)]
    pages = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "page_id bigint, url string, html string")
    pages.write.parquet(f"{scratch_dir}/pages.parquet")
    got = {(r.host, r.verdict) for r in reputation.judged_pages(spark, scratch_dir).collect()}
    assert got == {("big-casino.example.com", "block"), ("plain.example.com", "block"), ("news.example.com", "allow"), ("", "allow")}


def test_audit_finds_the_damaged_replica(spark):
    # Deliberately damaged copies: b has a changed record, c lacks one.
    rows = [("w", r, 300_000 * i, b"changed" if (r, i) == ("b", 2) else b"%d" % i)
            for r in "abc" for i in range(9) if (r, i) != ("c", 5)]
    records = spark.createDataFrame(rows, "archive string, replica string, offset bigint, record binary")
    assert {tuple(r) for r in fixity.audit(records).collect()} == {("w", 600_000, "b", "changed"), ("w", 1_500_000, "c", "missing")}
    assert fixity.audit(records.where("replica = 'a'")).count() == 0
    assert fixity.audit(records.limit(0)).count() == 0


def test_audit_finds_lost_archives(spark):
    # Made-up archives: c has lost all of w, and v is gone everywhere.
    rows = [(w, r, 300_000 * i, b"%d" % i) for w in "uw" for r in "abc" for i in range(3) if (w, r) != ("w", "c")]
    records = spark.createDataFrame(rows, "archive string, replica string, offset bigint, record binary")
    lost = {("w", 300_000 * i, "c", "missing") for i in range(3)}
    assert {tuple(r) for r in fixity.audit(records).collect()} == lost
    expected = spark.createDataFrame([(w, r) for w in "uvw" for r in "abc"], "archive string, replica string")
    gone = {("v", None, r, "missing") for r in "abc"}
    assert {tuple(r) for r in fixity.audit(records, expected).collect()} == lost | gone
    # With one replica left in the records, only the list tells that the others are gone.
    alone = fixity.audit(records.where("replica = 'a'"), expected.where("archive = 'u'"))
    assert {(r.archive, r.state) for r in alone.collect()} == {("u", "disputed")}

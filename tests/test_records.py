"""Poll-station and tax-return parsing, totals and statistics."""

from pyspark.sql import functions as F

from linetally.operators import records as r
from tests.helpers import poll_lines, tax_lines

POLL = [
    "Code for district,c1,c2,voters",
    "1,x,x,100",
    "2,x,x,50",
    "10,x,x,1000,extra",
    "Code for district,other,header,names",
    "1,x,x,200",
    "01,x,x,10",
]


def test_district_totals_mean_median(spark):
    checked = r.check_poll_lines(poll_lines(spark, POLL))
    totals = r.district_totals(r.voter_projection(checked))
    assert sorted((x.district, x.voters, x.lines) for x in totals.collect()) == [
        ("01", 10, 1), ("1", 300, 2), ("10", 1000, 1), ("2", 50, 1)
    ]
    assert r.district_mean(totals).first().value == 340.0
    assert r.district_median(totals).first().value == 175.0


def test_header_only_gives_no_statistics(spark):
    totals = r.district_totals(r.voter_projection(r.check_poll_lines(poll_lines(spark, POLL[:1]))))
    assert r.district_mean(totals).count() == 0
    assert r.district_median(totals).count() == 0
    summary = r.district_summary(totals).first()
    assert (summary.districts, summary.voters, summary.mean) == (0, 0, None)


def test_poll_line_status(spark):
    lines = [
        "", "7,X,701", "7,X,701,", "7,X,701, 55,1,1", "7,X,701,55.0", "code for district,a,b,c",
        "Code for district,a", '1,"a,b",7,9', "1,x,x,2000000000", "1,x,x,2000000000", "1,x,x,-5",
        "1,x,x,99999999999999999999",
    ]
    checked = r.check_poll_lines(poll_lines(spark, lines))
    got = [x.status for x in checked.orderBy("line_id").collect()]
    assert got == ["bad", "bad", "bad", "ok", "bad", "bad", "header", "ok", "ok", "ok", "ok", "bad"]
    totals = {x.district: x.voters for x in r.district_totals(r.voter_projection(checked)).collect()}
    assert totals == {"7": 55, "1": 7 + 4000000000 - 5}


TAX = [
    "FIPS,STATE,zipcode,AGI_STUB,N1,MARS1,MARS2,MARS4",
    "1,AL,35004,1,1600.0000,990.0000,270.0000,300.0000",
    "1,AL,35004,2,1310.0000,570.0000,400.0000,290.0000",
    "1,al,35005,1,400.0000,0,0,0",
    "2,AK,99501,6,10000000.0000,0,0,0,extra",
    "2,AK ,99501,6,1.2E+03,0,0,0",
    "2,AK,99501,7,.5,0,0,0",
]


def test_state_level_totals(spark):
    checked = r.check_tax_lines(tax_lines(spark, TAX))
    totals = r.state_level_totals(r.tax_projection(checked))
    got = sorted((x.state, x.level, x.n_returns, x.lines) for x in totals.collect())
    assert got == [
        ("AK", 6, 1.0e7, 1), ("AK", 7, 0.5, 1), ("AK ", 6, 1200.0, 1), ("AL", 1, 2000.0, 2), ("AL", 2, 1310.0, 1)
    ]


def test_tax_line_status(spark):
    lines = ["", "1,AL,1,1,NA", "1,AL,1,1,", "1,AL,1", "fips,state,zip,agi,n1", "1,AL,1, 3 , 1.5e2 ", "1,AL,1,1,1e999"]
    got = [x.status for x in r.check_tax_lines(tax_lines(spark, lines)).orderBy("line_id").collect()]
    assert got == ["bad", "bad", "bad", "bad", "bad", "ok", "bad"]


def test_variants_and_zero_fill(spark):
    totals = spark.createDataFrame(
        [("07", 1, 1), ("7", 2, 1), (" 7", 3, 1), ("8", 4, 1), ("00", 5, 1), ("0", 6, 1)],
        "district string, voters bigint, lines bigint",
    )
    got = sorted((x.canonical, x.district) for x in r.district_code_variants(totals).collect())
    assert got == [("0", "0"), ("0", "00"), ("7", " 7"), ("7", "07"), ("7", "7")]
    states = spark.createDataFrame([("AL", 1, "a", "r")], "state_code string, fips int, state_name string, region string")
    st = spark.createDataFrame([("AL", 2, 5.0, 1)], "state string, level int, n_returns double, lines bigint")
    filled = sorted((x.level, x.n_returns) for x in r.tax_totals_zero_filled(st, states).collect())
    assert filled == [(1, 0.0), (2, 5.0), (3, 0.0), (4, 0.0), (5, 0.0), (6, 0.0)]
    shares = r.tax_level_shares(st).collect()
    assert [(x.level, x.share) for x in shares] == [(2, 1.0)]


def test_first_delivery(spark):
    from linetally.operators.dedup import first_delivery

    df = spark.createDataFrame(
        [(1, "a", 2, "x"), (2, "a", 1, "x"), (3, "a", 1, "y"), (4, "b", 1, "x")],
        "line_id long, k string, received_at long, line string",
    )
    kept = first_delivery(df, ["k", "line"], ["received_at", "line_id"])
    assert sorted(x.line_id for x in kept.collect()) == [2, 3, 4]
    assert kept.columns == df.columns
    assert kept.where(F.col("line_id") == 2).first().received_at == 1

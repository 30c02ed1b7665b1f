from datetime import date

from pyspark.sql import functions as F

from flightlens.functions import clean_field, dep_hour, parse_decimal, parse_iso_date
from flightlens.operators.ingest import POSITIONS, ingest_flight_lines, parse_flight_lines, with_parsed

from line_tables import make_lines


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("out")).first()[0]


def test_clean_field_trims_controls_and_quotes(spark):
    assert _one(spark, clean_field("v"), ' \t"0930"\r') == "0930"
    assert _one(spark, clean_field("v"), '""') is None
    assert _one(spark, clean_field("v"), "  ") is None
    assert _one(spark, clean_field("v"), None) is None
    # quotes are removed after trimming, so a space inside quotes stays
    assert _one(spark, clean_field("v"), '" 0930"') == " 0930"


def test_parse_decimal_accepts_plain_numbers_only(spark):
    for text, expected in [("-3", -3.0), ("0.00", 0.0), ("12.5", 12.5), ("+4", 4.0),
                           ("NaN", None), ("NA", None), ("Infinity", None), ("1e3", None),
                           ("", None), ("12.", None)]:
        assert _one(spark, parse_decimal("v"), text) == expected, text


def test_parse_iso_date_is_strict(spark):
    for text, expected in [("2028-02-29", date(2028, 2, 29)), ("2028-02-30", None),
                           ("07/04/2027", None), ("20270704", None), ("2027-7-4", None),
                           ("2027", None)]:
        assert _one(spark, parse_iso_date("v"), text) == expected, text


def test_dep_hour(spark):
    for text, expected in [("0930", 9), ("2400", 24), ("1159", 11), ("945", None),
                           ("2500", None), ("09:3", None), (None, None)]:
        assert _one(spark, dep_hour("v"), text) == expected, text


# Made-up raw lines covering the dirt of real deliveries.
ODD_LINES = [
    "flight_date,carrier_id,carrier,flight_num,origin,origin_city,dest,dest_city",
    '2027-07-04,1,AA,10,CMI,City,ORD,Town,"0930",-2.00,0.00,"1030",-5.00,0.00,0.00,0.00\r',
    '2027-07-04,1, aa\t,10,CMI,"Champaign, IL",ORD,Town,"0930",1,1,"1030",2,2,0,0',
    "2027-07-04,1,AA,10,CMI,City,ORD,Town,0945,NaN,NA,,,,1.00,0.00",
    "2028-02-30,1,AA,10,CMI,City,ORD,Town,0945,0,0,1000,0,0,0,0",
    "2027-07-04,1,AA,10,CMI",
    "junk \x01 text",
    "",
]


def test_parse_flight_lines_rules(spark):
    lines = make_lines(spark, ODD_LINES)
    rows = {r.line_no: r for r in parse_flight_lines(lines).collect()}
    assert 1 not in rows  # header dropped
    ok = rows[2]
    assert (ok.flight_date, ok.carrier, ok.origin, ok.dest, ok.dep_time) == \
        (date(2027, 7, 4), "AA", "CMI", "ORD", "0930")
    assert (ok.dep_delay, ok.leg_delay, ok.arr_delay, ok.malformed) == (0.0, -5.0, 0.0, False)
    # the quoted comma shifts every later field by one; numbers still parse, so
    # the positional rules cannot flag the line
    shifted = rows[3]
    assert (shifted.carrier, shifted.dest, shifted.dep_time) == ("aa", "IL", "Town")
    assert shifted.leg_delay == 1030.0 and not shifted.malformed
    unusable = rows[4]
    assert unusable.dep_time == "0945" and unusable.dep_delay is None and unusable.malformed
    bad_date = rows[5]
    assert bad_date.flight_date is None and bad_date.malformed
    short = rows[6]
    assert short.origin == "CMI" and short.dest is None and short.malformed
    assert rows[7].malformed and rows[7].origin is None
    assert rows[8].malformed and rows[8].flight_date is None


def test_ingest_keeps_latest_delivery_per_line(spark):
    from datetime import datetime
    early = make_lines(spark, ["2027-07-04,1,AA,10,CMI,C,ORD,T,0930,0,0,1030,0,0,0,0"],
                       landed_at=datetime(2027, 7, 6))
    late = make_lines(spark, ["2027-07-04,1,UA,10,CMI,C,ORD,T,0930,0,0,1030,0,0,0,0"],
                      landed_at=datetime(2027, 7, 9))
    copies = early.unionByName(early).unionByName(late)
    rows = ingest_flight_lines(copies).collect()
    assert len(rows) == 1 and rows[0].carrier == "UA"
    assert parse_flight_lines(copies).count() == 3


def test_parse_keeps_every_field_column(spark):
    lines = make_lines(spark, ODD_LINES)
    df = parse_flight_lines(lines)
    assert df.columns == ["src_file", "line_no", "landed_at", "flight_date", "carrier", "origin",
                          "dest", "dep_time", "dep_delay", "leg_delay", "arr_delay", "malformed"]
    assert df.where(F.col("malformed").isNull()).count() == 0


def test_each_field_is_cleaned_once(spark, capsys):
    with_parsed(make_lines(spark, ["x"])).explain()
    assert capsys.readouterr().out.count("trim(") == len(POSITIONS)

"""Random CSV files (made up by the test) parse exactly as Python's csv reader parses them."""

import csv
import datetime as dt
import io

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ordermill.schema import UPLOAD_OBJECTS
from ordermill.sources import uploads as U

FIELD = st.text(alphabet=st.sampled_from(list('ab ,"\n\r\tÄ1')), max_size=8)
NAMES = st.lists(st.text(alphabet="abcxyz_", min_size=1, max_size=4), min_size=1, max_size=5)


@st.composite
def csv_file(draw):
    names = draw(NAMES)
    rows = draw(st.lists(st.lists(FIELD, min_size=1, max_size=len(names) + 1), max_size=6))
    terminator = draw(st.sampled_from(["\n", "\r\n"]))
    out = io.StringIO()
    writer = csv.writer(out, lineterminator=terminator)
    writer.writerow(names)
    for r in rows:
        if draw(st.booleans()):
            out.write(terminator)
        writer.writerow(r)
    return out.getvalue()


def python_scan(text):
    rows = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
    if not rows:
        return []
    header, out = rows[0], []
    for no, rec in enumerate(rows[1:], start=2):
        fields = {}
        for name, value in zip(header, rec):
            fields[name] = value if value != "" else None
        out.append((no, fields))
    return out


BROKEN = st.text(alphabet=st.sampled_from(list('a,"\n')), max_size=20).map("x,y\n".__add__)


def scanned(spark, files):
    stamp = dt.datetime(2026, 1, 1)
    rows = [(f"raw/uploads/p/{i}.csv", 1, stamp, len(t), t.encode()) for i, t in enumerate(files)]
    df = spark.createDataFrame(rows, UPLOAD_OBJECTS)
    return {(r.object_name, r.record_no): r.fields for r in U.csv_header_scan(df).collect()}


@settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(csv_file() | BROKEN, min_size=1, max_size=20))
def test_scan_matches_python_csv(spark, files):
    want = {}
    for i, text in enumerate(files):
        for no, fields in python_scan(text):
            want[(f"raw/uploads/p/{i}.csv", no)] = fields
    assert scanned(spark, files) == want


def test_lone_carriage_returns_and_broken_quotes(spark):
    # Deliberately corrupted files.
    files = ["a,b\n1\rx,2\r\n3,4\r\n", 'a,b\n"1,2\n3,4\n', 'a,b\n"x"y,1\n"p""q"r"s,2\n', "a,b\r\n\r\n1,2\r"]
    assert scanned(spark, files) == {
        ("raw/uploads/p/0.csv", 2): {"a": "1\rx", "b": "2"},
        ("raw/uploads/p/0.csv", 3): {"a": "3", "b": "4"},
        ("raw/uploads/p/1.csv", 2): {"a": "1,2\n3,4\n"},
        ("raw/uploads/p/2.csv", 2): {"a": "xy", "b": "1"},
        ("raw/uploads/p/2.csv", 3): {"a": 'p"qr"s', "b": "2"},
        ("raw/uploads/p/3.csv", 2): {"a": "1", "b": "2"},
    }

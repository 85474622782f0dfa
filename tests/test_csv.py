"""Headed CSV sources: blank header names, quoted line breaks, doubled quotes, other encodings."""

from textsieve.sources.loading import csv_reader, load_sources, read_csv_source
from textsieve.sources.specs import SourceSpec

# Made-up SMS rows; the header has two blank names, as exported by some spreadsheet tools.
SMS = 'v1,v2,,\nham,"See you at noon, ok?",,\nspam,"WIN a ""free"" prize\nreply now",,\n'
BODIES = 'body,label\n"line one\r\nline two",1\n"plain body text here",0\n'


def test_blank_headers_multiline_and_quotes(spark, tmp_path):
    (tmp_path / "sms.csv").write_text(SMS, encoding="utf-8")
    df = read_csv_source(spark, str(tmp_path / "sms.csv"))
    assert df.columns == ["v1", "v2", "_c2", "_c3"]
    rows = [tuple(r) for r in df.select("v1", "v2").collect()]
    assert rows == [("ham", "See you at noon, ok?"), ("spam", 'WIN a "free" prize\nreply now')]
    assert all(t.simpleString() == "string" for t in [f.dataType for f in df.schema.fields])


def test_latin1_file(spark, tmp_path):
    (tmp_path / "latin.csv").write_bytes("v1,v2\nham,\"caf\xe9 \xa35 today\"\n".encode("latin-1"))
    df = read_csv_source(spark, str(tmp_path / "latin.csv"), encoding="ISO-8859-1")
    assert df.collect()[0]["v2"] == "café £5 today"


def test_load_sources_from_csv(spark, tmp_path):
    (tmp_path / "sms_messages.csv").write_text(SMS, encoding="utf-8")
    (tmp_path / "filter_bodies.csv").write_text(BODIES, encoding="utf-8")
    specs = (
        SourceSpec("sms_messages", (("v2", "text"), ("v1", "label"))),
        SourceSpec("filter_bodies", (("body", "text"), ("label", "label"))),
    )
    result = load_sources(spark, reader=csv_reader(str(tmp_path)), sources=specs)
    assert {r["source"]: r["rows"] for r in result.status.collect()} == {"sms_messages": 2, "filter_bodies": 2}
    texts = sorted(r["text"] for r in result.rows.collect())
    assert texts == ["See you at noon, ok?", 'WIN a "free" prize\nreply now', "line one\r\nline two", "plain body text here"]

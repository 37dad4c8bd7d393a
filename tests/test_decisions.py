"""Quote-decision XML jobs checked against a brute-force Python reading of the same rules.

The brute-force side reads the table with DuckDB, prepares each document with Python's ``re`` and
parses it with ElementTree, independently of the Spark plan.
"""

from __future__ import annotations

import re
import xml.etree.ElementTree as ET

import pytest
from sql_compare import assert_matches_sql, duckdb_rows, normalized_rows

from sluice.functions.xml_columns import parse_decision, prepare_decision
from sluice.plans import decisions, reason_profiles

FIELDS = [("Profile", "Profile"), ("CreditUsed", "Credit"), ("LIS", "LIS"), ("MVR", "MVR"),
          ("PriorIns", "PriorIns"), ("RejectFrom", "RejectFrom"), ("Cede", "Cede")]


def _prepare(doc: str) -> str:
    for tag in ("ProfileDesc", "AdviceList"):
        doc = re.sub(rf"<{tag}(?:\s[^>]*?)?(?:/>|>.*?</{tag}\s*>)", "", doc, flags=re.S)
    return doc.replace('"<', "<").replace('>"', ">").replace("\\", "")


def _brute(doc: str):
    try:
        root = ET.fromstring(_prepare(doc))
    except ET.ParseError:
        return None

    def text(parent, tag):
        return "".join("".join(c.itertext()) for c in parent if c.tag == tag)

    groups = [[tuple(text(r, src) for _, src in FIELDS) for r in g.iter("reason")]
              for g in root if g.tag == "reasons"]
    return text(root, "quote_id"), text(root, "company"), text(root, "line"), groups


def _messages(root, unique):
    rows = duckdb_rows("SELECT msg_id, quote_id, state_cd, response_xml FROM quote_responses", root)
    if unique:
        rows = list({r[0]: r for r in rows}.values())
    return [r for r in rows if r[3] is not None]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_reject_report_and_header_fields(spark, data_root, tables):
    root = f"{data_root}/{tables}"
    want_rejects = [r for r in _messages(root, False) if _brute(r[3]) is None]
    got = decisions.xml_reject_report(spark, root).collect()
    assert normalized_rows(got) == normalized_rows(want_rejects)
    assert want_rejects, "the tables hold broken documents"

    want_headers = [(m, q, s, *_brute(x)[:3]) for m, q, s, x in _messages(root, True)
                    if _brute(x) is not None]
    got = decisions.decision_header_fields(spark, root).collect()
    assert normalized_rows(got) == normalized_rows(want_headers)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_flatten_and_state_counts(spark, data_root, tables):
    root = f"{data_root}/{tables}"
    flat, per_state = [], {}
    for m, q, s, x in _messages(root, True):
        parsed = _brute(x)
        if parsed is None:
            continue
        state = s.strip().upper() if s is not None else None
        for gi, group in enumerate(parsed[3]):
            for ri, fields in enumerate(group):
                flat.append((m, gi, ri, *fields))
                key = (state, fields[6])
                n, quotes = per_state.get(key, (0, set()))
                if q is not None:
                    quotes.add(q)
                per_state[key] = (n + 1, quotes)
    got = decisions.flatten_decision_reasons(spark, root).collect()
    assert normalized_rows(got) == normalized_rows(flat)
    want = [(k[0], k[1], n, len(qs)) for k, (n, qs) in per_state.items()]
    got = decisions.decisions_by_state(spark, root).collect()
    assert normalized_rows(got) == normalized_rows(want)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_etl_xml_decisions(spark, data_root, tables):
    root = f"{data_root}/{tables}"
    want = []
    for _, _, _, x in _messages(root, False):
        parsed = _brute(x)
        if parsed is not None:
            want.append((*parsed[:3], [[list(f) for f in g] for g in parsed[3]]))
    got = decisions.etl_xml_decisions(spark, root)
    assert got.columns == ["quoteId", "company", "line", "reasons"]
    rows = [(r.quoteId, r.company, r.line, [[list(f) for f in g.reasons] for g in r.reasons])
            for r in got.collect()]
    assert normalized_rows(rows) == normalized_rows(want)


def test_decision_edge_cases(spark):
    # Documents made up for the test: quoting, two Profile children, a wrapped reason, entities,
    # an empty element, a self-closing stripped element, junk after the root and a truncation.
    docs = [
        '"<LinePlacementDecision><company>A&amp;B</company><quote_id>42</quote_id><line>auto</line>'
        '<AdviceList><a x=\\"1\\">drop</a></AdviceList><reasons><reason><ProfileDesc/>'
        '<Profile>1</Profile><Profile>2</Profile><Credit>Y</Credit><Cede/></reason>'
        '<group><reason><Profile>007</Profile></reason></group></reasons>'
        '<reasons></reasons></LinePlacementDecision>"',
        "<LinePlacementDecision><company>x</company></LinePlacementDecision> trailing",
        "<LinePlacementDecision><company>x</company>",
        '<?xml version="1.0"?>\n<LinePlacementDecision>\n <line>home</line>\n</LinePlacementDecision>',
    ]
    df = spark.createDataFrame([(d,) for d in docs], "doc string")
    out = df.select(parse_decision(prepare_decision("doc")).alias("d")).collect()
    first = out[0].d
    assert first.ok and first.company == "A&B" and first.quoteId == "42"
    assert [[tuple(r) for r in g.reasons] for g in first.reasons] == [
        [("12", "Y", "", "", "", "", ""), ("007", "", "", "", "", "", "")], []]
    assert not out[1].d.ok and not out[2].d.ok
    assert out[3].d.ok and out[3].d.line == "home" and out[3].d.reasons == []


REASON_CASES = [
    ("etl_reason_profiles", reason_profiles.etl_reason_profiles,
     reason_profiles.ETL_REASON_PROFILES_SQL),
    ("reject_profile_counts", reason_profiles.reject_profile_counts,
     reason_profiles.REJECT_PROFILE_COUNTS_SQL),
    ("quote_year_month", decisions.quote_year_month, decisions.QUOTE_YEAR_MONTH_SQL),
    ("quote_month_counts", decisions.quote_month_counts, decisions.QUOTE_MONTH_COUNTS_SQL),
]


@pytest.mark.parametrize("name,query,sql", REASON_CASES, ids=[c[0] for c in REASON_CASES])
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_reason_profiles_match_sql(spark, data_root, tables, name, query, sql):
    root = f"{data_root}/{tables}"
    assert_matches_sql(query(spark, root), sql, root)


def test_reason_fragment_sample(spark):
    # Fragments made up for the test: two reasons giving 2 x 1 x 1 x 1 x 1 x 1 x 1 values.
    frag = ("<reason><ProfileNumber>10</ProfileNumber><LISUsed>Y</LISUsed><MVRUsed>Y</MVRUsed>"
            "<PriorInsUsed>N</PriorInsUsed><CreditUsed>Y</CreditUsed><CedeCode>1</CedeCode>"
            "<RejectFrom>100/200</RejectFrom></reason>")
    frag2 = frag.replace(">10<", ">11<").replace("<LISUsed>Y", "<LISUsed>N")
    df = spark.createDataFrame([("7", {"reason": [frag, frag2, None]}), (None, {"reason": [frag]}),
                                ("Q-1", {"reason": [frag.replace(">1</CedeCode", ">12</CedeCode")]})],
                               "quote_id string, reasons struct<reason: array<string>>")
    rows = reason_profiles.reason_profiles(df).collect()
    assert len([r for r in rows if r.quote_id == 7]) == 4
    assert sorted(r.cedeCodeEx for r in rows if r.quote_id is None) == ["1", "2"]


def test_decisions_from_csv_files_match_table(spark, sf001, tmp_path):
    from sluice.sinks.writers import write_csv

    responses = decisions.quote_responses(spark, sf001)
    path = str(tmp_path / "messages")
    write_csv(responses, path, mode="overwrite", header=False)
    from_csv = decisions.read_quote_messages_csv(spark, path)
    assert normalized_rows(from_csv.collect()) == normalized_rows(responses.collect())
    out_a, out_b = str(tmp_path / "a"), str(tmp_path / "b")
    decisions.etl_xml_decisions_to(from_csv, out_a)
    decisions.etl_xml_decisions_to(responses, out_b)
    for read in (decisions.read_decisions, decisions.read_rejects):
        assert normalized_rows(read(spark, out_a).collect()) == normalized_rows(read(spark, out_b).collect())
    assert normalized_rows(decisions.read_rejects(spark, out_b).collect()) == \
        normalized_rows(decisions.xml_reject_report(spark, sf001).collect())


def test_reject_counts_by_state_and_day(spark, tmp_path):
    # Messages made up for the test: a redelivery, unclean states, dates in both forms and none.
    rows = [(1, " ny", "2024-03-15 10:00:00", "<a>"), (1, " ny", "2024-03-15 10:00:00", "<a>"),
            (2, "NY ", "20240315", "<a>"), (3, "NY", "2024-02-30", "<a>"), (4, None, None, "x"),
            (5, "NY", "2024", "<a>"), (6, "NY", "2024-03-15", "<a/>"), (7, "NY", "2024-03-15", None)]
    (spark.createDataFrame(rows, "msg_id long, state_cd string, msg_start_ts string, response_xml string")
     .write.parquet(str(tmp_path / "quote_responses.parquet")))
    got = decisions.reject_counts_by_state_day(spark, str(tmp_path)).collect()
    assert {(r.state, str(r.day), r.rejects) for r in got} == {
        ("NY", "2024-03-15", 2), ("NY", "None", 2), (None, "None", 1)}


def test_self_closing_elements_have_no_content(spark):
    from pyspark.sql import functions as F

    from sluice.functions.xml_columns import extract_tag_values

    # Fragments made up for the test: self-closing tags, with and without attributes.
    df = spark.createDataFrame(
        [(["<reason><CedeCode a=\"1\"/><LISUsed>N</LISUsed><CedeCode>3</CedeCode>"
           "<CedeCode/><CedeCode x=\"a/b\">4</CedeCode><CedeCode >5</CedeCode></reason>"],)],
        "f array<string>")
    got = df.select(extract_tag_values(F.col("f"), "CedeCode", "[0-9]")).first()[0]
    assert got == ["3", "4", "5"]

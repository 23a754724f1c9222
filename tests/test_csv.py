"""CSV lines: splitting, the half-parses type rule, and folder import errors."""

from helpers import aliases
from pennant.plans import imports
from pennant.sources.csv_lines import csv_scan

LINES = "file_name string, line_no long, line string"


def test_split_quotes_and_missing_markers(spark):
    # made-up lines with quoting, missing markers, padding and a ragged line
    df = spark.createDataFrame([
        ("d/a.csv", 1, "a,b,c"),
        ("d/a.csv", 2, '1,"x,""y""",NA'),
        ("d/a.csv", 3, ",,"),
        ("d/a.csv", 4, ' 2 ,N/A,z,extra'),
    ], LINES)
    got = {r.line_no: (r.header, r.fields) for r in csv_scan(df).collect()}
    assert got[2] == (["a", "b", "c"], ["1", 'x,"y"', None])
    assert got[3][1] == [None, None, None]
    assert got[4][1] == [" 2 ", None, "z", "extra"]
    assert 1 not in got


def _types(spark, values):
    # made-up one-column files holding the given values
    lines = [("d/t.csv", 1, "c")] + [("d/t.csv", i + 2, v) for i, v in enumerate(values)]
    scanned = imports.with_file_parts(csv_scan(spark.createDataFrame(lines, LINES)))
    (row,) = imports.infer_types(scanned).collect()
    return row.inferred_type, row.nulls_added


def test_half_parses_rule(spark):
    assert _types(spark, ["1", "2.0", ""]) == ("BIGINT", 0)
    assert _types(spark, ["1", "2.5"]) == ("DOUBLE", 0)
    assert _types(spark, ["1", "2", "x", "y"]) == ("BIGINT", 2)
    assert _types(spark, ["1", "x", "y"]) == ("STRING", 0)
    assert _types(spark, ["", "NA"]) == ("STRING", 0)
    assert _types(spark, ['"1,234"', '"5,678"']) == ("STRING", 0)


def test_import_report_errors(spark):
    # made-up drops: one complete folder, one without players.csv, one ragged file
    df = spark.createDataFrame([
        ("ok/events.csv", 1, "year,league,statistic,player,team,value"),
        ("ok/events.csv", 2, "2001,AL,Home Runs,Ann Vale,Anaheim Angels,47"),
        ("ok/events.csv", 3, "2001,AL,Home Runs,Ann Vale,Anaheim Angels,47"),
        ("ok/events.csv", 4, "2001,AL,East,Boston,95,67"),
        ("ok/players.csv", 1, "year,league,player_name,team,home_runs"),
        ("ok/players.csv", 2, "2001,AL,Ann Vale,Anaheim Angels,47"),
        ("ok/players.csv", 3, "2001,AL,Ann Vale,Angels,48"),
        ("ok/players.csv", 4, "2001,AL,123,Angels,48"),
        ("ok/awards.csv", 1, "year,award"),
        ("ok/awards.csv", 2, "2001,MVP,extra"),
        ("half/events.csv", 1, "year,league,statistic,player,team,value"),
        ("half/events.csv", 2, "2001,AL,Hits,Bo,Boston,200"),
        ("short/events.csv", 1, "year,league,statistic,player,team,value"),
        ("short/events.csv", 2, "2001,AL,Hits"),
        ("short/players.csv", 1, "year,league,player_name"),
        ("short/players.csv", 2, "2001,AL,Bo"),
    ], LINES)
    got = {(r.folder, r.table_name): (r.rows, r.error is None)
           for r in imports.import_report(df, aliases(spark, [("Anaheim Angels", "Angels")])).collect()}
    assert got == {("ok", "events"): (1, True), ("ok", "players"): (1, True),
                   ("ok", "awards"): (None, False), ("half", "events"): (None, False),
                   ("short", "events"): (None, False), ("short", "players"): (1, True)}
    types = imports.infer_types(imports.with_file_parts(csv_scan(df)))
    assert {r.file_name for r in types.collect()} == {"ok/events.csv", "ok/players.csv", "half/events.csv",
                                                      "short/players.csv"}


def _python_fields(line):
    import csv
    fields = next(csv.reader([line])) if line else [""]
    return fields


def test_scan_matches_python_csv_reader(spark, odd):
    from pennant import vocab
    from pennant.sources import tables
    lines = tables.import_lines(spark, odd)
    markers = set(vocab.CSV_NULL_TOKENS)
    header = {}
    want = {}
    for r in lines.collect():
        f = _python_fields(r.line)
        if r.line_no == 1:
            header[r.file_name] = f
        else:
            want[(r.file_name, r.line_no)] = [None if x in markers else x for x in f]
    got = {(r.file_name, r.line_no): (r.header, r.fields) for r in csv_scan(lines).collect()}
    assert set(got) == set(want)
    for k, (h, fields) in got.items():
        assert fields == want[k], (k, fields, want[k])
        assert h == header.get(k[0])


def test_types_match_brute_force(spark, odd):
    import re
    from pennant.sources import tables
    scanned = imports.with_file_parts(csv_scan(tables.import_lines(spark, odd)))
    rows = scanned.collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r.file_name, []).append(r)
    number = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
    want = {}
    for f, rs in by_file.items():
        if any(len(r.fields) != len(r.header) for r in rs):
            continue
        for i, name in enumerate(rs[0].header):
            vals = [r.fields[i] for r in rs if r.fields[i] is not None]
            parsed = [float(v.strip()) for v in vals if number.fullmatch(v.strip())]
            numeric = len(parsed) >= 1 and 2 * len(parsed) >= len(vals)
            kind = ("BIGINT" if all(p == int(p) for p in parsed) else "DOUBLE") if numeric else "STRING"
            want[(f, i + 1)] = (name, kind, len(vals), len(vals) - len(parsed) if numeric else 0)
    got = {(r.file_name, r.position): (r.column_name, r.inferred_type, r.non_null, r.nulls_added)
           for r in imports.infer_types(scanned).collect()}
    assert got == want


def test_import_report_brute_force(spark, odd):
    import csv
    import re
    from pennant import vocab
    from pennant.sources import tables
    lines = tables.import_lines(spark, odd)
    al = {r.alias: r.franchise for r in tables.team_aliases(spark, odd).collect()}
    markers = set(vocab.CSV_NULL_TOKENS)
    files = {}
    for r in lines.orderBy("file_name", "line_no").collect():
        fields = next(csv.reader([r.line])) if r.line else [""]
        files.setdefault(r.file_name, []).append([None if f in markers else f for f in fields])
    number = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")

    def num(v):
        t = None if v is None else v.replace(",", "").strip()
        return float(t) if t is not None and number.fullmatch(t) else None

    def junk(p):
        return p is None or p == "" or p.isdigit() or p == "Team | Roster"

    def team(t):
        t = None if t is None else (t.strip() or None)
        return al.get(t, t)

    want = {}
    folders = {}
    for f in files:
        folder, base = f.rsplit("/", 1)
        folders.setdefault(folder, set()).add(base)
    for f, rows in files.items():
        folder, base = f.rsplit("/", 1)
        name = base[:-4]
        header, body = rows[0], rows[1:]
        if not {"events.csv", "players.csv"} <= folders[folder] or any(len(b) != len(header) for b in body):
            want[(folder, name)] = None
            continue
        col = {h: i for i, h in reversed(list(enumerate(header)))}

        def get(b, c):
            return b[col[c]] if c in col else None

        if base == "events.csv":
            kept = set()
            for b in body:
                v = num(get(b, "value"))
                if get(b, "statistic") in vocab.VALID_STATS and not junk(get(b, "player")) and v not in (None, 0):
                    kept.add((get(b, "year"), get(b, "league"), get(b, "statistic"), get(b, "player"),
                              team(get(b, "team")), v))
            want[(folder, name)] = len(kept)
        elif base == "players.csv":
            want[(folder, name)] = len({(get(b, "year"), get(b, "league"), get(b, "player_name"))
                                        for b in body if not junk(get(b, "player_name"))})
        else:
            want[(folder, name)] = len(body)
    got = {(r.folder, r.table_name): r.rows
           for r in imports.import_report(lines, tables.team_aliases(spark, odd)).collect()}
    assert got == want

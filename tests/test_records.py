"""Test reading, parsing and validating raw JSON. All records, valid and corrupt, are synthetic."""

import json
import random

import pytest

from playmart.operators.frames import literal_rows
from playmart.sources.dataset import SCHEMAS
from playmart.sources.formats import LOG_FORMAT, SONG_FORMAT
from playmart.sources.raw import JsonFolder
from playmart.sources.records import ParsedRecords
from tests.support import assert_same_rows, count_rows_scanned, settings, write_files

GOOD_LOG_RECORDS = [
    ('{"userId": "3"}', "user_id", 3),
    ('{"userId": 3}', "user_id", 3),
    ('{"userId": " 3 "}', "user_id", 3),
    ('{"userId": ""}', "user_id", None),
    ('{"userId": "  "}', "user_id", None),
    ('{"userId": null}', "user_id", None),
    ('{"userid": 3, "user_id": 3}', "user_id", None),
    ('{"extra": {"ts": "soon"}}', "ts", None),
    ('{"ts": 9223372036854775807}', "ts", 2**63 - 1),
    ('{"ts": 9007199254740993.0}', "ts", 2**53 + 1),
    ('{"status": 2e2}', "status", 200),
    ('{"status": "-200.00"}', "status", -200),
    ('{"status": 20000e-2}', "status", 200),
    ('{"status": "0e-99999999999"}', "status", 0),
    (r'{"song": "1 \" -2", "status": 200.' + "0" * 50 + "}", "status", 200),
    ('{"length": " 1.5e1 "}', "length", 15.0),
    ('{"song": 1999}', "song", "1999"),
    ('{"song": ""}', "song", ""),
    (r'{"song": " a\/bé🎵 "}', "song", " a/bé🎵 "),
    (json.dumps({"song": "é" * 128, "extra": "x" * 5_000}), "song", "é" * 128),
    (' {"_end": "1", "error": "x", "page": "Home"} ', "page", "Home"),
]
BAD_LOG_RECORDS = [
    ('{"ts": 1', "malformed", None),
    ('{"ts": 1} trailing', "malformed", None),
    ('{"ts": 1},{"ts": 2}', "malformed", None),
    ('{"ts": 1},{"_end": "x"}]}', "malformed", None),
    ('[{"ts": 1}]', "malformed", None),
    ("null", "malformed", None),
    ('"text"', "malformed", None),
    ("{'ts': 1}", "malformed", None),
    ('{"length": NaN}', "malformed", None),
    ('{"ts": 01}', "malformed", None),
    (r'{"song": "a\x, "page": "Home"}', "malformed", None),
    ('{"userId": "abc"}', "bad_number", "user_id"),
    ('{"length": "NaN"}', "bad_number", "length"),
    ('{"length": "1d"}', "bad_number", "length"),
    ('{"status": true}', "bad_number", "status"),
    ('{"status": [200]}', "bad_number", "status"),
    ('{"status": 2147483648}', "bad_number", "status"),
    ('{"ts": 9223372036854775808}', "bad_number", "ts"),
    ('{"ts": 1700000000000.00001}', "bad_number", "ts"),
    ('{"ts": 1e30}', "bad_number", "ts"),
    ('{"ts": "1e999999999"}', "bad_number", "ts"),
    ('{"status": 1e-30}', "bad_number", "status"),
    ('{"status": 1e-400}', "bad_number", "status"),
    ('{"status": "200.00000000000000000001"}', "bad_number", "status"),
    ('{"extra": [true, -1], "status": 200.' + "0" * 50 + "1}", "bad_number", "status"),
    ('{"userId": "x", "itemInSession": 0.5}', "bad_number", "item_in_session"),
    (json.dumps({"artist": "x" * 257, "ts": "soon"}), "bad_number", "ts"),
    (json.dumps({"song": "é" * 129, "auth": "x" * 257}), "too_long", "auth"),
]


def parse_bodies(spark, bodies, record_format=LOG_FORMAT):
    lines = [("file", line_no, body) for line_no, body in enumerate(bodies)]
    return ParsedRecords(
        literal_rows(spark, lines, SCHEMAS["log_lines"]), record_format
    )


def test_valid_records_are_cast_to_column_types(spark):
    parsed = parse_bodies(spark, [case[0] for case in GOOD_LOG_RECORDS])
    rows_by_line = {row.line_no: row for row in parsed.good("line_no").collect()}
    actual = [
        (body, column, rows_by_line[line_no][column])
        for line_no, (body, column, _) in enumerate(GOOD_LOG_RECORDS)
    ]
    assert actual == GOOD_LOG_RECORDS


def test_invalid_records_are_rejected_with_first_error(spark):
    parsed = parse_bodies(spark, [case[0] for case in BAD_LOG_RECORDS])
    assert_same_rows(
        parsed.bad().select("body", "reason", "column_name"), BAD_LOG_RECORDS
    )
    assert parsed.good().select("page").count() == 0


def test_blank_records_are_skipped(spark):
    parsed = parse_bodies(spark, [None, "", " \t\r\n"])
    assert parsed.good().isEmpty() and parsed.bad().isEmpty()


def test_malformed_record_detection_matches_strict_json_parser(spark):
    rng = random.Random(1)
    valid_json = r'{"song": "a\"bé", "extra": [1, {"x": null}, true], "ts": -12.5e1, "page": "Home"}'

    def mutate_json() -> str:
        start = rng.randrange(len(valid_json))
        end = rng.choice([start, start + 1, start + 2, len(valid_json)])
        return (
            valid_json[:start] + rng.choice(["", *'{}[],:"\\ 0e\t']) + valid_json[end:]
        )

    def is_json_object(body: str) -> bool:
        try:
            return isinstance(json.loads(body), dict)
        except ValueError:
            return False

    bodies = sorted(
        body for body in {mutate_json() for _ in range(4_000)} if body.strip()
    )
    malformed_df = (
        parse_bodies(spark, bodies).bad().filter("reason = 'malformed'").select("body")
    )
    assert_same_rows(
        malformed_df, [(body,) for body in bodies if not is_json_object(body)]
    )


def test_long_song_fields_are_truncated_instead_of_rejected(spark):
    parsed = parse_bodies(
        spark,
        [json.dumps({"title": "a" + "🎵" * 100, "year": 0}, indent=2)],
        SONG_FORMAT,
    )
    assert_same_rows(parsed.good().select("title", "year"), [("a" + "🎵" * 63, 0)])


def test_records_are_parsed_once_regardless_of_downstream_filters(spark):
    plan = (
        parse_bodies(spark, ["{}"])
        .good()
        .filter("ts > 0 AND page = 'Home'")
        ._jdf.queryExecution()
        .optimizedPlan()
    )
    assert plan.toString().count("from_json(") == 1


def test_jsonpaths_document_maps_fields_to_columns(spark):
    paths = [
        "$['who']['id']" if path == "$.userId" else path for path in LOG_FORMAT.paths
    ]
    nested_format = LOG_FORMAT.with_paths_document(json.dumps({"jsonpaths": paths}))
    parsed = parse_bodies(
        spark,
        ['{"who": {"id": "7"}, "userId": 1, "page": "Home"}', "{}"],
        nested_format,
    )
    assert_same_rows(
        parsed.good().select("user_id", "page"), [(7, "Home"), (None, None)]
    )


@pytest.mark.parametrize("paths", [["$.artist"], ["$.list[0]", *LOG_FORMAT.paths[1:]]])
def test_invalid_jsonpaths_are_rejected(paths):
    with pytest.raises(ValueError):
        LOG_FORMAT.with_paths_document(json.dumps({"jsonpaths": paths}))


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    def make_line(line_no: int) -> str:
        return (
            ""
            if line_no % 7 == 0
            else "oops" if line_no % 50 == 0 else json.dumps({"ts": line_no})
        )

    text = "\n".join(map(make_line, range(1, 301)))
    log_dir = write_files(
        tmp_path, {"2025/02/a.json": text, "deeper/still/b.json": text}
    )
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "500",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        parsed = ParsedRecords(JsonFolder(spark, log_dir).records(), LOG_FORMAT)
        valid_rows = [
            (line_no, line_no)
            for line_no in range(1, 301)
            if make_line(line_no).startswith("{")
        ]
        assert_same_rows(parsed.good("line_no").select("line_no", "ts"), 2 * valid_rows)
        assert_same_rows(
            parsed.bad().select("line_no"),
            2 * [(line_no,) for line_no in range(50, 301, 50)],
        )


def test_only_selected_files_are_scanned(spark, tmp_path):
    logs = JsonFolder(
        spark,
        write_files(
            tmp_path / "my logs", {"02/a.json": "{}\n{}\n{}", "03/b [1].json": "{}"}
        ),
    )
    march_logs = logs.under(f"{logs.uri()}03/")
    assert count_rows_scanned(march_logs.records()) == 1
    assert count_rows_scanned(logs.records(march_logs.files())) == 1

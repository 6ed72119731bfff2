"""Tests for lossless ingestion of CSV deliveries into staging.

The malformed records in these tests are synthetic.
"""

import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, right

from starmart.model import CSV_RECORDS, REJECTED_RECORDS, STAGED_COLUMNS, STAGING
from starmart.plans.landing import append, land_delivery
from starmart.sources.csv_files import (
    InvalidDeliveryError,
    is_well_formed,
    read_csv_files,
    read_csv_records,
    split_fields,
)
from tests.support import (
    NOON,
    csv_body,
    csv_field,
    make_df,
    collect_sorted,
    make_staged_row,
)

COLUMNS = ("a", "b", "c")


def generate_random_rows(count):
    rng = random.Random(5)
    alphabet = ',,"""\r\n\\# \tx\0\x1a\U0001f409' + chr(0xFEFF) + chr(0xFFFF)

    def generate_value():
        return rng.choice(
            [None, *["".join(rng.choices(alphabet, k=rng.randrange(6)))] * 5]
        )

    return [
        (generate_value(), generate_value(), generate_value()) for _ in range(count)
    ]


def make_csv_records_df(spark, bodies):
    return make_df(
        spark, CSV_RECORDS, [("f.csv", i, body, NOON) for i, body in enumerate(bodies)]
    )


def test_read_csv_records_round_trips_arbitrary_text(spark, tmp_path, as_on_a_cluster):
    rows = generate_random_rows(3000)
    records = make_csv_records_df(
        spark, ["header", *(",".join(map(csv_field, row)) for row in rows)]
    )
    delivery = read_csv_records(records, COLUMNS, str(tmp_path / "csv"))
    assert collect_sorted(delivery.rows) == [
        (row_no, *row) for row_no, row in enumerate(rows, start=1)
    ]
    assert delivery.rejected.isEmpty()
    assert len(list((tmp_path / "csv").glob("part-*"))) > 1


def test_split_fields_round_trips_arbitrary_text(spark):
    rows = generate_random_rows(3000)
    records = make_csv_records_df(
        spark, [",".join(map(csv_field, row)) for row in rows]
    )
    parsed_df = records.filter(is_well_formed("body", 3)).select(
        "record_no", split_fields("body")
    )
    assert collect_sorted(parsed_df) == [
        (record_no, list(row)) for record_no, row in enumerate(rows)
    ]


def test_very_long_records(spark, tmp_path):
    long_text = 'a "b",\n' * 200_000
    records = make_csv_records_df(
        spark, ["header", f"1,{csv_field(long_text)},3", '"a",' * 200_000]
    )
    delivery = read_csv_records(records, COLUMNS, str(tmp_path / "csv"))
    assert collect_sorted(delivery.rows) == [(1, "1", long_text, "3")]
    assert collect_sorted(delivery.rejected, "record_no", "reason") == [
        (2, "field_count")
    ]


def test_landing_quarantines_malformed_records_and_uses_one_load_timestamp(
    spark, tmp_path, warehouse
):
    first = csv_body(make_staged_row(1))
    second = csv_body(make_staged_row(2))
    records = make_csv_records_df(
        spark, ["any header", first, '"unclosed', second, "too,few"]
    )
    delivery = read_csv_records(
        records.union(records), STAGED_COLUMNS, str(tmp_path / "csv")
    )
    started_at = datetime.now()
    staging_df = land_delivery(warehouse, delivery)

    assert collect_sorted(staging_df, "raw_id", "name") == [
        (1, "creature-1"),
        (2, "creature-2"),
    ]
    earliest, latest = staging_df.agg(F.min("loaded_at"), F.max("loaded_at")).first()
    assert started_at <= earliest == latest <= datetime.now()
    rejected_df = warehouse.read(REJECTED_RECORDS)
    assert collect_sorted(rejected_df) == [
        ("f.csv", 2, '"unclosed', "bad_quoting"),
        ("f.csv", 4, "too,few", "field_count"),
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_rows_are_numbered_by_file_name_and_position(spark, tmp_path, line_end):
    contents = {
        "2.csv": [
            "a,b,c",
            *(f"{number},," for number in range(3, 60)),
            "one,too,many,here",
        ],
        "1.csv": [
            chr(0xFEFF) + "a,b,c",
            '1,""," x,""y""\\"',
            "# note",
            '2,"two\nlines", z ',
        ],
    }
    for name, lines in contents.items():
        (tmp_path / name).write_bytes(line_end.join([*lines, ""]).encode())

    delivery = read_csv_files(spark, str(tmp_path), COLUMNS)
    assert collect_sorted(delivery.rows) == [
        (1, "1", "", ' x,"y"\\'),
        (2, "2", "two\nlines", " z "),
        *((number, str(number), None, None) for number in range(3, 60)),
    ]
    rejected = collect_sorted(
        delivery.rejected, right("file_name", lit(5)), "record_no", "body"
    )
    assert rejected == [("1.csv", 2, "# note"), ("2.csv", 58, "one,too,many,here")]


def test_single_line_mode_preserves_row_order_across_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    (tmp_path / "big.csv").write_text(
        "a,b,c\n" + "".join(f"{n},x,y\n" for n in range(1, 2001))
    )
    delivery = read_csv_files(session, str(tmp_path), COLUMNS, multi_line=False)
    assert collect_sorted(delivery.rows, "row_no", "a") == [
        (n, str(n)) for n in range(1, 2001)
    ]


def test_read_csv_files_round_trips_arbitrary_text(spark, tmp_path):
    rows = generate_random_rows(3000)
    lines = ["a,b,c", *(",".join(map(csv_field, row)) for row in rows)]
    (tmp_path / "f.csv").write_bytes("\n".join(lines).encode())
    delivery = read_csv_files(spark, str(tmp_path), COLUMNS)
    assert collect_sorted(delivery.rows) == [
        (row_no, *row) for row_no, row in enumerate(rows, start=1)
    ]


@pytest.mark.parametrize(
    ("multi_line", "bad"),
    [
        (True, ['x,cre"ature,z', "", '"x"y,,']),
        (False, ['x,cre"ature,z', "", 'x,"unclosed,z']),
    ],
)
def test_malformed_records_do_not_affect_valid_records(
    spark, tmp_path, multi_line, bad
):
    (tmp_path / "f.csv").write_text(
        "\n".join(["a,b,c", "1,,", *bad, '2,"q",', "3,,", ""])
    )
    delivery = read_csv_files(spark, str(tmp_path), COLUMNS, multi_line)
    assert collect_sorted(delivery.rows, "row_no", "a") == [
        (1, "1"),
        (2, "2"),
        (3, "3"),
    ]
    assert collect_sorted(delivery.rejected, "record_no", "body") == list(
        enumerate(bad, start=2)
    )


@pytest.mark.parametrize(
    "content", ['a,b,c\n1,"unclosed,\n2,,\n3,"q",\n', "a,b,c\r1,,\r2,,\r"]
)
def test_file_with_ambiguous_record_boundaries_is_rejected(spark, tmp_path, content):
    (tmp_path / "tangled.csv").write_bytes(content.encode())
    with pytest.raises(InvalidDeliveryError, match="tangled.csv"):
        read_csv_files(spark, str(tmp_path), COLUMNS)


def test_records_with_wrong_field_count_remain_in_csv_files(spark, tmp_path):
    records = make_csv_records_df(
        spark, ["header", "too,few", "1,2,3", '"unclosed', "1,2,3,4"]
    )
    delivery = read_csv_records(records, COLUMNS, str(tmp_path / "csv"))
    csv_text = "".join(path.read_text() for path in (tmp_path / "csv").glob("part-*"))
    assert collect_sorted(delivery.rows, "row_no") == [(1,)]
    assert (
        "too,few" in csv_text and "1,2,3,4" in csv_text and "unclosed" not in csv_text
    )


def test_interrupted_or_repeated_append_loads_records_exactly_once(
    spark, warehouse, monkeypatch
):
    def fail_publish(folders):
        raise InterruptedError

    warehouse.replace({STAGING: make_df(spark, STAGING, [make_staged_row(40)])})
    records = make_csv_records_df(
        spark,
        [
            "header",
            csv_body(make_staged_row(1)),
            "too,few",
            csv_body(make_staged_row(2)),
        ],
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(warehouse, "publish", fail_publish)
        append(warehouse, records)
    assert warehouse.read(STAGING).count() == 1

    append(warehouse, records.filter("record_no < 3"))
    staging_df = append(warehouse, records)
    assert collect_sorted(staging_df, "raw_id", "catalog_number") == [
        (40, "40"),
        (41, "1"),
        (42, "2"),
    ]
    assert collect_sorted(warehouse.read(REJECTED_RECORDS)) == [
        ("f.csv", 2, "too,few", "field_count")
    ]
